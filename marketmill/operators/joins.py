"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, treating null keys as equal.

    Adaptive query execution splits a skewed partition only if both sides of the join read
    directly from a shuffle, which a side just aggregated by the join key does not. Null-safe
    keys hash differently from plain keys, forcing a small extra shuffle on that side.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
