"""Select the top-ranked rows per key.

Spark optimizes a filter on ``row_number`` into a window group limit that runs both before and
after the shuffle. Each map task therefore emits at most ``k`` rows per key, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a one-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in descending ``order`` with nulls last."""
    return top_k(df, keys, [F.desc(column) for column in order], 1).drop("rank")
