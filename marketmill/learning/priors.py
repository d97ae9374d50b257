"""Pseudo-observations that keep model fitting well defined with little or no training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_prior(
    train_df: DataFrame, labels: Sequence[int], neutral_features: Mapping[str, object]
) -> DataFrame:
    """Select ``label`` and the features, and add one neutral pseudo-observation per label.

    The added rows have a negligible effect on real datasets. With no data or a single class, they
    yield neutral predictions where the model would otherwise fail or be overconfident.
    """
    prior_df = train_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("label"),
        *[
            F.lit(value).cast(train_df.schema[name].dataType)
            for name, value in neutral_features.items()
        ],
    )
    return train_df.select("label", *neutral_features).union(prior_df)
