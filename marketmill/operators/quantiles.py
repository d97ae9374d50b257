"""Exact order statistics for groups that are too large for one task.

Spark's exact ``percentile`` collects a group's values in a single task. This module counts the
distinct values, bins them into narrow bands and ranks within each band. Only the band totals
are shuffled to a single partition per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.session import materialize

# Each band has a relative width of about 0.07%.
BANDS_PER_DOUBLING = 1024


def rank_values(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Return one row per non-null key and distinct finite ``value``, with its rank in the group.

    ``copies`` counts the rows with this value, ``below`` counts those with a smaller value, and
    ``total`` is the group size. Aggregate the result by ``keys`` with ``value_at`` or ``quantile``.
    """
    values = df.withColumn("value", F.col(value) if isinstance(value, str) else value)
    value_counts = materialize(
        values.filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("band", _band(F.col("value").cast("double")))
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    count_below = F.col("below") + F.sum("copies").over(band_window) - F.col("copies")
    return (
        value_counts.join(band_offsets, [*keys, "band"])
        .withColumn("below", count_below)
        .drop("band")
    )


def value_at(position: Column) -> Column:
    """Return an aggregate for the value at a zero-based ``position`` in the sorted group."""
    return F.max(F.when(F.col("below") <= position, F.col("value")))


def quantile(probability: float) -> Column:
    """Return an aggregate that interpolates linearly at position ``probability * (total - 1)``."""
    position = (F.col("total") - 1) * probability
    lower = value_at(F.floor(position)).cast("double")
    upper = value_at(F.ceil(position)).cast("double")
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _band(value: Column) -> Column:
    # The smallest positive double is 2 ** -1074, so the shifted logarithm is positive
    # and the bands sort in the same order as their values.
    band_index = F.floor((F.log2(F.abs(value)) + 1075) * BANDS_PER_DOUBLING)
    return F.when(value > 0, band_index).when(value < 0, -band_index).otherwise(0)
