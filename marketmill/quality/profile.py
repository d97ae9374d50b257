"""Profile string columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.sketches import distinct_sketch


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row count, null count, min, max and approximate distinct count.

    The result has one row per column, even if the input is empty.
    """
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
        )
        for column in columns
    ]
    return df.agg(F.array(summaries).alias("summaries")).select(F.inline("summaries"))
