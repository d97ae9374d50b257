"""Mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
HLL_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch."""
    # Hash first because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )
