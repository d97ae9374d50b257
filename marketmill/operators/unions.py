"""Union DataFrames from multiple sources."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.providers import Provider
from marketmill.session import run_concurrently


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_by_source(
    raw_tables: Mapping[Provider, DataFrame],
    transform: Callable[[DataFrame, Provider], DataFrame] = lambda raw_df, _: raw_df,
) -> DataFrame:
    """Union the raw tables after an optional ``transform``, adding the table name as ``source``."""

    def transform_source(provider: Provider) -> DataFrame:
        result_df = transform(raw_tables[provider], provider)
        return result_df.select(F.lit(provider.raw_table).alias("source"), "*")

    spark = next(iter(raw_tables.values())).sparkSession
    return union_all(run_concurrently(spark, transform_source, raw_tables))
