"""Declared data tests for not-null and uniqueness constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.operators.unions import union_all
from marketmill.providers import Provider
from marketmill.staging import get_provider_models


class DataTestError(AssertionError):
    """Raised when a table fails validation before it is published."""


def run_declared_tests(
    provider: Provider, raw_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Return the test report for a provider's raw table and its models built from ``parsed_df``."""
    model_reports = (
        run_tests(model.name, model.select(parsed_df), model.not_null, model.unique)
        for model in get_provider_models(provider)
    )
    return union_all(
        [run_tests(provider.raw_table, raw_df, provider.raw_columns), *model_reports]
    )


def run_tests(
    table_name: str,
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
) -> DataFrame:
    """Run not-null and uniqueness tests on a table, returning one report row per test.

    ``failures`` counts null rows for 'not_null' and duplicated non-null values for 'unique'.
    All not-null tests share one scan with the first uniqueness test.
    """
    first, *rest = unique or [None]
    reports = [
        _compute_test_results(df, not_null, first),
        *[_compute_test_results(df, (), column) for column in rest],
    ]
    return union_all(reports).select(
        F.lit(table_name).alias("model"),
        "column_name",
        "test",
        "model_rows",
        "failures",
        F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"),
    )


def _compute_test_results(
    df: DataFrame, not_null: Sequence[str], unique_column: str | None
) -> DataFrame:
    null_aliases = {column: f"_nulls_{index}" for index, column in enumerate(not_null)}
    counts_df = df.groupBy(
        *([F.col(unique_column).alias("_value")] if unique_column else [])
    ).agg(
        F.count("*").alias("_rows"),
        *[
            F.count_if(F.isnull(column)).alias(alias)
            for column, alias in null_aliases.items()
        ],
    )
    failures = {
        (column, "not_null"): _sum_or_zero(alias)
        for column, alias in null_aliases.items()
    }
    if unique_column:
        failures[unique_column, "unique"] = F.count_if(
            F.isnotnull("_value") & (F.col("_rows") > 1)
        )
    totals_df = counts_df.agg(
        _sum_or_zero("_rows").alias("model_rows"),
        _to_result_array(failures).alias("tests"),
    )
    return totals_df.select("model_rows", F.inline("tests"))


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _to_result_array(failures: Mapping[tuple[str, str], Column]) -> Column:
    rows = [
        F.struct(F.lit(column), F.lit(test), count)
        for (column, test), count in failures.items()
    ]
    row_type = "struct<column_name: string, test: string, failures: bigint>"
    return F.array([row.cast(row_type) for row in rows])


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values in ``column`` with their ``occurrences``."""
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter("occurrences > 1")


def require_primary_key(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``DataTestError`` unless ``columns`` form a unique, non-null key."""
    has_null_key = F.array_contains(
        F.array([F.isnull(column) for column in columns]), True
    )
    violation = (
        df.groupBy(*columns).count().filter(has_null_key | (F.col("count") > 1)).first()
    )
    if violation:
        raise DataTestError(
            f"({', '.join(columns)}) must be filled and unique: {violation}"
        )
