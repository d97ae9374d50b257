"""Entry points for the data quality checks on the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketmill.defaults import FIRST_SEARCH_DATE, RUN_TIME
from marketmill.entities.bars import get_priced_bars, quote_records
from marketmill.functions.times import to_naive_utc
from marketmill.operators.unions import union_by_source
from marketmill.providers import NEWS, PAYMENTS, PROVIDERS, QUOTES, Provider
from marketmill.quality import (
    bars,
    completeness,
    documents,
    drift,
    freshness,
    profile,
    volume,
)
from marketmill.quality.assertions import run_declared_tests
from marketmill.session import materialize, new_run_folder
from marketmill.sources.inputs import Inputs, read_input, read_raw, read_raw_tables
from marketmill.sources.tables import store
from marketmill.staging import SOURCES, payments


def warehouse_tests(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Run all declared tests on the raw tables and models, then store and return the results."""

    def run_provider_tests(raw: DataFrame, provider: Provider) -> DataFrame:
        return run_declared_tests(
            provider, raw, materialize(SOURCES[provider].parse(raw))
        )

    report = union_by_source(read_raw_tables(spark, data), run_provider_tests).drop(
        "source"
    )
    return store(report, output or new_run_folder(spark, "test_report"))


def source_freshness(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    warn_after: timedelta = freshness.WARN_AFTER,
) -> DataFrame:
    """Store and return the daily freshness report, which flags raw tables with no recent load."""
    sources = {p.raw_table: read_input(spark, data, p.raw_table) for p in PROVIDERS}
    report = freshness.check_source_freshness(sources, run_time, warn_after)
    return store(report, output or new_run_folder(spark, "source_freshness"))


def ticker_freshness(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report whether each ticker is fresh, stale, never loaded or not on the watchlist."""
    watchlist = read_input(spark, data, "watchlist")
    return freshness.check_ticker_freshness(
        read_raw(spark, data, QUOTES), watchlist, run_time
    )


def news_company_freshness(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report each company's news status: fresh, stale, never loaded or not on the watchlist."""
    watchlist = read_input(spark, data, "watchlist")
    return freshness.check_company_freshness(
        read_raw(spark, data, NEWS), watchlist, run_time
    )


def raw_load_anomalies(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Flag days on which a raw table's row count is unusually low or high for the weekday."""
    raw_tables = {
        provider: read_input(spark, data, provider.raw_table) for provider in PROVIDERS
    }
    return volume.detect_load_anomalies(union_by_source(raw_tables), run_time)


def news_catchup_plan(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List each company's missing daily searches and whether their files have already landed."""
    files, watchlist = (
        read_input(spark, data, name) for name in ("landed_files", "watchlist")
    )
    date_range = FIRST_SEARCH_DATE, to_naive_utc(run_time).date()
    return completeness.find_missing_searches(
        read_raw(spark, data, NEWS), files, watchlist, *date_range
    )


def quotes_load_lag(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report how long each day's bars took to reach the raw table."""
    return freshness.compute_load_lag(read_raw(spark, data, QUOTES))


def quotes_missing_days(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the ranges of missing trading days to backfill for each ticker."""
    return completeness.find_missing_days(read_raw(spark, data, QUOTES))


def landing_reconciliation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Classify landed files as loaded once, loaded repeatedly, not loaded, empty or unexpected."""
    tables = ("landed_files", NEWS.raw_table, QUOTES.raw_table)
    return completeness.reconcile_landing(
        *[read_input(spark, data, name) for name in tables]
    )


def payments_page_completeness(spark: SparkSession, data: Inputs) -> DataFrame:
    """Check that all pages and transactions declared by each payment report were loaded."""
    return completeness.check_page_completeness(read_raw(spark, data, PAYMENTS))


def payments_missing_windows(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the time ranges to refetch because none of an account's reports covers them."""
    return completeness.find_missing_windows(read_raw(spark, data, PAYMENTS))


def quotes_bar_validation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find current bars with a missing value, an invalid price or a negative volume."""
    return bars.find_rule_violations(
        get_priced_bars(quote_records(read_raw(spark, data, QUOTES)))
    )


def quotes_bar_revisions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find provider revisions to a bar's close or volume between consecutive loads."""
    return bars.find_revisions(read_raw(spark, data, QUOTES))


def raw_quarantine(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Store and return the invalid rows of all raw tables, with their rejection reasons."""
    output = output or new_run_folder(spark, "raw_quarantine")
    quarantined = documents.quarantine_raw_tables(read_raw_tables(spark, data), output)
    return quarantined.select("source", "reason", *QUOTES.raw_columns)


def unique_test_failures(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Store and return the ``uid`` values that fail each model's uniqueness test."""
    failures = union_by_source(
        read_raw_tables(spark, data), documents.uniqueness_failures
    )
    return store(
        failures.drop("source"), output or new_run_folder(spark, "unique_test_failures")
    )


def document_key_map(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Store and return the mapping from snapshot keys to staging keys."""
    mapping = union_by_source(read_raw_tables(spark, data), documents.key_map)
    return store(mapping, output or new_run_folder(spark, "document_key_map"))


def document_schema_drift(spark: SparkSession, data: Inputs) -> DataFrame:
    """List every JSON path and type per provider, and when each was first and last seen."""
    return union_by_source(
        read_raw_tables(spark, data), lambda raw, _: drift.build_path_inventory(raw)
    )


def payments_column_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile the transaction model's string columns: nulls, range and approximate cardinality."""
    model = payments.TRANSACTIONS
    excluded_columns = (*model.json_columns, *payments.TRANSACTION_DATES)
    columns = [
        name for name in payments.TRANSACTION_MEMBERS if name not in excluded_columns
    ]
    return profile.profile_columns(
        model.build(read_raw(spark, data, PAYMENTS)), columns
    )
