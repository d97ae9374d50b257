"""Build the staging models from the input tables.

Invalid input is written to the table at the ``quarantine`` option, which defaults to a new path
in the shared directory. With ``strict=True``, invalid input fails the job instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketmill.defaults import RUN_TIME
from marketmill.session import new_run_folder
from marketmill.sources.inputs import Inputs, read_raw
from marketmill.staging import news, payments, quotes
from marketmill.staging.model import Model


def stg_news_documents(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per loaded news search, with its content key, feed header and entries."""
    return _build_staging_model(spark, data, news.DOCUMENTS, run_time, **options)


def stg_news_entries(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per entry in each loaded news search."""
    return _build_staging_model(spark, data, news.ENTRIES, run_time, **options)


def stg_news_feeds(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per loaded news search, with its feed header flattened into columns."""
    return _build_staging_model(spark, data, news.FEEDS, run_time, **options)


def stg_payment_pages(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per loaded report page, with typed account, date and count columns."""
    return _build_staging_model(spark, data, payments.PAGES, run_time, **options)


def stg_payment_details(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per ``transaction_details`` element, with the transaction left as JSON."""
    return _build_staging_model(spark, data, payments.DETAILS, run_time, **options)


def stg_payment_transactions(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per transaction on each report page, with fields flattened into columns."""
    return _build_staging_model(spark, data, payments.TRANSACTIONS, run_time, **options)


def stg_quote_bars(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME, **options
) -> DataFrame:
    """Return one row per distinct price bar in each distinct quote document."""
    return _build_staging_model(spark, data, quotes.BARS, run_time, **options)


def _build_staging_model(
    spark: SparkSession,
    data: Inputs,
    model: Model,
    run_time: datetime,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    raw_df = read_raw(spark, data, model.provider)
    quarantine = quarantine or new_run_folder(spark, f"{model.name}_quarantine")
    return model.build(raw_df, run_time, quarantine, strict)
