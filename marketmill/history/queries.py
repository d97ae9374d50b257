"""Queries that build the history tables from the input tables.

The raw tables are replayed as three incremental runs, each processing the rows loaded since the
previous run. Tables are written to ``output``, which defaults to a new path in the shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketmill.defaults import AS_OF, HISTORY_RUNS, RUN_TIME
from marketmill.entities.loads import split_by_load_time
from marketmill.entities.transactions import get_transaction_versions
from marketmill.history.entries import EntriesTable
from marketmill.history.statuses import build_status_history
from marketmill.history.upserts import (
    ARTICLES_UPSERT,
    BARS_UPSERT,
    TRANSACTIONS_UPSERT,
    Upsert,
)
from marketmill.providers import NEWS, PAYMENTS, QUOTES, Provider
from marketmill.session import new_run_folder
from marketmill.sources.inputs import Inputs, read_raw
from marketmill.sources.tables import store


def quotes_upsert_bars(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert bars by ticker and bar time, handling late-arriving and revised documents."""
    return _run_upsert(spark, data, BARS_UPSERT, output)


def payments_upsert_transactions(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert one row per transaction; a late-arriving page never overwrites a newer status."""
    return _run_upsert(spark, data, TRANSACTIONS_UPSERT, output)


def news_upsert_articles(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert one row per article, tracking its first and last load timestamps."""
    return _run_upsert(spark, data, ARTICLES_UPSERT, output)


def news_entries_incremental(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Refresh the news entries table incrementally and return its growth per refresh."""
    table = EntriesTable(spark, output or new_run_folder(spark, "entries"))
    for run_time, raw in _read_history_batches(spark, data, NEWS):
        table.refresh(raw, load=f"until-{run_time:%Y-%m-%d}", run_time=RUN_TIME)
    return table.growth()


def payments_status_history(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write and return the version history of each transaction's status and amount."""
    history = build_status_history(
        get_transaction_versions(read_raw(spark, data, PAYMENTS))
    )
    return store(history, output or new_run_folder(spark, "status_history"))


def _read_history_batches(
    spark: SparkSession, data: Inputs, provider: Provider
) -> list[tuple[datetime, DataFrame]]:
    return list(
        zip(
            HISTORY_RUNS,
            split_by_load_time(read_raw(spark, data, provider), HISTORY_RUNS[:-1]),
        )
    )


def _run_upsert(
    spark: SparkSession, data: Inputs, upsert: Upsert, output: str | None
) -> DataFrame:
    path = output or new_run_folder(spark, f"current_{upsert.provider.name}")
    for _, raw in _read_history_batches(spark, data, upsert.provider):
        upsert.merge(raw, path)
    return upsert.read(spark, path)
