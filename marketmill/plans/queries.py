"""Jobs that run on the input tables.

Each writes under ``output``, which defaults to a new path in the shared folder. The
``landed_files`` table is written out as a landing folder for jobs that read files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill import defaults
from marketmill.defaults import RUN_TIME
from marketmill.entities.loads import parse_load_time, split_by_load_time
from marketmill.functions.times import timestamp_literal
from marketmill.operators.unions import union_by_source, union_all
from marketmill.plans import backfill, daily, erasure, maintenance, retention
from marketmill.plans.documentation import document
from marketmill.plans.marts import build_marts
from marketmill.providers import NEWS, PAYMENTS, PROVIDERS, QUOTES, Provider
from marketmill.session import run_concurrently, materialize, new_run_folder
from marketmill.sources.downloads import describe_landed_quotes, land_downloads
from marketmill.sources.inputs import Inputs, read_input, read_raw, read_raw_tables
from marketmill.sources.landing import restore_landing, logical_dates
from marketmill.sources.tables import store
from marketmill.staging import MODELS, news, quotes


def quotes_land_downloads(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Land the downloaded bars as files, then read back and summarize each file."""
    landing_dir = output or new_run_folder(spark, "landing")
    land_downloads(read_input(spark, data, "fetched_bars"), landing_dir)
    return describe_landed_quotes(spark, landing_dir)


def raw_compaction(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Store the deduplicated raw documents and return metadata for each stored row."""
    raw_tables = {
        provider: read_input(spark, data, provider.raw_table) for provider in PROVIDERS
    }
    compacted_df = maintenance.compact(
        spark, raw_tables, output or new_run_folder(spark, "compacted")
    )
    return _with_digest(compacted_df).select(
        "source",
        "raw_uid",
        "_ticker",
        "value_bytes",
        "loads",
        "first_loaded",
        "last_loaded",
    )


def quotes_epoch_repair(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Store and return the bars whose timestamps were landed as epoch milliseconds."""
    recovered_df = maintenance.recover_epoch_bars(
        read_input(spark, data, QUOTES.raw_table)
    )
    return store(recovered_df, output or new_run_folder(spark, "epoch_bars"))


def _read_load_batches(
    spark: SparkSession, data: Inputs, provider: Provider
) -> list[DataFrame]:
    return split_by_load_time(
        read_input(spark, data, provider.raw_table), defaults.HISTORY_RUNS[:-1]
    )


def _prepare_landing(spark: SparkSession, data: Inputs, root: str) -> str:
    landing_dir = f"{root}/landing"
    restore_landing(read_input(spark, data, "landed_files"), landing_dir)
    return landing_dir


def _with_digest(raw_df: DataFrame) -> DataFrame:
    size_bytes = F.octet_length("raw_value").cast("long")
    return raw_df.withColumns(
        {"raw_uid": F.md5("raw_value"), "value_bytes": size_bytes}
    )
