"""Backfill a range of logical dates from the landing folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.documents import is_valid_json
from marketmill.operators.unions import union_all
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import LANDED_PROVIDERS, Provider
from marketmill.session import run_concurrently

# Each step lists the landing folder once, and an interruption loses at most one step's work.
DAYS_PER_STEP = 180


def backfill(
    warehouse: Warehouse,
    landing_dir: str,
    dates: Sequence[date],
    run_time: datetime,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Load the files for all keys on ``dates``, then refresh the models once."""
    load_dates(warehouse, landing_dir, dates, run_time, days_per_step)
    run_concurrently(
        warehouse.spark,
        lambda provider: warehouse.refresh(provider, run_time),
        LANDED_PROVIDERS,
    )


def load_dates(
    warehouse: Warehouse,
    landing_dir: str,
    dates: Sequence[date],
    run_time: datetime,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Load the files for ``dates`` into the raw tables, skipping any already loaded."""
    if not dates:
        raise ValueError("the range of dates to load is empty")

    def load_provider(provider: Provider) -> None:
        raw_table = warehouse.raw(provider)
        for offset in range(0, len(dates), days_per_step):
            raw_table.load_files(
                landing_dir, run_time, dates[offset : offset + days_per_step]
            )

    run_concurrently(warehouse.spark, load_provider, LANDED_PROVIDERS)


def summarize_loads_by_date(warehouse: Warehouse) -> DataFrame:
    """Return document count, total bytes and invalid JSON count per provider and logical date."""
    loaded_df = union_all(
        warehouse.raw(provider).read().withColumn("provider", F.lit(provider.name))
        for provider in LANDED_PROVIDERS
    )
    return (
        loaded_df.filter("_logical_date IS NOT NULL")
        .groupBy("provider", F.col("_logical_date").cast("date").alias("logical_date"))
        .agg(
            F.count("*").alias("documents"),
            F.sum(F.octet_length("raw_value")).alias("total_bytes"),
            F.count_if(~F.expr(is_valid_json("raw_value"))).alias("invalid_documents"),
        )
    )
