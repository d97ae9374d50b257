"""Daily jobs for each provider: load new data, refresh the models and run the data tests.

Each job returns its stored test report. Test failures are non-blocking, and an interrupted
job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from marketmill.plans.warehouse import Warehouse
from marketmill.providers import PAYMENTS, QUOTES, Provider
from marketmill.sources.downloads import land_downloads


def run_landed_job(
    warehouse: Warehouse,
    provider: Provider,
    landing_dir: str,
    run_time: datetime,
    dates: Sequence[date] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load landed news or quotes, optionally only for ``dates``, then refresh and test models."""
    warehouse.raw(provider).load_files(landing_dir, run_time, dates)
    warehouse.refresh(provider, run_time, strict)
    return warehouse.test(provider)


def run_quotes_job(
    warehouse: Warehouse,
    bars_df: DataFrame,
    landing_dir: str,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Land downloaded bars as one file per ticker and date, then load, refresh and test."""
    land_downloads(bars_df, landing_dir)
    return run_landed_job(
        warehouse, QUOTES, landing_dir, run_time, _collect_run_dates(bars_df), strict
    )


def run_payments_job(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Load payment report responses, then refresh and test the models."""
    warehouse.raw(PAYMENTS).load_responses(
        responses_df, run_time, _collect_run_dates(responses_df)
    )
    warehouse.refresh(PAYMENTS, run_time, strict)
    return warehouse.test(PAYMENTS)


def _collect_run_dates(df: DataFrame) -> list[date]:
    # Safe to collect to the driver: there is only one row per date.
    return [row.run_date for row in df.select("run_date").distinct().collect()]
