"""Parse quote records, deduplicate them into bars, and compute daily closes and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketmill.entities.loads import LOAD_ORDER, with_load_order
from marketmill.operators.ranking import get_latest_per_key
from marketmill.staging.quotes import IS_PRICED, NUMBER_FIELDS, parse_records

BAR_KEY = ("ticker", "datetime")
BAR_VALUE_COLUMNS = tuple(field.column for field in NUMBER_FIELDS)


def quote_records(
    raw: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return well-formed records with a ticker and a timestamp across all loads.

    ``values`` lists the numeric columns to parse; ``carry`` lists ``raw`` columns to pass through.
    """
    fields = [field for field in NUMBER_FIELDS if field.column in values]
    records_expr = parse_records("raw_value", fields)
    return (
        with_load_order(raw.filter("_ticker IS NOT NULL"))
        .selectExpr("*", f"posexplode({records_expr}) AS (position, record)")
        .selectExpr("_ticker AS ticker", "record.*", *LOAD_ORDER, *carry)
        .filter("datetime IS NOT NULL")
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in ``column``, because Spark sorts NaN above every price."""
    return F.nanvl(column, F.lit(None))


def has_valid_close() -> Column:
    """Check whether the close price is positive and not NaN."""
    return nan_to_null("close") > 0


def trade_date() -> Column:
    """Return the date on which a bar starts."""
    return F.col("datetime").cast("date")


def trade_date_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Use only at daily grain to bound partition size."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def current_bars(records: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each ticker and timestamp."""
    return get_latest_per_key(records, BAR_KEY, LOAD_ORDER)


def get_priced_bars(records: DataFrame) -> DataFrame:
    """Filter to records with a price or a volume, then keep the latest version of each bar."""
    return current_bars(records.filter(IS_PRICED))


def closed_bars(records: DataFrame) -> DataFrame:
    """Filter to records with a valid close, then keep the latest version of each bar."""
    return current_bars(records.filter(has_valid_close()))


def get_closing_records(records: DataFrame) -> DataFrame:
    """Return the latest version of each ticker's last bar with a valid close per ``trade_date``."""
    valid_records = records.filter(has_valid_close()).withColumn(
        "trade_date", trade_date()
    )
    return get_latest_per_key(
        valid_records, ["ticker", "trade_date"], ["datetime", *LOAD_ORDER]
    )


def compute_daily_closes(records: DataFrame) -> DataFrame:
    """Compute the close, previous close and daily return per ticker and ``trade_date``."""
    return with_returns(
        get_closing_records(records).select("ticker", "trade_date", "close")
    )


def with_returns(daily_df: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return``, ignoring date gaps. Expects one row per ticker and day."""
    daily_df = daily_df.withColumn(
        "previous_close", F.lag("close").over(trade_date_window())
    )
    return daily_df.withColumn(
        "daily_return", F.col("close") / F.col("previous_close") - 1
    )


def compute_daily_activity(bars: DataFrame) -> DataFrame:
    """Compute ``close`` and total positive ``volume`` (null if none) per ticker and day."""
    volume = F.col("volume").cast("double")
    return bars.groupBy("ticker", trade_date().alias("trade_date")).agg(
        F.max_by("close", "datetime").alias("close"),
        F.sum(F.when(volume > 0, volume)).alias("volume"),
    )
