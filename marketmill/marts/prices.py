"""Daily price series: candles, corporate actions, adjusted closes and forward-filled closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.entities.bars import (
    trade_date_window,
    current_bars,
    has_valid_close,
    trade_date,
    nan_to_null,
)
from marketmill.entities.loads import LOAD_ORDER
from marketmill.functions.times import is_weekday
from marketmill.operators.ranking import get_latest_per_key
from marketmill.operators.sequences import forward_fill_days
from marketmill.staging.quotes import IS_PRICED

# An absolute daily return above this is more likely a stock split than a real price move.
LIKELY_SPLIT_THRESHOLD = 0.25


def build_daily_candles(bars: DataFrame) -> DataFrame:
    """Aggregate bars to daily OHLCV, skipping null and NaN. ``vwap`` uses only positive volumes."""
    open_price = nan_to_null("open")
    traded_volume = F.when(F.col("volume") > 0, F.col("volume").cast("double"))
    return bars.groupBy("ticker", trade_date().alias("trade_date")).agg(
        F.min_by(open_price, F.when(open_price.isNotNull(), F.col("datetime"))).alias(
            "open"
        ),
        F.max(nan_to_null("high")).alias("high"),
        F.min(nan_to_null("low")).alias("low"),
        F.max_by("close", "datetime").alias("close"),
        F.sum("volume").alias("volume"),
        (F.sum(F.col("close") * traded_volume) / F.sum(traded_volume)).alias("vwap"),
        F.count("*").alias("bars"),
    )


def extract_corporate_actions(records: DataFrame) -> DataFrame:
    """Extract dividends and splits from the current records, including those without a price."""
    actions = (
        current_bars(records)
        .withColumns({"action_date": trade_date(), "unpriced": ~F.expr(IS_PRICED)})
        .unpivot(
            ["ticker", "action_date", "datetime", "unpriced"],
            [
                nan_to_null("dividends").alias("dividend"),
                F.col("stock_splits").cast("double").alias("split"),
            ],
            "action",
            "amount",
        )
        .filter("amount > 0")
    )
    key = ["ticker", "action_date", "action"]
    return get_latest_per_key(actions, key, ["datetime"]).select(
        *key, "amount", "unpriced"
    )


def compute_adjusted_closes(records: DataFrame) -> DataFrame:
    """Adjust daily closes by the cumulative ``factor`` of the ticker's later splits and dividends.

    The provider's adjusted close can't be used, as it only reflects actions known at load time.
    """
    splits = F.col("stock_splits").cast("double")
    dividends = nan_to_null("dividends")
    daily_closes = records.groupBy("ticker", trade_date().alias("trade_date")).agg(
        F.max_by(
            "close", F.when(has_valid_close(), F.struct("datetime", *LOAD_ORDER))
        ).alias("close"),
        F.max(F.when(splits > 0, splits)).alias("split"),
        F.max(F.when(dividends > 0, dividends)).alias("dividend"),
    )
    earlier_days_window = trade_date_window().rowsBetween(Window.unboundedPreceding, -1)
    later_days_window = earlier_days_window.orderBy(F.desc("trade_date"))
    dividend = F.col("dividend")
    previous_close = F.last("close", ignorenulls=True).over(earlier_days_window)
    dividend_factor = F.when(
        dividend < previous_close, 1 - dividend / previous_close
    ).otherwise(1.0)
    return (
        daily_closes.withColumn(
            "multiplier", dividend_factor / F.coalesce("split", F.lit(1.0))
        )
        .withColumn(
            "factor",
            F.coalesce(F.product("multiplier").over(later_days_window), F.lit(1.0)),
        )
        .filter("close IS NOT NULL")
        .selectExpr(
            "ticker",
            "trade_date",
            "close",
            "factor",
            "close * factor AS adjusted_close",
        )
    )


def find_unexplained_jumps(
    adjusted_closes: DataFrame, threshold: float = LIKELY_SPLIT_THRESHOLD
) -> DataFrame:
    """Find the days whose absolute adjusted return exceeds ``threshold``.

    Takes the output of ``compute_adjusted_closes``. ``announced_ratio`` is the expected ratio of
    the previous close to the current one, given the splits and dividends in between, and
    ``implied_ratio`` is the observed ratio. If the former is 1, a split is probably missing from
    the loaded data; if the latter is near 1, a split was announced in error.
    """
    previous = F.lag(F.struct("close", "factor")).over(trade_date_window())
    return (
        adjusted_closes.withColumn("previous", previous)
        .selectExpr(
            "ticker",
            "trade_date",
            "previous.close AS previous_close",
            "close",
            "try_divide(factor, previous.factor) AS announced_ratio",
            "previous.close / close AS implied_ratio",
        )
        .filter(F.abs(F.try_divide("announced_ratio", "implied_ratio") - 1) > threshold)
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes to cover every weekday between a ticker's first and last trade dates."""
    daily_closes = closes.selectExpr("ticker", "trade_date AS close_date", "close")
    return (
        forward_fill_days(daily_closes, ["ticker"], "close_date", "calendar_date")
        .filter(is_weekday("calendar_date"))
        .selectExpr(
            "ticker",
            "calendar_date",
            "close_date",
            "close",
            "close_date < calendar_date AS filled",
        )
    )
