"""Backtest a weekly momentum portfolio against an equal-weighted benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize

# Bands per unit of momentum. Ranking within bands avoids sorting a whole period in one task.
BANDS_PER_UNIT = 1000


def compute_momentum_positions(
    prices: DataFrame, lookback_weeks: int = 4, num_quantiles: int = 10
) -> DataFrame:
    """Return one row per period and candidate ticker, from daily ``adjusted_close`` prices.

    A period runs between the last trading days of consecutive weeks. A candidate needs a price at
    the period start and at the start ``lookback_weeks`` periods earlier. Of ``num_quantiles``
    momentum quantiles, the top one is ``held``, with its size rounded up. A ticker that stops
    trading keeps its last price to avoid survivorship bias.
    """
    trade_date = F.col("trade_date")
    weekly_prices = materialize(
        prices.groupBy("ticker", F.trunc(trade_date, "week").alias("week")).agg(
            F.max(trade_date).alias("trade_date"),
            F.max_by("adjusted_close", trade_date).alias("price"),
        )
    )
    # There is only one row per week, so the single-partition window and the broadcast are safe.
    week_window = Window.partitionBy(F.isnull("week")).orderBy("week")
    periods = weekly_prices.groupBy("week").agg(
        F.row_number().over(week_window).alias("period"),
        F.max(trade_date).alias("period_start"),
        F.lead(F.max(trade_date)).over(week_window).alias("period_end"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("period")
    price = F.col("price")
    start_price = F.when(trade_date == F.col("period_start"), price)
    lookback_price = F.max(start_price).over(
        ticker_window.rangeBetween(-lookback_weeks, -lookback_weeks)
    )
    end_price = F.coalesce(F.max(price).over(ticker_window.rangeBetween(1, 1)), price)
    candidates = materialize(
        weekly_prices.join(F.broadcast(periods), "week")
        .withColumn("momentum", F.round(F.try_divide(start_price, lookback_price), 6))
        .withColumn("growth", F.try_divide(end_price, price))
        .dropna(subset=["period_end"])
        .filter("momentum IS NOT NULL")
        .withColumn("band", F.floor(F.least("momentum", F.lit(1e9)) * BANDS_PER_UNIT))
    )

    period_window = Window.partitionBy("period")
    band_size = F.count("*")
    bands = candidates.groupBy("period", "band").agg(
        (
            F.sum(band_size).over(period_window.orderBy(F.desc("band"))) - band_size
        ).alias("stronger"),
        F.ceil(F.sum(band_size).over(period_window) / num_quantiles).alias("places"),
    )
    band_window = Window.partitionBy("period", "band").orderBy(
        F.desc("momentum"), "ticker"
    )
    is_held = F.col("stronger") + F.row_number().over(band_window) <= F.col("places")
    return null_safe_join(candidates, bands, ["period", "band"]).select(
        "period",
        "period_start",
        "period_end",
        "ticker",
        "momentum",
        "growth",
        is_held.alias("held"),
    )


def backtest(positions: DataFrame) -> DataFrame:
    """Compute holdings, new positions (``entered``), growth and cumulative ``equity`` per period."""
    # Partitioning by a constant is safe: there is only one row per week.
    global_window = Window.partitionBy(F.isnull("period")).orderBy("period")
    position_window = Window.partitionBy("ticker", "held").orderBy("period")
    previous_periods = positions.groupBy("period").agg(
        F.lag("period").over(global_window).alias("previous")
    )
    is_unchanged = F.coalesce(
        F.lag("period").over(position_window) == F.col("previous"), F.lit(False)
    )
    return (
        positions.join(F.broadcast(previous_periods), "period")
        .withColumn("entered", F.col("held") & ~is_unchanged)
        .groupBy("period", "period_start", "period_end")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("held").alias("holdings"),
            F.count_if("entered").alias("entered"),
            F.avg(F.when(F.col("held"), F.col("growth"))).alias("portfolio_growth"),
            F.avg("growth").alias("benchmark_growth"),
        )
        .withColumn("equity", F.product("portfolio_growth").over(global_window))
        .drop("period")
    )
