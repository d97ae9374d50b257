"""Per-ticker trend and risk indicators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.entities.bars import BAR_KEY, trade_date_window
from marketmill.functions.times import timestamp_literal
from marketmill.operators.ranking import top_k
from marketmill.operators.sequences import with_running_extremes
from marketmill.operators.smoothing import with_moving_averages


def compute_rolling_indicators(closes: DataFrame, days: int = 20) -> DataFrame:
    """Compute the close's SMA and return volatility over ``days``, null until the window is full."""
    window = trade_date_window().rowsBetween(1 - days, Window.currentRow)

    def aggregate_full_window(column: str, agg_expr: Column) -> Column:
        return F.when(F.count(column).over(window) == days, agg_expr.over(window))

    return closes.select(
        "ticker",
        "trade_date",
        "close",
        "daily_return",
        aggregate_full_window("close", F.avg("close")).alias(f"sma_{days}"),
        aggregate_full_window("daily_return", F.stddev_samp("daily_return")).alias(
            f"volatility_{days}"
        ),
    )


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    if signal in (fast, slow):
        raise ValueError("the signal's span must differ from the other two")
    spans = {f"ema_{span}": span for span in (fast, slow, signal)}
    with_emas = with_moving_averages(
        bars.select(*BAR_KEY, "close"), ["ticker"], "datetime", "close", spans
    )

    def apply_signal_ema(span: int) -> Column:
        # By partial fractions, an EMA of an EMA is a weighted sum of the two individual
        # EMAs. This avoids a second pass over the series.
        ema = F.col(f"ema_{span}")
        signal_ema = F.col(f"ema_{signal}")
        return ema + (ema - signal_ema) * ((signal - 1) / (span - signal))

    macd_columns = {
        "macd": F.col(f"ema_{fast}") - F.col(f"ema_{slow}"),
        "signal": apply_signal_ema(fast) - apply_signal_ema(slow),
    }
    return with_emas.withColumns(macd_columns).drop(f"ema_{signal}")


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery time."""
    negated_time = timestamp_literal(datetime(1970, 1, 1)) - F.col("datetime")
    peak = F.struct("close", negated_time.alias("earliness"), "datetime")
    with_peaks = with_running_extremes(
        bars.select(*BAR_KEY, "close"), ["ticker"], "datetime", {"peak": peak}
    )

    # A drawdown ends at the next bar that closes at its running peak, possibly in a later block.
    peak_time = F.when(F.col("close") == F.col("peak.close"), F.col("datetime"))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    later_bars_window = preceding_rows.partitionBy("ticker", "block").orderBy(
        F.desc("datetime")
    )
    later_blocks_window = preceding_rows.partitionBy("ticker").orderBy(F.desc("block"))
    drawdown = F.struct(
        (1 - F.col("close") / F.col("peak.close")).alias("depth"),
        negated_time.alias("earliness"),
        "peak",
        "datetime",
        "close",
        F.min(peak_time).over(later_bars_window).alias("over_at"),
    )
    block_drawdowns = (
        with_peaks.withColumn("fall", drawdown)
        .groupBy("ticker", "block")
        .agg(F.max("fall").alias("fall"), F.min(peak_time).alias("first_at_peak"))
        .withColumn("next_at_peak", F.min("first_at_peak").over(later_blocks_window))
    )
    return top_k(
        block_drawdowns, ["ticker"], [F.desc("fall.depth"), "block"], 1
    ).selectExpr(
        "ticker",
        "fall.depth AS max_drawdown",
        "fall.peak.datetime AS peak_at",
        "fall.peak.close AS peak_close",
        "fall.datetime AS trough_at",
        "fall.close AS trough_close",
        "coalesce(fall.over_at, next_at_peak) AS recovered_at",
    )
