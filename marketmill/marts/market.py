"""Cross-ticker metrics: top movers, market beta and return correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.marts.prices import LIKELY_SPLIT_THRESHOLD
from marketmill.operators.pairs import find_similar_pairs
from marketmill.operators.quantiles import quantile, rank_values
from marketmill.operators.ranking import top_k
from marketmill.session import materialize

MIN_RETURNS = 20


def find_top_movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ticker."""
    daily_return = F.col("daily_return")
    side = F.when(daily_return > 0, "gainer").otherwise("loser")
    movers = closes.filter(daily_return != 0).withColumn("side", side)
    ranked = top_k(
        movers, ["trade_date", "side"], [F.abs(daily_return).desc(), "ticker"], top_n
    )
    return ranked.select(
        "trade_date", "side", "rank", "ticker", "close", "daily_return"
    )


def compute_market_beta(closes: DataFrame) -> DataFrame:
    """Compute each ticker's beta and correlation against the exact median return of all tickers."""
    returns = materialize(
        closes.selectExpr("ticker", "trade_date", "daily_return AS own").dropna()
    )
    market_returns = (
        rank_values(returns, ["trade_date"], "own")
        .groupBy("trade_date")
        .agg(quantile(0.5).alias("market"))
    )

    def variance(column: str) -> Column:
        return F.when(F.min(column) < F.max(column), F.var_pop(column))

    covariance = F.covar_pop("own", "market")
    stddev_product = F.sqrt(variance("market") * variance("own"))
    # Safe to broadcast: there is only one market return per date.
    return (
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            F.try_divide(covariance, variance("market")).alias("beta"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(F.col("days") >= MIN_RETURNS)
    )


def find_correlated_pairs(closes: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find ticker pairs whose daily returns have a correlation of at least ``threshold``.

    Missing returns are treated as 0. Correlations are exact, but the hash-based candidate search
    can miss up to about one pair in 500.
    """
    valid_closes = closes.filter(F.abs("daily_return") <= LIKELY_SPLIT_THRESHOLD)
    returns = materialize(valid_closes.select("ticker", "trade_date", "daily_return"))
    # Safe to collect: the number of trading days bounds this list and every ticker's series.
    dates = sorted(
        row.trade_date for row in returns.select("trade_date").distinct().collect()
    )
    zeros_by_date = F.map_from_arrays(
        F.lit(dates).cast("array<date>"), F.array_repeat(F.lit(0.0), len(dates))
    )
    returns_by_date = F.map_from_entries(
        F.collect_list(F.struct("trade_date", "daily_return"))
    )
    filled = F.map_zip_with(
        zeros_by_date, "own", lambda _, zero, value: F.coalesce(value, zero)
    )
    centred = F.transform(
        "series", lambda value: value - F.col("total") / F.size("series")
    )
    l2_norm = F.sqrt(
        F.aggregate("centred", F.lit(0.0), lambda acc, value: acc + value * value)
    )
    vectors = (
        returns.groupBy("ticker")
        .agg(returns_by_date.alias("own"), F.sum("daily_return").alias("total"))
        .filter(F.size("own") >= MIN_RETURNS)
        .withColumn("series", F.map_values(filled))
        .filter(F.array_min("series") < F.array_max("series"))
        .withColumn("centred", centred)
        .select(
            F.col("ticker").alias("item"),
            F.zip_with(
                "centred", F.array_repeat(l2_norm, len(dates)), F.try_divide
            ).alias("vector"),
        )
    )
    return find_similar_pairs(vectors, len(dates), threshold).toDF(
        "ticker_a", "ticker_b", "correlation"
    )
