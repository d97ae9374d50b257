"""Prices joined to news through the watchlist's ticker-to-company mapping."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.bars import BAR_KEY
from marketmill.operators.sequences import as_of_join
from marketmill.quality.assertions import require_primary_key

BAR_LENGTH = timedelta(minutes=60)
MART_KEY = ["ticker", "day"]


def build_daily_mart(
    closes: DataFrame, mentions: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return one row per watchlist ticker and day that has a close or news about its company."""
    prices = closes.withColumnRenamed("trade_date", "day").join(watchlist, "ticker")
    news = (
        mentions.filter("published_at IS NOT NULL")
        .groupBy("company", F.col("published_at").cast("date").alias("day"))
        .agg(F.count("*").alias("articles"))
        .join(watchlist, "company")
        .withColumnRenamed("company", "mentioned")
    )
    return prices.join(news, MART_KEY, "full").selectExpr(
        *MART_KEY,
        "coalesce(company, mentioned) AS company",
        "close",
        "daily_return",
        "coalesce(articles, 0) AS articles",
    )


def check_daily_mart(mart: DataFrame) -> None:
    """Validate the primary key of a newly written mart before it replaces the stored one."""
    require_primary_key(mart, MART_KEY)


def compute_price_reaction(
    bars: DataFrame, mentions: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute the return around publication for each article and ticker.

    Compares the last bar that ended before publication with the first that started after it.
    """
    articles = (
        mentions.filter("published_at IS NOT NULL")
        .join(watchlist, "company")
        .select("ticker", "id", "company", "published_at")
    )
    closes = bars.select(*BAR_KEY, "close")
    joined = as_of_join(
        articles, closes, ["ticker"], "published_at", "datetime", gap=BAR_LENGTH
    )
    return joined.selectExpr(
        *articles.columns,
        "before.datetime AS before_at",
        "before.close AS before_close",
        "after.datetime AS after_at",
        "after.close AS after_close",
        "after.close / before.close - 1 AS reaction",
    )
