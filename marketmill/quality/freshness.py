"""Data freshness checks and load lag metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.articles import parse_searches
from marketmill.entities.bars import BAR_KEY, quote_records, trade_date
from marketmill.entities.loads import parse_load_time, with_load_order
from marketmill.functions import forms
from marketmill.functions.times import seconds_between, timestamp_literal
from marketmill.operators.quantiles import quantile, rank_values
from marketmill.operators.unions import union_all
from marketmill.staging.quotes import parse_records

WARN_AFTER = timedelta(days=1)


def check_source_freshness(
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    warn_after: timedelta = WARN_AFTER,
) -> DataFrame:
    """Report each raw table's latest load, with status 'warn' if none is within ``warn_after``.

    Only the load timestamp column is read.
    """
    checked_at = timestamp_literal(run_time)
    latest_loads = union_all(
        raw.select(parse_load_time().alias("loaded_at")).agg(
            F.lit(name).alias("source"),
            checked_at.alias("checked_at"),
            F.max("loaded_at").alias("max_loaded_at"),
            F.count_if(F.isnull("loaded_at")).alias("bad_stamps"),
        )
        for name, raw in sources.items()
    )
    age = seconds_between(F.col("max_loaded_at"), checked_at).cast("double")
    status = F.when(age <= warn_after.total_seconds(), "pass").otherwise("warn")
    return latest_loads.withColumns({"age_seconds": age, "status": status})


def check_ticker_freshness(
    raw_quotes: DataFrame,
    watchlist: DataFrame,
    run_time: datetime,
    warn_after: timedelta = WARN_AFTER,
) -> DataFrame:
    """Check freshness per ticker, since the table-level check can mask a stale ticker."""
    records = parse_records("raw_value", numbers=())
    loads = with_load_order(raw_quotes).selectExpr(
        "_ticker AS ticker", "loaded_at", f"array_max({records}.datetime) AS last_bar"
    )
    return _check_key_freshness(
        loads, watchlist, "ticker", "last_bar", run_time - warn_after
    )


def check_company_freshness(
    raw_news: DataFrame,
    watchlist: DataFrame,
    run_time: datetime,
    warn_after: timedelta = WARN_AFTER,
) -> DataFrame:
    """Check freshness per company, ignoring searches whose company cannot be parsed."""
    published = (
        f"transform(entries.published, text -> {forms.parse_feed_timestamp('text')})"
    )
    loads = parse_searches(raw_news).selectExpr(
        "company", "loaded_at", f"array_max({published}) AS last_published"
    )
    return _check_key_freshness(
        loads, watchlist, "company", "last_published", run_time - warn_after
    )


def _check_key_freshness(
    loads: DataFrame,
    watchlist: DataFrame,
    key: str,
    event_time_column: str,
    cutoff: datetime,
) -> DataFrame:
    """Return the load count, latest load and event times and status per loaded or watchlist key."""
    watchlist_keys = watchlist.select(key, F.lit(1).alias("listing"))
    combined = union_all([loads.withColumn("load", F.lit(1)), watchlist_keys]).filter(
        F.isnotnull(key)
    )
    last_loaded = F.max("loaded_at")
    status = (
        F.when(F.count("listing") == 0, "unlisted")
        .when(last_loaded.isNull(), "never")
        .when(last_loaded < timestamp_literal(cutoff), "warn")
        .otherwise("pass")
    )
    return combined.groupBy(key).agg(
        F.count("load").alias("loads"),
        last_loaded.alias("last_loaded"),
        F.max(event_time_column).alias(event_time_column),
        status.alias("status"),
    )


def compute_load_lag(
    raw_quotes: DataFrame, late_after: timedelta = WARN_AFTER
) -> DataFrame:
    """Compute exact daily statistics of the lag, in seconds, from bar start to first load."""
    lags = (
        quote_records(raw_quotes, values=())
        .groupBy(*BAR_KEY)
        .agg(F.min("loaded_at").alias("first_loaded"))
        .select(
            trade_date().alias("bar_date"),
            seconds_between(F.col("datetime"), F.col("first_loaded"))
            .cast("double")
            .alias("lag"),
        )
    )
    is_late = F.col("value") > late_after.total_seconds()
    return (
        rank_values(lags, ["bar_date"], "lag")
        .groupBy("bar_date")
        .agg(
            F.sum("copies").alias("bars"),
            F.sum(F.when(is_late, F.col("copies")).otherwise(0)).alias("late_bars"),
            quantile(0.5).alias("median_lag"),
            quantile(0.95).alias("p95_lag"),
            F.max("value").alias("max_lag"),
        )
    )
