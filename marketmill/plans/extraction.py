"""Fetch every key and logical date from the providers, as input for the daily jobs.

Each function returns a log with one row per request. Its ``outcome`` is 'fetched', 'empty',
'unreadable' or 'failed', and no outcome blocks another request. Keys that are not valid
folder names in the landing layout are skipped and logged as 'invalid_key'.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.documents import is_valid_json
from marketmill.functions.times import is_weekday, next_weekday, timestamp_literal
from marketmill.operators.unions import union_all
from marketmill.providers import NEWS, PAYMENTS, QUOTES, Provider
from marketmill.session import run_concurrently, configure
from marketmill.sources import responses
from marketmill.sources.downloads import land_downloads
from marketmill.sources.http import Endpoint
from marketmill.sources.landing import is_valid_key, landing_path, write_files
from marketmill.sources.tables import StoredTable, store

SECONDS_PER_DAY = 86400


def extract(
    watchlist_df: DataFrame,
    dates: Sequence[date],
    endpoints: Mapping[Provider, Endpoint],
    output: str,
    run_time: datetime,
) -> DataFrame:
    """Extract from every provider that has an endpoint; store and return the log.

    Files go to ``OUTPUT/landing`` and payment reports to the table ``OUTPUT/payment_responses``.
    """
    spark = configure(watchlist_df.sparkSession)
    landing_dir = f"{output}/landing"
    responses_path = f"{output}/payment_responses"
    extractors = {
        NEWS: lambda endpoint: extract_news(watchlist_df, dates, endpoint, landing_dir),
        QUOTES: lambda endpoint: extract_quotes(
            watchlist_df, dates, endpoint, landing_dir, run_time
        ),
        PAYMENTS: lambda endpoint: extract_payments(
            spark, dates, endpoint, responses_path
        ),
    }
    logs = run_concurrently(
        spark, lambda provider: extractors[provider](endpoints[provider]), endpoints
    )
    return store(union_all(logs), f"{output}/extract_log")


def extract_news(
    watchlist_df: DataFrame, dates: Sequence[date], endpoint: Endpoint, landing_dir: str
) -> DataFrame:
    """Query an RSS endpoint once per company and date.

    The placeholders are ``{key}``, ``{start}`` and ``{end}``.
    """
    requests_df = _build_requests(
        watchlist_df.selectExpr("company AS key").dropna().distinct(), dates
    )
    day = F.col("logical_date")
    responses_df = endpoint.fetch(
        requests_df.filter(is_valid_key("key")),
        key=F.col("key"),
        start=day,
        end=F.date_add(day, 1),
    ).withColumn("file_text", responses.rss_to_news_document("body"))
    files_df = responses_df.withColumn(
        "file_path", landing_path(NEWS, "key", "logical_date")
    )
    write_files(files_df.filter("file_text IS NOT NULL"), landing_dir)
    return _build_extraction_log(
        NEWS, responses_df, F.when(F.isnull("file_text"), "unreadable"), requests_df
    )


def extract_quotes(
    watchlist_df: DataFrame,
    dates: Sequence[date],
    endpoint: Endpoint,
    landing_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Download a chart per ticker and weekday.

    The placeholders are ``{key}``, and ``{start}`` and ``{end}`` in epoch seconds.
    """
    tickers_df = watchlist_df.selectExpr("ticker AS key")
    requests_df = _build_requests(tickers_df, dates).filter(is_weekday("logical_date"))
    start, end = (
        F.unix_date(day).cast("long") * SECONDS_PER_DAY
        for day in (F.col("logical_date"), next_weekday("logical_date"))
    )
    responses_df = endpoint.fetch(
        requests_df.filter(is_valid_key("key")), key=F.col("key"), start=start, end=end
    ).withColumn("chart", responses.parse_chart("body"))
    downloads_df = responses_df.withColumnsRenamed(
        {"key": "ticker", "logical_date": "run_date"}
    )
    bars_df = responses.extract_chart_bars(
        downloads_df.withColumn("fetched_at", timestamp_literal(run_time))
    )
    land_downloads(bars_df, landing_dir)
    has_bars = F.exists("chart.timestamp", lambda ts: (ts >= start) & (ts < end))
    payload_issue = F.when(F.isnull("chart"), "unreadable").when(
        ~has_bars.eqNullSafe(True), "empty"
    )
    return _build_extraction_log(QUOTES, responses_df, payload_issue, requests_df)


def extract_payments(
    spark: SparkSession, dates: Sequence[date], endpoint: Endpoint, output: str
) -> DataFrame:
    """Fetch all pages of each date's report, and append the new ones to the table at ``output``.

    The placeholders are ``{start}`` and ``{end}``, as timestamps with a UTC offset, and ``{page}``.
    """
    day = F.col("logical_date")
    midnight = F.lit("T00:00:00+00:00")
    start, end = (
        F.concat(bound.cast("string"), midnight) for bound in (day, F.date_add(day, 1))
    )

    def fetch_pages(requests_df: DataFrame) -> DataFrame:
        return endpoint.fetch(requests_df, start=start, end=end, page=F.col("page"))

    first_pages_df = fetch_pages(
        _build_requests(spark.range(1).selectExpr("1 AS page"), dates)
    )
    total_pages = F.get_json_object("body", "$.total_pages").try_cast("int")
    remaining_pages = F.explode(
        F.when(total_pages > 1, F.sequence(F.lit(2), total_pages))
    ).alias("page")
    responses_df = first_pages_df.unionByName(
        fetch_pages(first_pages_df.select(day, remaining_pages))
    )
    bodies_df = (
        responses_df.filter("error IS NULL")
        .select(day, "body")
        .toDF("run_date", "response_text")
    )
    table = StoredTable(spark, output)
    if table.batches():
        existing_df = table.read().filter(F.col("run_date").isin(list(dates)))
        bodies_df = bodies_df.join(existing_df, bodies_df.columns, "left_anti")
    table.append(bodies_df)
    pages_df = responses_df.withColumn("key", F.format_string("page-%d", "page"))
    return _build_extraction_log(
        PAYMENTS,
        pages_df,
        F.when(~F.expr(is_valid_json("body")), "unreadable"),
        pages_df,
    )


def _build_requests(keys_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    return keys_df.withColumn(
        "logical_date", F.explode(F.lit(list(dates)).cast("array<date>"))
    )


def _build_extraction_log(
    provider: Provider,
    responses_df: DataFrame,
    payload_issue: Column,
    requests_df: DataFrame,
) -> DataFrame:
    outcome = F.coalesce(
        F.when(F.isnotnull("error"), "failed"), payload_issue, F.lit("fetched")
    )
    attempted_df = responses_df.withColumns(
        {"outcome": outcome, "bytes": F.octet_length("body")}
    )
    skipped_df = requests_df.filter(~is_valid_key("key")).withColumn(
        "outcome", F.lit("invalid_key")
    )
    return union_all([attempted_df, skipped_df]).select(
        F.lit(provider.name).alias("provider"),
        "key",
        "logical_date",
        "outcome",
        "bytes",
        "error",
    )
