"""Completeness checks that find expected data missing from the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.entities.articles import extract_search_date, parse_searches
from marketmill.entities.bars import (
    trade_date_window,
    has_valid_close,
    quote_records,
    trade_date,
)
from marketmill.entities.loads import parse_load_time
from marketmill.entities.transactions import parse_account_pages
from marketmill.functions import forms
from marketmill.functions.documents import is_array, parse_json
from marketmill.functions.keys import row_hash
from marketmill.functions.times import is_weekday, next_weekday
from marketmill.operators.joins import null_safe_join
from marketmill.operators.ranking import get_latest_per_key
from marketmill.operators.sequences import with_running_extremes
from marketmill.operators.unions import union_all
from marketmill.providers import NEWS, QUOTES
from marketmill.session import materialize
from marketmill.sources.landing import with_layout_columns
from marketmill.staging.payments import PAGE_COUNTS

REPORT_KEY = ("account_number", "window_start", "window_end")


def find_missing_days(raw_quotes: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each ticker's first and last trade date.

    A trading day is a weekday on which any ticker has a close, so holidays do not count as gaps.
    """
    ticker_dates = materialize(
        quote_records(raw_quotes, ["close"])
        .filter(has_valid_close() & is_weekday(trade_date()))
        .select("ticker", trade_date().alias("trade_date"))
        .distinct()
    )
    # Safe to broadcast: there is at most one row per calendar date.
    trading_days = F.broadcast(ticker_dates.selectExpr("trade_date AS day").distinct())
    gap_dates = F.sequence(F.date_add("trade_date", 1), F.date_sub("next_date", 1))
    return (
        ticker_dates.withColumn(
            "next_date", F.lead("trade_date").over(trade_date_window())
        )
        .filter(F.col("next_date") > next_weekday("trade_date"))
        .withColumn("day", F.explode(gap_dates))
        .join(trading_days, "day")
        .groupBy("ticker", "trade_date")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("missing_days"),
        )
        .drop("trade_date")
    )


def find_missing_searches(
    raw_news: DataFrame,
    files: DataFrame,
    watchlist: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find each watchlist company's days with no valid search loaded, marked 'load' or 'fetch'.

    One search is expected per day, from the company's earliest loaded or landed search (but not
    before ``start_date``) through ``end_date``. A search is valid if its entries are an array,
    even an empty one.
    """
    loaded = parse_searches(raw_news).selectExpr(
        "company",
        f"{extract_search_date('link')} AS logical_date",
        "entries IS NOT NULL AS loaded",
    )
    is_valid = F.expr(is_array(parse_json("file_text"), "entries")).alias("landed")
    landed = (
        with_layout_columns(files)
        .filter(F.col("provider") == NEWS.name)
        .select(F.col("file_key").alias("company"), "logical_date", is_valid)
    )
    search_key = ["company", "logical_date"]
    search_status = materialize(
        union_all([loaded, landed])
        .groupBy(search_key)
        .agg(F.max("loaded").alias("loaded"), F.max("landed").alias("landed"))
        .join(watchlist, "company", "left_semi")
    ).filter("logical_date IS NOT NULL")
    company_window = Window.partitionBy("company").orderBy("logical_date")
    gap_window = Window.partitionBy("company", "gap")
    return (
        search_status.groupBy("company")
        .agg(F.greatest(F.min("logical_date"), F.lit(start_date)).alias("since"))
        .filter(F.col("since") <= end_date)
        .select(
            "company",
            F.explode(F.sequence("since", F.lit(end_date))).alias("logical_date"),
        )
        .join(search_status, search_key, "left")
        .filter("NOT loaded <=> true")
        .withColumn(
            "gap", F.date_sub("logical_date", F.row_number().over(company_window))
        )
        .select(
            *search_key,
            F.when(F.col("landed"), "load").otherwise("fetch").alias("action"),
            F.min("logical_date").over(gap_window).alias("gap_start"),
            F.count("*").over(gap_window).alias("gap_days"),
        )
    )


def reconcile_landing(
    files: DataFrame, raw_news: DataFrame, raw_quotes: DataFrame
) -> DataFrame:
    """Count the loads that exactly match each landed file (``file_path``, ``file_text``).

    Both sides are hashed before the join to avoid shuffling full documents.
    """
    content_hash = F.expr(row_hash("provider", "raw_value", "_ticker")).alias("content")
    raw = union_all(
        table.withColumn("provider", F.lit(provider.name))
        for provider, table in ((NEWS, raw_news), (QUOTES, raw_quotes))
    )
    loaded = raw.groupBy(content_hash).agg(
        F.count("*").alias("loads"), F.max(parse_load_time()).alias("last_loaded")
    )
    expected = (
        with_layout_columns(files)
        .withColumnRenamed("file_text", "raw_value")
        .withColumn(
            "_ticker", F.when(F.col("provider") == QUOTES.name, F.col("file_key"))
        )
        .select("*", content_hash, (F.col("raw_value") == "").alias("is_empty"))
    )
    load_count = F.coalesce("loads", F.lit(0))
    status = (
        F.when(F.isnull("provider"), "stray")
        .when(F.col("is_empty"), "empty")
        .when(load_count == 0, "missing")
        .when(load_count == 1, "loaded")
        .otherwise("repeated")
    )
    return null_safe_join(expected, loaded, ["content"], "left").select(
        "file_path",
        "provider",
        "file_key",
        "logical_date",
        load_count.alias("loads"),
        "last_loaded",
        status.alias("status"),
    )


def check_page_completeness(raw_payments: DataFrame) -> DataFrame:
    """Compare declared and loaded page and item counts for each account and report window."""
    numbered_pages = _parse_report_pages(raw_payments).filter("page IS NOT NULL")
    latest_loads = get_latest_per_key(
        numbered_pages, [*REPORT_KEY, "page"], ["loaded_at", "raw_uid"]
    )
    latest_pages = materialize(latest_loads.drop("loaded_at", "raw_uid"))
    page_totals = latest_pages.groupBy(*REPORT_KEY).agg(
        F.max("total_pages").alias("total_pages")
    )

    expected_pages = F.when(
        F.isnotnull("total_pages"), F.greatest("total_pages", F.lit(0))
    )
    missing_pages = expected_pages - F.count_if(
        F.col("page").between(1, F.col("total_pages"))
    )
    is_complete = F.expr("(missing_pages = 0 AND items_loaded = total_items) <=> true")
    return (
        null_safe_join(latest_pages.drop("total_pages"), page_totals, REPORT_KEY)
        .groupBy(*REPORT_KEY, "total_pages")
        .agg(
            F.max("total_items").alias("total_items"),
            F.count("*").alias("pages_loaded"),
            F.sum("items").alias("items_loaded"),
            missing_pages.alias("missing_pages"),
        )
        .withColumn("complete", is_complete)
    )


def find_missing_windows(raw_payments: DataFrame) -> DataFrame:
    """Find time ranges between each account's first and last report that no loaded report covers.

    ``check_page_completeness`` cannot detect an entirely missing report, as it has no page count.
    Windows may overlap. A gap starts at a window's end if no window that has started by then
    extends past it.
    """
    windows = _parse_report_pages(raw_payments).filter("window_start < window_end")
    bounds = (
        windows.select(
            *REPORT_KEY, F.explode(F.array("window_start", "window_end")).alias("bound")
        )
        .groupBy("account_number", "bound")
        .agg(F.max("window_end").alias("reach"))
    )
    bound = F.col("bound")
    max_window_end = F.col("reach")
    timeline = with_running_extremes(
        bounds,
        ["account_number"],
        "bound",
        greatest_so_far={"gap_start": max_window_end},
        least_to_come={"gap_end": F.when(max_window_end > bound, bound)},
    )
    return timeline.filter("gap_start = bound AND gap_end IS NOT NULL").selectExpr(
        "account_number",
        "gap_start",
        "gap_end",
        "bigint(gap_end - gap_start) AS missing_seconds",
    )


def _parse_report_pages(raw_payments: DataFrame) -> DataFrame:
    """Parse the report key and counts of each page load, dropping rows with an incomplete key."""
    pages = parse_account_pages(raw_payments).selectExpr(
        "account_number",
        f"{forms.parse_utc_timestamp('page.start_date')} AS window_start",
        f"{forms.parse_utc_timestamp('page.end_date')} AS window_end",
        *[f"{forms.count(f'page.{name}')} AS {name}" for name in PAGE_COUNTS],
        "coalesce(array_size(page.transaction_details), 0) AS items",
        "loaded_at",
        "raw_uid",
    )
    return pages.dropna(subset=REPORT_KEY)
