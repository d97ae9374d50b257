"""Parse provider responses into the formats that the loaders expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions import forms
from marketmill.functions.documents import bind_value

# Schemas for the fields extracted from RSS 2.0 feeds and price chart responses.
_RSS_SCHEMA = """
    channel struct<
        generator: string, title: string, link: string, language: string, webMaster: string,
        copyright: string, lastBuildDate: string, description: string,
        item: array<struct<
            title: string, link: string, pubDate: string, description: string,
            guid: struct<_VALUE: string, _isPermaLink: string>,
            source: struct<_VALUE: string, _url: string>>>>
"""
_CHART_SCHEMA = """
    chart struct<result: array<struct<
        timestamp: array<long>,
        events: struct<
            dividends: map<string, struct<amount: double>>,
            splits: map<string, struct<numerator: double, denominator: double>>>,
        indicators: struct<
            quote: array<struct<
                open: array<double>, high: array<double>, low: array<double>,
                close: array<double>, volume: array<long>>>,
            adjclose: array<struct<adjclose: array<double>>>>>>>
"""

# Captures the URL, title and publisher of a related article in an item's HTML description.
_RELATED_ITEM_PATTERN = (
    r'<li><a href="([^"]*)"[^>]*>([^<]*)</a>(?:&nbsp;|\s|<[^/>]*>)*([^<]*)'
)


def rss_to_news_document(rss_column: str) -> Column:
    """Convert the feed in ``rss_column`` to a JSON news search document; null if it is not RSS."""
    related_sql = ", ".join(
        f"regexp_extract_all(item.description, r'{_RELATED_ITEM_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    entry_sql = f"""struct(
        {_text_fields_sql("item.title", "title")}, {_link_fields_sql("item.link")},
        item.guid._VALUE AS id, item.guid._VALUE <=> item.link AS guidislink,
        {_date_fields_sql("item.pubDate", "published")},
        {_text_fields_sql("item.description", "summary", "text/html")},
        struct(item.source._url AS href, item.source._VALUE AS title) AS source,
        CAST(arrays_zip({related_sql}) AS array<struct<url: string, title: string, publisher: string>>)
            AS sub_articles
    )"""
    feed_sql = f"""struct(
        struct(channel.generator AS name) AS generator_detail, channel.generator AS generator,
        {_text_fields_sql("channel.title", "title")}, {_link_fields_sql("channel.link")},
        channel.language AS language,
        channel.webMaster AS publisher, struct(channel.webMaster AS email) AS publisher_detail,
        {_text_fields_sql("channel.copyright", "rights")},
        {_date_fields_sql("channel.lastBuildDate", "updated")},
        {_text_fields_sql("channel.description", "subtitle", "text/html")}
    )"""
    entries_sql = f"coalesce(transform(channel.item, item -> {entry_sql}), array())"
    document_sql = f"to_json(struct({feed_sql} AS feed, {entries_sql} AS entries))"
    channel_sql = f"from_xml({rss_column}, '{_RSS_SCHEMA}').channel"
    return F.expr(
        bind_value("channel", channel_sql, f"IF(channel IS NULL, NULL, {document_sql})")
    )


def _text_fields_sql(text_sql: str, name: str, media_type: str = "text/plain") -> str:
    return f"{text_sql} AS {name}, struct('{media_type}' AS type, {text_sql} AS value) AS {name}_detail"


def _link_fields_sql(url_sql: str) -> str:
    link_sql = f"struct('alternate' AS rel, 'text/html' AS type, {url_sql} AS href)"
    return f"array({link_sql}) AS links, {url_sql} AS link"


def _date_fields_sql(text_sql: str, name: str) -> str:
    fields = (
        "year",
        "month",
        "day",
        "hour",
        "minute",
        "second",
        "weekday",
        "dayofyear",
    )
    parts_sql = ", ".join(f"{field}(moment)" for field in fields)
    parsed_sql = bind_value(
        "moment",
        forms.parse_feed_timestamp(text_sql),
        f"IF(moment IS NULL, NULL, array({parts_sql}, 0))",
    )
    return f"{text_sql} AS {name}, {parsed_sql} AS {name}_parsed"


def parse_chart(body_column: str) -> Column:
    """Parse the price series from ``body_column``; null if it is not a price chart response."""
    return F.get(F.from_json(body_column, _CHART_SCHEMA)["chart"]["result"], 0)


def extract_chart_bars(downloads_df: DataFrame) -> DataFrame:
    """Explode the ``chart`` for each ticker, run date and fetch time into ``fetched_bars`` rows."""

    def build_value_sql(series: str) -> str:
        return f"get(get(chart.indicators.quote, 0).{series}, bar)"

    adj_close_sql = "get(get(chart.indicators.adjclose, 0).adjclose, bar)"
    split_sql = "chart.events.splits[string(second)]"
    return downloads_df.selectExpr(
        "*", "posexplode(chart.timestamp) AS (bar, second)"
    ).selectExpr(
        "ticker",
        "run_date",
        "fetched_at",
        "timestampadd(SECOND, second, TIMESTAMP_NTZ '1970-01-01') AS bar_time",
        *[
            f"{build_value_sql(price)} AS {price}_price"
            for price in ("open", "high", "low", "close")
        ],
        f"coalesce({adj_close_sql}, {build_value_sql('close')}) AS adj_close",
        f"{build_value_sql('volume')} AS volume",
        "coalesce(chart.events.dividends[string(second)].amount, 0) AS dividends",
        f"coalesce(try_divide({split_sql}.numerator, {split_sql}.denominator), 0) AS stock_splits",
    )
