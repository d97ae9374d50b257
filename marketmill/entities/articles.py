"""Parse news searches into feed entries, articles and company mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketmill.entities.loads import LOAD_ORDER, with_parsed_fields
from marketmill.functions import forms
from marketmill.functions.documents import TEXT, struct_type, struct_array_type
from marketmill.operators.ranking import get_latest_per_key

_ENTRY_FIELDS = {
    "id": TEXT,
    "title": TEXT,
    "link": TEXT,
    "published": TEXT,
    "source": struct_type({"title": TEXT}),
    "sub_articles": struct_array_type({"url": TEXT, "title": TEXT, "publisher": TEXT}),
}
_SEARCH_FIELDS = {
    "feed": struct_type({"link": TEXT}),
    "entries": struct_array_type(_ENTRY_FIELDS),
}


def extract_search_company(link: str) -> str:
    """Extract the company from the feed link's first query term, the only place it is recorded."""
    return rf"nullif(regexp_extract({link}, r'\?q=([^+&]*)', 1), '')"


def extract_search_date(link: str) -> str:
    """Extract the logical date following the link's first ``+after:``, or null if there is none."""
    date_text = rf"regexp_extract({link}, r'\+after:({forms.DATE_PATTERN})?', 1)"
    return f"try_cast({date_text} AS date)"


def parse_searches(raw: DataFrame) -> DataFrame:
    """Parse every loaded search into its ``company``, ``link`` and ``entries``."""
    return with_parsed_fields(raw, _SEARCH_FIELDS, "search").selectExpr(
        f"{extract_search_company('search.feed.link')} AS company",
        "search.feed.link",
        "search.entries",
        "loaded_at",
        "raw_uid",
    )


def article_entries(raw: DataFrame) -> DataFrame:
    """Return entries with a non-null id across all loads, along with the searched ``company``."""
    return (
        parse_searches(raw)
        .selectExpr("*", "posexplode(entries) AS (position, entry)")
        .filter("entry.id IS NOT NULL")
        .selectExpr(
            "company",
            "entry.id",
            "entry.title",
            "entry.link",
            "entry.source.title AS publisher",
            "entry.published",
            f"{forms.parse_feed_timestamp('entry.published')} AS published_at",
            "entry.sub_articles",
            *LOAD_ORDER,
        )
    )


def get_latest_articles(entries: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each article."""
    return get_latest_per_key(entries, ["id"], LOAD_ORDER).drop("company")


def current_mentions(entries: DataFrame) -> DataFrame:
    """Return the most recently loaded entry for each (company, article) pair."""
    return get_latest_per_key(
        entries.filter("company IS NOT NULL"), ["company", "id"], LOAD_ORDER
    )
