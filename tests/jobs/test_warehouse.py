"""Tests for landing, loading and publishing, including failures and restarts."""

import os
from datetime import date, datetime

import pytest
from marketmill.sources.catalog import resolve_namespace
from marketmill.sources.landing import write_files
from marketmill.staging import news
from marketmill.staging.quotes import BARS
from tests.support.compare import collect_sorted_rows
from tests.support.documents import make_news_entry, page, quotes, make_search_response

RUN_TIME = datetime(2024, 2, 7)
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def make_fetched_bar(hour, close):
    return (
        "acme",
        MONDAY,
        RUN_TIME,
        datetime(2024, 2, 5, hour),
        *[close] * 5,
        100,
        0.0,
        0.0,
    )


def read_raw_values(raw_table):
    return [
        text for (text,) in collect_sorted_rows(raw_table.read().select("raw_value"))
    ]


def test_write_files_rejects_path_traversal(table, landing):
    with pytest.raises(Exception, match="inside the landing folder"):
        write_files(
            table("file_path string, file_text string", [("../out.json", "[]")]),
            landing,
        )


def test_resolve_namespace_trims_whitespace_and_defaults_to_public():
    assert [*map(resolve_namespace, [" news ", " ", None])] == [
        "news",
        "public",
        "public",
    ]
