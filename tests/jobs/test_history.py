"""Test snapshots, upserts and incremental tables with repeated, reordered or interrupted runs."""

from datetime import date, datetime

import pytest

from marketmill.history import upserts
from marketmill.history.entries import EntriesTable
from marketmill.providers import NEWS
from tests.support import odd_rows
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.documents import LOADED_AT, make_news_entry, make_search_response

FIRST, SECOND, THIRD = (datetime(2024, 3, day) for day in (1, 2, 3))


@pytest.fixture
def names(table):
    return lambda *rows: table("id int, name string", rows)


def versions(df):
    return collect_sorted_rows(df.select("id", "valid_from", "valid_to", "name"))


@pytest.mark.parametrize(
    "upsert",
    [upserts.BARS_UPSERT, upserts.TRANSACTIONS_UPSERT, upserts.ARTICLES_UPSERT],
)
def test_upsert_is_idempotent_and_order_independent(spark, raw, tmp_path, upsert):
    provider = upsert.provider
    rows = getattr(odd_rows, provider.raw_table)()
    upsert.merge(raw(provider, *rows), tmp_path / "at once")
    for batch in (rows[1::2], rows[::2], rows[1::2]):
        upsert.merge(raw(provider, *batch), tmp_path / "in parts")
    expected = upsert.read(spark, tmp_path / "at once")
    actual = upsert.read(spark, tmp_path / "in parts")
    assert_rows(actual, expected.schema.toDDL(), collect_sorted_rows(expected))


def test_entries_refresh_skips_already_processed_loads(spark, raw, tmp_path):
    entries = EntriesTable(spark, tmp_path)
    for load_id in ("monday", "tuesday", "monday"):
        entries.refresh(
            raw(
                NEWS,
                (make_search_response("acme", make_news_entry(load_id)), LOADED_AT),
            ),
            load_id,
        )
    assert entries.processed_loads() == ["monday", "tuesday"]
    assert collect_sorted_rows(entries.stored.read().select("id")) == [
        ("monday",),
        ("tuesday",),
    ]
    assert len(list(tmp_path.glob("*/*/published_date=2024-02-05"))) == 2
