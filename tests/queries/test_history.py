"""Compare snapshots and upserted tables with pure-Python reference implementations."""

from datetime import datetime
from itertools import groupby, zip_longest

import pytest

from marketmill.history import queries
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.models import compute_text_hash
from tests.support.plain import (
    greatest,
    group_by,
    get_latest_per_key,
    least,
    nulls_first,
)

RUN_TIMES = [datetime(2024, 3, 1), datetime(2024, 4, 15), datetime(2024, 5, 2)]


def get_batch_index(loaded_at):
    return sum(
        loaded_at is not None and loaded_at >= cutoff for cutoff in RUN_TIMES[:-1]
    )


def versions(states, get_tracked_values):
    """Convert ordered (time, state) pairs to SCD Type 2 rows of (state, valid_from, valid_to)."""
    changes = [
        next(group)
        for _, group in groupby(states, key=lambda pair: get_tracked_values(pair[1]))
    ]
    end_times = [time for time, _ in changes[1:]]
    return [
        (state, start, end) for (start, state), end in zip_longest(changes, end_times)
    ]


def expected_raw_versions(data, source):
    """Yield (uid, raw row, valid_from, valid_to), with each run reading all rows loaded so far."""
    for uid, records in group_by(
        data.raw[source], lambda row: compute_text_hash(source, row)
    ).items():
        records.sort(
            key=lambda row: nulls_first(row.loaded, row.stamp, row.text, row.ticker)
        )
        rows_by_run = [
            [row for row in records if get_batch_index(row.loaded) <= i]
            for i in range(3)
        ]
        states = [
            (time, rows[-1]) for time, rows in zip(RUN_TIMES, rows_by_run) if rows
        ]
        for version in versions(states, lambda row: (row.text, row.ticker, row.stamp)):
            yield uid, *version


@pytest.mark.parametrize("provider", ["news", "payments", "quotes"])
def test_raw_snapshot(run, data, provider):
    has_ticker = provider == "quotes"
    assert_rows(
        run(getattr(queries, f"{provider}_snapshot")),
        f"uid string, raw_value string, {'_ticker string,' * has_ticker} _loaded_at string, "
        "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            (
                uid,
                row.text,
                *[row.ticker] * has_ticker,
                row.stamp,
                (uid, start),
                start,
                start,
                end,
            )
            for uid, row, start, end in expected_raw_versions(data, f"raw_{provider}")
        ],
        hashed="scd_id",
    )


def test_upsert_bars(run, data):
    bars = get_latest_per_key(
        [r for r in data.quotes if r.priced], lambda r: (r.ticker, r.datetime)
    )
    assert_rows(
        run(queries.quotes_upsert_bars),
        "ticker string, datetime timestamp_ntz, open double, high double, low double, "
        "close double, adj_close double, volume decimal(38,9), dividends double, "
        "stock_splits decimal(38,9), loaded_at timestamp_ntz",
        [(bar.ticker, *bar.values, bar.row.loaded) for bar in bars],
    )


def test_upsert_transactions(run, data):
    assert_rows(
        run(queries.payments_upsert_transactions),
        "account_number string, transaction_id string, payer string, reference_id string, "
        "event_code string, status string, invoice_id string, initiated_at timestamp_ntz, "
        "updated_at timestamp_ntz, currency string, amount decimal(18,2), loaded_at timestamp_ntz",
        [
            (t.account, t.id, t.payer, t.reference, t.code, t.status, t.invoice)
            + (t.initiated, t.updated, t.currency, t.amount, t.loaded)
            for t in data.transactions
        ],
    )


def test_upsert_articles(run, data):
    load_times = {
        article_id: [entry.loaded for entry in entries]
        for article_id, entries in group_by(
            data.entries, lambda entry: entry.id
        ).items()
    }
    assert_rows(
        run(queries.news_upsert_articles),
        "id string, title string, link string, publisher string, published_at timestamp_ntz, "
        "first_loaded timestamp_ntz, last_loaded timestamp_ntz",
        [
            (
                a.id,
                a.title,
                a.link,
                a.publisher,
                a.at,
                least(load_times[a.id]),
                greatest(load_times[a.id]),
            )
            for a in data.articles
        ],
    )


def test_entries_incremental(run, data):
    entries = [
        (
            get_batch_index(row.loaded),
            plain.parse_published_time(plain.get(entry, "published")),
            entry,
        )
        for row in data.raw["raw_news"]
        for entry in plain.get_array(row.document, "entries")
    ]
    expected = []
    for refresh in range(3):
        stored = [entry for entry in entries if entry[0] <= refresh]
        for day, day_entries in group_by(
            stored, lambda entry: entry[1] and entry[1].date()
        ).items():
            article_ids = {plain.text(entry, "id") for *_, entry in day_entries} - {
                None
            }
            added = sum(batch == refresh for batch, *_ in day_entries)
            expected.append(
                (refresh + 1, day, len(day_entries), added, len(article_ids))
            )
    assert_rows(
        run(queries.news_entries_incremental),
        "refresh int, published_date date, entries bigint, added bigint, articles bigint",
        expected,
    )


def test_status_history(run, data):
    def get_tracked_values(state):
        return state.status, state.currency, state.amount

    expected = []
    valid_records = [
        t for t in data.transaction_records if t.id is not None and t.updated
    ]
    for key, records in group_by(valid_records, lambda t: (t.account, t.id)).items():
        states = sorted(
            (t.updated, t) for t in get_latest_per_key(records, lambda t: t.updated)
        )
        expected += [
            (*key, version, *get_tracked_values(state), *valid_range)
            for version, (state, *valid_range) in enumerate(
                versions(states, get_tracked_values), 1
            )
        ]
    assert_rows(
        run(queries.payments_status_history),
        "account_number string, transaction_id string, version int, status string, "
        "currency string, amount decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz",
        expected,
    )
