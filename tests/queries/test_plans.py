"""Test the daily, build and maintenance jobs against pure-Python reference implementations."""

import math
from datetime import date, datetime, timedelta
from marketmill.plans import queries
from tests.support import models, plain
from tests.support.compare import assert_rows, distinct
from tests.support.documents import dumps
from tests.support.models import REPORT_SCHEMA, report
from tests.support.plain import greatest, group_by, least, parse_raw_row, total

RUN_TIMESTAMP = str(models.RUN_TIME)


def expected_download_rows(data):
    """Return the expected raw row for each landing file, keyed by ticker and run date."""

    def should_land(row):
        window_days = {4: 3, 5: 2}.get(row.run_date.weekday(), 1)
        in_window = (
            not row.bar_time
            or 0 <= (row.bar_time.date() - row.run_date).days < window_days
        )
        return in_window and plain.parse_landing_path(
            f"quotes/{row.ticker}/{row.run_date}.json"
        )

    def to_quote_record(row):
        numbers = [
            row.open_price,
            row.high_price,
            row.low_price,
            row.close_price,
            row.adj_close,
        ]
        numbers += [row.volume, row.dividends, row.stock_splits]
        values = [row.bar_time and row.bar_time.isoformat()]
        values += [None if n is None or not math.isfinite(n) else n for n in numbers]
        return {
            name: value for (name, _), value in zip(plain.QUOTE_FIELDS.values(), values)
        }

    raw_rows = {}
    valid_bars = filter(should_land, data.rows("fetched_bars"))
    for (ticker, day), rows in group_by(
        valid_bars, lambda row: (row.ticker, row.run_date)
    ).items():
        _, latest_fetch = max(group_by(rows, lambda row: row.fetched_at).items())
        latest_fetch.sort(key=lambda row: plain.nulls_last(row.bar_time))
        raw_rows[ticker, day] = parse_raw_row(
            dumps(list(map(to_quote_record, latest_fetch))), RUN_TIMESTAMP, ticker
        )
    return raw_rows


def test_land_downloads(run, data):
    def summarize_file(ticker, day, row):
        records = plain.quote_records([row])
        bar_times = [record.datetime for record in records]
        counts = len(records), sum(record.close is None for record in records)
        stats = (
            least(bar_times),
            greatest(bar_times),
            total(record.volume for record in records),
        )
        return f"quotes/{ticker}/{day}.json", ticker, day, *counts, *stats

    assert_rows(
        run(queries.quotes_land_downloads),
        "file_path string, ticker string, run_date date, records bigint, null_closes bigint, "
        "first_bar timestamp_ntz, last_bar timestamp_ntz, total_volume decimal(38,9)",
        [
            summarize_file(*key, row)
            for key, row in expected_download_rows(data).items()
        ],
    )


def get_md5_and_size(text):
    return (None, None) if text is None else (plain.md5(text), len(text.encode()))


def test_compaction(run, data):
    expected = []
    for source, rows in data.raw.items():
        for (text, ticker), loads in group_by(
            rows, lambda row: (row.text, row.ticker)
        ).items():
            (md5, size), times = get_md5_and_size(text), [load.loaded for load in loads]
            expected.append(
                (source, md5, ticker, size, len(times), least(times), greatest(times))
            )
    assert_rows(
        run(queries.raw_compaction),
        "source string, raw_uid string, _ticker string, value_bytes bigint, loads bigint, "
        "first_loaded timestamp_ntz, last_loaded timestamp_ntz",
        expected,
    )


def test_epoch_repair(run, data):
    def parse_epoch_millis(value):
        if (
            isinstance(value, plain.JsonNumber)
            and value.isdigit()
            and int(value) <= 253402300799999
        ):
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(value))
        return None

    fields = plain.QUOTE_FIELDS | {"datetime": ("Datetime", parse_epoch_millis)}
    records = [
        (row.ticker, plain.read_quote(item, fields))
        for row in data.raw["raw_quotes"]
        for item in plain.get_array(row.document)
    ]
    assert_rows(
        run(queries.quotes_epoch_repair),
        "_ticker string, datetime timestamp_ntz, open double, high double, low double, "
        "close double, adj_close double, volume decimal(38,9), dividends double, "
        "stock_splits decimal(38,9)",
        distinct(
            (ticker, *r.values)
            for ticker, r in records
            if r and r.datetime and r.priced
        ),
    )
