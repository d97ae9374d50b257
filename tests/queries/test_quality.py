"""Test the data quality checks against pure-Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from marketmill.quality import queries
from tests.support import models, plain
from tests.support.compare import assert_rows, distinct, collect_sorted_rows
from tests.support.models import RUN_TIME, content_key, compute_text_hash
from tests.support.plain import (
    greatest,
    group_by,
    get_latest_per_key,
    least,
    drop_missing,
)


def test_warehouse_tests(run, data):
    expected = [
        row for source, raw in data.raw.items() for row in models.report(source, raw)
    ]
    assert Counter(row[2] for row in expected) == {"not_null": 49, "unique": 7}
    assert_rows(run(queries.warehouse_tests), models.REPORT_SCHEMA, expected)


def test_source_freshness(run, data):
    expected = []
    for source, rows in data.raw.items():
        last_loaded = greatest(row.loaded for row in rows)
        age = (RUN_TIME - last_loaded).total_seconds()
        invalid_count = sum(row.loaded is None for row in rows)
        expected.append(
            (
                source,
                RUN_TIME,
                last_loaded,
                invalid_count,
                age,
                "warn" if age > 86400 else "pass",
            )
        )
    assert_rows(
        run(queries.source_freshness),
        "source string, checked_at timestamp_ntz, max_loaded_at timestamp_ntz, bad_stamps bigint, "
        "age_seconds double, status string",
        expected,
    )


def status(is_listed, last_loaded):
    if not is_listed:
        return "unlisted"
    if last_loaded is None:
        return "never"
    return "warn" if RUN_TIME - last_loaded > timedelta(days=1) else "pass"


def test_ticker_freshness(run, data):
    loads = group_by(data.raw["raw_quotes"], lambda row: row.ticker)
    records = group_by(data.quotes, lambda record: record.ticker)
    expected = []
    for ticker in (loads.keys() | data.watchlist.keys()) - {None}:
        load_times = [row.loaded for row in loads.get(ticker, [])]
        freshness_status = status(ticker in data.watchlist, greatest(load_times))
        last_bar = greatest(record.datetime for record in records.get(ticker, []))
        expected.append(
            (ticker, len(load_times), greatest(load_times), last_bar, freshness_status)
        )
    assert_rows(
        run(queries.ticker_freshness),
        "ticker string, loads bigint, last_loaded timestamp_ntz, last_bar timestamp_ntz, "
        "status string",
        expected,
    )


def test_company_freshness(run, data):
    searches = group_by(data.raw["raw_news"], plain.searched_company)
    watchlist = set(data.watchlist.values())
    expected = []
    for company in (searches.keys() | watchlist) - {None}:
        rows = searches.get(company, [])
        last_loaded = greatest(row.loaded for row in rows)
        entries = [
            entry for row in rows for entry in plain.get_array(row.document, "entries")
        ]
        last_published = greatest(
            plain.parse_published_time(plain.get(e, "published")) for e in entries
        )
        expected.append(
            (
                company,
                len(rows),
                last_loaded,
                last_published,
                status(company in watchlist, last_loaded),
            )
        )
    assert_rows(
        run(queries.news_company_freshness),
        "company string, loads bigint, last_loaded timestamp_ntz, last_published timestamp_ntz, "
        "status string",
        expected,
    )


@pytest.mark.parametrize("silent_days", [0, 15])
def test_load_anomalies(run, data, silent_days):
    run_time = RUN_TIME + timedelta(silent_days)
    expected = []
    last_day = run_time.date() - timedelta(1)
    for source, rows in data.raw.items():
        loads = Counter(row.loaded.date() for row in rows if row.loaded)
        for day_index, day in enumerate(plain.date_range(min(loads), last_day)):
            baseline = np.median(
                [loads[day - timedelta(weeks=weeks)] for weeks in (1, 2, 3, 4)]
            )
            if day_index < 28:
                result = None, "unknown"
            elif loads[day] < baseline / 2:
                result = baseline, "low"
            else:
                result = baseline, (
                    "high" if loads[day] > max(2 * baseline, 2) else "usual"
                )
            expected.append((source, day, loads[day], *result))
    assert not silent_days or "low" in {row[-1] for row in expected[-silent_days:]}
    assert_rows(
        run(queries.raw_load_anomalies, run_time=run_time),
        "source string, load_date date, documents bigint, usual_documents double, status string",
        expected,
    )


def test_load_lag(run, data):
    lags_by_date = defaultdict(list)
    with_load_time = [record for record in data.quotes if record.row.loaded]
    for (_, bar_time), loads in group_by(
        with_load_time, lambda r: (r.ticker, r.datetime)
    ).items():
        lags_by_date[bar_time.date()].append(
            (min(load.row.loaded for load in loads) - bar_time).total_seconds()
        )
    assert_rows(
        run(queries.quotes_load_lag),
        "bar_date date, bars bigint, late_bars bigint, median_lag double, p95_lag double, "
        "max_lag double",
        [
            (
                day,
                len(lags),
                sum(lag > 86400 for lag in lags),
                *np.quantile(lags, [0.5, 0.95, 1]),
            )
            for day, lags in lags_by_date.items()
        ],
    )


def test_missing_days(run, data):
    dates_by_ticker = {
        ticker: {day.day for day in days if day.day.weekday() < 5}
        for ticker, days in data.days.items()
    }
    calendar = sorted(set().union(*dates_by_ticker.values()))
    expected = []
    for ticker, dates in dates_by_ticker.items():
        expected_dates = [
            day for day in calendar if dates and min(dates) <= day <= max(dates)
        ]
        gaps = [
            list(days)
            for has_data, days in groupby(expected_dates, key=dates.__contains__)
            if not has_data
        ]
        expected += [(ticker, gap[0], gap[-1], len(gap)) for gap in gaps]
    assert_rows(
        run(queries.quotes_missing_days),
        "ticker string, gap_start date, gap_end date, missing_days bigint",
        expected,
    )


def test_landing_reconciliation(run, data):
    loads_by_provider = {
        provider: group_by(
            data.raw[f"raw_{provider}"], lambda row: (row.text, row.ticker)
        )
        for provider in ("news", "quotes")
    }

    def reconcile(path, text):
        if not plain.parse_landing_path(path):
            return path, None, None, None, 0, None, "stray"
        provider, key, day = plain.parse_landing_path(path)
        loads = loads_by_provider[provider].get(
            (text, key if provider == "quotes" else None), []
        )
        status = (
            {0: "missing", 1: "loaded"}.get(len(loads), "repeated") if text else "empty"
        )
        return (
            path,
            provider,
            key,
            day,
            len(loads),
            greatest(row.loaded for row in loads),
            status,
        )

    assert_rows(
        run(queries.landing_reconciliation),
        "file_path string, provider string, file_key string, logical_date date, loads bigint, "
        "last_loaded timestamp_ntz, status string",
        [
            reconcile(file.file_path, file.file_text)
            for file in data.rows("landed_files")
        ],
    )


def test_page_completeness(run, data):
    pages = plain.filter_payment_pages(data.raw["raw_payments"])
    valid_pages = [p for p in pages if None not in (p.account, p.start, p.end, p.page)]
    expected = []
    for report_key, loads in group_by(
        valid_pages, lambda p: (p.account, p.start, p.end)
    ).items():
        latest_pages = get_latest_per_key(
            loads, lambda p: p.page, lambda p: p.row.order
        )
        total_pages = greatest(p.total_pages for p in latest_pages)
        total_items = greatest(p.total_items for p in latest_pages)
        items_loaded = sum(
            len(plain.get_array(p.row.document, "transaction_details"))
            for p in latest_pages
        )
        missing = (
            None
            if total_pages is None
            else len(set(range(1, total_pages + 1)) - {p.page for p in latest_pages})
        )
        is_complete = missing == 0 and items_loaded == total_items
        expected.append(
            (
                *report_key,
                total_pages,
                total_items,
                len(latest_pages),
                items_loaded,
                missing,
                is_complete,
            )
        )
    assert_rows(
        run(queries.payments_page_completeness),
        "account_number string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "total_pages int, total_items int, pages_loaded bigint, items_loaded bigint, "
        "missing_pages bigint, complete boolean",
        expected,
    )


def test_missing_windows(run, data):
    pages = plain.filter_payment_pages(data.raw["raw_payments"])
    valid_pages = [
        p
        for p in pages
        if p.account is not None and p.start and p.end and p.start < p.end
    ]
    expected = []
    for account, group in group_by(
        sorted(valid_pages, key=lambda p: p.start), lambda p: p.account
    ).items():
        covered_until = group[0].start
        for page in group:
            if page.start > covered_until:
                gap_seconds = int((page.start - covered_until).total_seconds())
                expected.append((account, covered_until, page.start, gap_seconds))
            covered_until = max(covered_until, page.end)
    assert_rows(
        run(queries.payments_missing_windows),
        "account_number string, gap_start timestamp_ntz, gap_end timestamp_ntz, "
        "missing_seconds bigint",
        expected,
    )


def test_bar_validation(run, data):
    def find_violations(bar):
        prices = [bar.open, bar.high, bar.low, bar.close]
        upper_lower_pairs = [
            (bar.high, other) for other in (bar.open, bar.low, bar.close)
        ]
        upper_lower_pairs += [(other, bar.low) for other in (bar.open, bar.close)]
        rules = {
            "missing_value": len(drop_missing([*prices, bar.volume])) < 5,
            "nonpositive_price": any(price <= 0 for price in drop_missing(prices)),
            "out_of_range": any(
                None not in pair and pair[0] < pair[1] for pair in upper_lower_pairs
            ),
            "negative_volume": (bar.volume or 0) < 0,
        }
        return [
            (rule, *prices, bar.volume)
            for rule, is_violated in rules.items()
            if is_violated
        ]

    bars = get_latest_per_key(
        [r for r in data.quotes if r.priced], lambda r: (r.ticker, r.datetime)
    )
    assert_rows(
        run(queries.quotes_bar_validation),
        "ticker string, datetime timestamp_ntz, rule string, open double, high double, "
        "low double, close double, volume decimal(38,9)",
        [
            (bar.ticker, bar.datetime, *violation)
            for bar in bars
            for violation in find_violations(bar)
        ],
    )


def test_bar_revisions(run, data):
    expected = []
    with_load_time = [record for record in data.quotes if record.row.loaded]
    for key, records in group_by(
        with_load_time, lambda r: (r.ticker, r.datetime)
    ).items():
        loads = sorted(
            get_latest_per_key(records, lambda r: r.row.loaded),
            key=lambda r: r.row.loaded,
        )
        expected += [
            (
                *key,
                new.row.loaded,
                old.row.loaded,
                old.close,
                new.close,
                old.volume,
                new.volume,
            )
            for old, new in pairwise(loads)
            if len(distinct([(old.close, old.volume), (new.close, new.volume)])) == 2
        ]
    assert_rows(
        run(queries.quotes_bar_revisions),
        "ticker string, datetime timestamp_ntz, loaded_at timestamp_ntz, "
        "previous_loaded_at timestamp_ntz, old_close double, new_close double, "
        "old_volume decimal(38,9), new_volume decimal(38,9)",
        expected,
    )


def test_raw_quarantine(run, data):
    assert_rows(
        run(queries.raw_quarantine),
        "source string, reason string, raw_value string, _ticker string, _loaded_at string",
        [
            (source, reason, row.text, row.ticker, row.stamp)
            for source, rows in data.raw.items()
            for row in rows
            if (reason := models.get_validation_error(source, row))
        ],
    )


def test_unique_test_failures(run, data):
    expected = []
    for source, model_names in models.MODELS_BY_SOURCE.items():
        raw = data.raw[source]
        loads = group_by(
            [row for row in raw if row.valid or row.text is None], content_key
        )
        expected += [
            (
                model,
                min(compute_text_hash(source, row) for row in loads[uid]),
                uid,
                count,
                len(loads[uid]),
            )
            for model in model_names
            for uid, count in Counter(row[0] for row in models.rows(model, raw)).items()
            if count > 1
        ]
    assert_rows(
        run(queries.unique_test_failures),
        "model string, raw_uid string, uid string, occurrences bigint, loads bigint",
        expected,
        hashed="uid",
    )


def test_document_key_map(run, data):
    key_map_df = run(queries.document_key_map)
    for source, raw in data.raw.items():
        expected = []
        for uid, rows in group_by(
            [row for row in raw if row.valid], content_key
        ).items():
            loads = Counter(compute_text_hash(source, row) for row in rows)
            expected += [
                (source, key, uid, min(loads), n, len(loads))
                for key, n in loads.items()
            ]
        assert_rows(
            key_map_df.filter(key_map_df.source == source),
            "source string, raw_uid string, uid string, canonical_raw_uid string, loads bigint, "
            "spellings bigint",
            expected,
            hashed="uid",
        )


def test_schema_drift(run, data):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        plain.JsonNumber: "number",
        bool: "boolean",
    }

    def iter_path_types(path, value):
        yield path, json_types.get(type(value), "null")
        for key, child in value.items() if isinstance(value, dict) else ():
            yield from iter_path_types(f"{path}.{key}", child)
        for element in plain.get_array(value):
            yield from iter_path_types(f"{path}[]", element)

    occurrences = Counter()
    load_times = defaultdict(list)
    for source, rows in data.raw.items():
        for row in (row for row in rows if row.valid):
            path_counts = Counter(
                (source, *path_type) for path_type in iter_path_types("$", row.document)
            )
            occurrences.update(path_counts)
            for key in path_counts:
                load_times[key].append(row.loaded)
    assert_rows(
        run(queries.document_schema_drift),
        "source string, path string, json_type string, occurrences bigint, documents bigint, "
        "first_loaded timestamp_ntz, last_loaded timestamp_ntz",
        [
            (*key, occurrences[key], len(times), least(times), greatest(times))
            for key, times in load_times.items()
        ],
    )


def test_column_profile(run, data):
    model = "stg_payment_transactions"
    columns = dict(
        zip(models.columns(model), zip(*models.rows(model, data.raw["raw_payments"])))
    )
    profile = collect_sorted_rows(run(queries.payments_column_profile))
    assert len({row[0] for row in profile}) == 8
    for name, *exact_stats, approx_distinct in profile:
        values = columns[name]
        distinct_values = set(drop_missing(columns[name]))
        assert exact_stats == [
            len(values),
            values.count(None),
            least(distinct_values),
            greatest(distinct_values),
        ]
        assert abs(approx_distinct - len(distinct_values)) <= max(
            1, 0.05 * len(distinct_values)
        )
