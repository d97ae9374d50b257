"""Plain Python reference readers for the input tables, sharing no code with the library.

The tests use these to compute every expected result by brute force.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property
from itertools import groupby
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

SOURCES = ("raw_news", "raw_payments", "raw_quotes")
HIGH_PRECISION_CONTEXT = Context(prec=500, rounding=ROUND_HALF_UP)
NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
INVALID = object()


class JsonNumber(str):
    """An unquoted JSON number, preserved as its original text."""


def parse(text):
    """Parse ``text`` as JSON, returning ``INVALID`` on failure."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def canonical(value):
    """Serialize to canonical JSON, which is identical if and only if the values are equal."""
    if isinstance(value, dict):
        members = (
            f"{json.dumps(key)}:{canonical(value[key])}" for key in sorted(value)
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, JsonNumber):
        return repr(float(value) + 0.0)
    return json.dumps(value)


def get(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_array(value, *keys):
    value = get(value, *keys)
    return value if isinstance(value, list) else []


def text(value, *keys):
    value = get(value, *keys)
    if value is None:
        return None
    return str(value) if isinstance(value, str) else canonical(value)


def md5(*parts):
    return hashlib.md5("-".join(part or "" for part in parts).encode()).hexdigest()


def make_parser(pattern, convert):
    """Build a parser that converts JSON values matching ``pattern`` and otherwise returns None."""

    def parse_value(value):
        match = isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
        try:
            return convert(match) if match else None
        except (ValueError, ArithmeticError):
            return None

    return parse_value


def _null_if_out_of_range(number, bound):
    return None if abs(number) >= bound else number


def _parse_exact_amount(spelled):
    amount = Decimal(spelled[0])
    return (
        _null_if_out_of_range(amount, 10**16)
        if amount == HIGH_PRECISION_CONTEXT.quantize(amount, Decimal("0.01"))
        else None
    )


def _parse_offset_timestamp(spelled):
    timestamp = datetime.strptime(spelled[0], "%Y-%m-%dT%H:%M:%S%z")
    return datetime.fromisoformat(spelled[1]) - timestamp.utcoffset()


_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
parse_load_timestamp = make_parser(
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
    lambda m: datetime.fromisoformat(m[0]),
)
parse_bar_time = make_parser(
    rf"({_ISO_DATETIME_PATTERN}(\.\d{{1,6}})?)(Z|[+-]\d\d:\d\d)?",
    lambda m: datetime.fromisoformat(m[1]),
)
parse_instant = make_parser(
    rf"({_ISO_DATETIME_PATTERN})[+-]\d{{4}}", _parse_offset_timestamp
)
parse_published_time = make_parser(
    r"[A-Za-z]{3}, (\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:[0-5]\d) GMT",
    lambda m: datetime.strptime(m[1], "%d %b %Y %H:%M:%S"),
)
parse_price = make_parser(
    f"{NUMBER_PATTERN}|NaN", lambda m: _null_if_out_of_range(float(m[0]), math.inf)
)
parse_quantity = make_parser(
    NUMBER_PATTERN,
    lambda m: _null_if_out_of_range(
        HIGH_PRECISION_CONTEXT.quantize(Decimal(m[0]), Decimal("1e-9")), 10**29
    ),
)
parse_count = make_parser(
    r"-?\d+", lambda m: int(m[0]) if -(2**31) <= int(m[0]) < 2**31 else None
)
parse_money = make_parser(r"-?\d+(\.\d+)?", _parse_exact_amount)

QUOTE_FIELDS = {
    "datetime": ("Datetime", parse_bar_time),
    "open": ("Open", parse_price),
    "high": ("High", parse_price),
    "low": ("Low", parse_price),
    "close": ("Close", parse_price),
    "adj_close": ("Adj Close", parse_price),
    "volume": ("Volume", parse_quantity),
    "dividends": ("Dividends", parse_price),
    "stock_splits": ("Stock Splits", parse_quantity),
}
PAGE_FIELDS = {
    "start": ("start_date", parse_instant),
    "end": ("end_date", parse_instant),
    "refreshed": ("last_refreshed_datetime", parse_instant),
    "page": ("page", parse_count),
    "total_items": ("total_items", parse_count),
    "total_pages": ("total_pages", parse_count),
}
TRANSACTION_DATE_FIELDS = {
    "initiated": ("transaction_initiation_date", parse_instant),
    "updated": ("transaction_updated_date", parse_instant),
}


def parse_fields(value, members):
    """Return the parsed fields by column name, or None if any non-null field fails to parse."""
    parsed = {
        column: convert(get(value, key)) for column, (key, convert) in members.items()
    }
    non_null_columns = {
        column for column, (key, _) in members.items() if get(value, key) is not None
    }
    return (
        None if any(parsed[column] is None for column in non_null_columns) else parsed
    )


def read_quote(value, members=QUOTE_FIELDS):
    """Parse a quote record, returning None if it is malformed."""
    parsed = parse_fields(value, members) if isinstance(value, dict) else None
    if parsed is None:
        return None
    values = tuple(parsed.values())
    return Record(
        **parsed, values=values, priced=any(value is not None for value in values[1:7])
    )


def parse_local_date(value, key):
    return date.fromisoformat(get(value, key)[:10]) if get(value, key) else None


def is_positive(number):
    return number is not None and number > 0


def nulls_first(*values):
    return tuple((0,) if value is None else (1, value) for value in values)


def nulls_last(*values):
    return tuple((1,) if value is None else (0, value) for value in values)


def drop_missing(values):
    """Return the values that are neither null nor NaN."""
    return [value for value in values if value is not None and value == value]


def least(values):
    return min(drop_missing(values), default=None)


def greatest(values):
    return max(drop_missing(values), default=None)


def total(values):
    result = None
    for value in drop_missing(values):
        result = HIGH_PRECISION_CONTEXT.add(result or 0, value)
    return result


def group_by(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return dict(groups)


def get_latest_per_key(records, key, order=lambda record: record.order):
    return [max(group, key=order) for group in group_by(records, key).values()]


def date_range(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def words(title):
    runs = groupby(title.lower(), key=lambda char: char.isalpha() or char.isdecimal())
    return {"".join(run) for is_word, run in runs if is_word}


def parse_raw_row(raw_value, _loaded_at, _ticker=None):
    load_timestamp = parse_load_timestamp(_loaded_at)
    document = parse(raw_value)
    return Record(
        text=raw_value,
        stamp=_loaded_at,
        ticker=_ticker,
        loaded=load_timestamp,
        md5=md5(raw_value),
        valid=document is not INVALID,
        document=document,
        content="" if document is INVALID else canonical(document),
        order=nulls_first(load_timestamp, md5(raw_value)),
    )


def quote_records(raw_rows):
    """Return the well-formed records in raw quote rows, even those missing a ticker or time."""
    return [
        Record(**vars(record), row=row, ticker=row.ticker, order=(row.order, position))
        for row in raw_rows
        for position, record in enumerate(map(read_quote, get_array(row.document)))
        if record
    ]


def filter_payment_pages(raw_rows):
    """Return a parsed page for each raw payment row that is null or well-formed."""
    parsed_rows = ((row, parse_fields(row.document, PAGE_FIELDS)) for row in raw_rows)
    return [
        Record(**fields, row=row, account=text(row.document, "account_number"))
        for row, fields in parsed_rows
        if fields and (row.valid or row.text is None)
    ]


def extract_payment_details(raw_rows):
    """Flatten well-formed pages into details; ``dates`` is None if any date fails to parse."""
    return [
        Record(
            page=page,
            position=position,
            element=element,
            info=get(element, "transaction_info"),
            dates=parse_fields(
                get(element, "transaction_info"), TRANSACTION_DATE_FIELDS
            ),
        )
        for page in filter_payment_pages(raw_rows)
        for position, element in enumerate(
            get_array(page.row.document, "transaction_details")
        )
    ]


def searched_company(row):
    query = (text(row.document, "feed", "link") or "").partition("?q=")[2]
    return re.split("[+&]", query)[0] or None


def get_key_and_logical_date(source, row):
    """Return the key and logical date of a raw row's document, or None if either is missing."""
    if source == "raw_quotes":
        days = {
            record.datetime.date() for record in quote_records([row]) if record.datetime
        }
        key_and_date = row.ticker, days.pop() if len(days) == 1 else None
    elif source == "raw_news":
        date_text = (text(row.document, "feed", "link") or "").partition("+after:")[2][
            :10
        ]
        parse_date = make_parser(r"\d{4}-\d\d-\d\d", lambda m: date.fromisoformat(m[0]))
        key_and_date = searched_company(row), parse_date(date_text)
    elif pages := filter_payment_pages([row]):
        key_and_date = pages[0].account, parse_local_date(row.document, "start_date")
    else:
        return None
    return None if None in key_and_date else key_and_date


def parse_landing_path(path):
    """Return (provider, key, date), or None if the path does not match the landing layout."""
    return make_parser(
        r"(news|quotes)/([a-z0-9][a-z0-9.-]*)/(\d{4}-\d\d-\d\d)\.json",
        lambda m: (m[1], m[2], date.fromisoformat(m[3])),
    )(path)


class Tables:
    """The tables in a data directory, with their parsed bars, transactions and articles."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def rows(self, name):
        return [
            Record(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def raw(self):
        return {
            name: [parse_raw_row(**vars(row)) for row in self.rows(name)]
            for name in SOURCES
        }

    @cached_property
    def watchlist(self):
        return {row.ticker: row.company for row in self.rows("watchlist")}

    @cached_property
    def landed(self):
        """Non-empty files with a valid landing path, as (provider, key, date, text)."""
        files = (
            (parse_landing_path(row.file_path), row.file_text)
            for row in self.rows("landed_files")
        )
        return [
            (*path_parts, content)
            for path_parts, content in files
            if path_parts and content
        ]

    @cached_property
    def quotes(self):
        records = quote_records(self.raw["raw_quotes"])
        return [r for r in records if r.ticker is not None and r.datetime is not None]

    @cached_property
    def bars(self):
        """Each bar's latest version with a positive close, grouped by ticker and sorted by time."""
        valid_bars = [record for record in self.quotes if is_positive(record.close)]
        latest_bars = get_latest_per_key(valid_bars, lambda r: (r.ticker, r.datetime))
        return group_by(
            sorted(latest_bars, key=lambda bar: bar.datetime), lambda bar: bar.ticker
        )

    @cached_property
    def days(self):
        """Daily aggregates per ticker for the days that have a close, sorted by date."""
        series = {}
        for ticker, bars in self.bars.items():
            series[ticker], previous_close = [], None
            for day, day_bars in group_by(
                bars, lambda bar: bar.datetime.date()
            ).items():
                close = day_bars[-1].close
                volume = sum(
                    float(bar.volume) for bar in day_bars if is_positive(bar.volume)
                )
                daily_return = previous_close and close / previous_close - 1
                series[ticker].append(
                    Record(
                        day=day,
                        bars=day_bars,
                        close=close,
                        volume=volume,
                        change=daily_return,
                    )
                )
                previous_close = close
        return series

    @cached_property
    def transaction_records(self):
        return [
            Record(
                **detail.dates,
                account=detail.page.account,
                id=text(detail.info, "transaction_id"),
                payer=text(detail.info, "paypal_account_id"),
                reference=text(detail.info, "paypal_reference_id"),
                refers=text(detail.info, "paypal_reference_id_type") == "TXN",
                code=text(detail.info, "transaction_event_code"),
                is_payment=(
                    text(detail.info, "transaction_event_code") or ""
                ).startswith("T00"),
                status=text(detail.info, "transaction_status"),
                invoice=text(detail.info, "invoice_id"),
                written=parse_local_date(detail.info, "transaction_initiation_date"),
                currency=text(detail.info, "transaction_amount", "currency_code"),
                amount=parse_money(get(detail.info, "transaction_amount", "value")),
                balance_currency=text(detail.info, "ending_balance", "currency_code"),
                balance=parse_money(get(detail.info, "ending_balance", "value")),
                loaded=detail.page.row.loaded,
                order=(detail.page.row.order, detail.position),
            )
            for detail in extract_payment_details(self.raw["raw_payments"])
            if detail.dates and detail.page.account is not None
        ]

    @cached_property
    def transactions(self):
        return get_latest_per_key(
            [record for record in self.transaction_records if record.id is not None],
            key=lambda t: (t.account, t.id),
            order=lambda t: (nulls_first(t.updated), t.order),
        )

    @cached_property
    def entries(self):
        return [
            Record(
                company=searched_company(row),
                id=text(entry, "id"),
                title=text(entry, "title"),
                link=text(entry, "link"),
                publisher=text(entry, "source", "title"),
                published=text(entry, "published"),
                at=parse_published_time(get(entry, "published")),
                related=get_array(entry, "sub_articles"),
                loaded=row.loaded,
                order=(row.order, position),
            )
            for row in self.raw["raw_news"]
            for position, entry in enumerate(get_array(row.document, "entries"))
            if get(entry, "id") is not None
        ]

    @cached_property
    def articles(self):
        return get_latest_per_key(self.entries, lambda entry: entry.id)

    @cached_property
    def mentions(self):
        return get_latest_per_key(
            [e for e in self.entries if e.company], lambda e: (e.company, e.id)
        )
