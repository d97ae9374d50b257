"""SQL expressions that parse the providers' timestamp and number formats.

Spark's casts are lenient: they accept '2024', ' 1.5 ' or '1d'. Each parser here validates the
exact format before casting, and returns null for invalid input.
"""

from __future__ import annotations

from collections.abc import Iterable

from marketmill.functions.documents import extract_text

QUANTITY_TYPE = "decimal(38,9)"
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Accepted formats, as regular expressions that must match the entire value.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
FRACTION_PATTERN = r"(?:\.\d{1,6})?"
TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
LOAD_TIME_PATTERN = rf"{DATE_PATTERN} {TIME_PATTERN}{FRACTION_PATTERN}"
BAR_TIME_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}{FRACTION_PATTERN}{TIMEZONE_PATTERN}"
OFFSET_TIME_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}[+-](?:[01]\d|2[0-3])[0-5]\d"
MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
FEED_TIME_PATTERN = (
    rf"[A-Za-z]{{3}}, \d\d (?:{MONTH_PATTERN}) (?!0000)\d{{4}} {TIME_PATTERN} GMT"
)
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
INTEGER_PATTERN = r"-?\d+"
WHOLE_CENTS_PATTERN = r"-?\d+(?:\.\d\d?0*)?"

# 9999-12-31 23:59:59.999
MAX_EPOCH_MILLIS = 253402300799999


def parse_load_timestamp(text: str) -> str:
    """Parse a load timestamp such as '2024-02-05 09:00:00.25'."""
    return _parse_if_matches(
        text, LOAD_TIME_PATTERN, f"try_cast({text} AS timestamp_ntz)"
    )


def bar_time(text: str) -> str:
    """Parse a bar's start time such as '2024-02-05T09:00:00-05:00', ignoring the time zone."""
    local_time = f"IF(substr({text}, -6, 1) IN ('+', '-'), left({text}, length({text}) - 6), {text})"
    return _parse_if_matches(
        text, BAR_TIME_PATTERN, f"try_cast({local_time} AS timestamp_ntz)"
    )


def epoch_time(value: str) -> str:
    """Parse a timestamp from a VARIANT holding epoch milliseconds as an unquoted integer."""
    millis = f"try_cast({value} AS bigint)"
    return (
        f"CASE WHEN schema_of_variant({value}) = 'BIGINT' "
        f"AND {millis} BETWEEN 0 AND {MAX_EPOCH_MILLIS} "
        f"THEN timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1970-01-01') END"
    )


def parse_local_timestamp(text: str) -> str:
    """Parse a timestamp such as '2024-02-05T23:00:00-0800' without applying its UTC offset."""
    return _parse_if_matches(
        text, OFFSET_TIME_PATTERN, f"try_cast(left({text}, 19) AS timestamp_ntz)"
    )


def parse_local_date(text: str) -> str:
    """Parse the local date of a timestamp without applying its UTC offset."""
    return f"CAST({parse_local_timestamp(text)} AS date)"


def parse_utc_offset(text: str) -> str:
    """Parse a timestamp's UTC offset as an interval, positive when ahead of UTC."""
    offset = f"try_cast(substr({text}, 20, 5) AS int)"
    return f"(INTERVAL '1' MINUTE * ({offset} DIV 100 * 60 + {offset} % 100))"


def parse_utc_timestamp(text: str) -> str:
    """Parse a timestamp such as '2024-02-05T23:00:00-0800' and convert it to UTC."""
    return f"({parse_local_timestamp(text)} - {parse_utc_offset(text)})"


def parse_feed_timestamp(text: str) -> str:
    """A feed time such as 'Mon, 05 Feb 2024 09:00:00 GMT'; the weekday is not checked."""
    month = f"find_in_set(substr({text}, 9, 3), '{MONTH_PATTERN.replace('|', ',')}')"
    date_text = (
        f"concat_ws('-', substr({text}, 13, 4), string({month}), substr({text}, 6, 2))"
    )
    timestamp = f"try_cast(concat({date_text}, substr({text}, 17, 9)) AS timestamp_ntz)"
    return _parse_if_matches(text, FEED_TIME_PATTERN, timestamp)


def price(text: str) -> str:
    """Parse a price as a double, accepting 'NaN' and returning null on overflow."""
    number = f"try_cast({text} AS double)"
    return _parse_if_matches(
        text,
        f"{NUMBER_PATTERN}|NaN",
        f"IF(abs({number}) = double('inf'), NULL, {number})",
    )


def quantity(text: str) -> str:
    """Parse a quantity as decimal(38,9), rounding extra decimal places half up."""
    return _parse_if_matches(
        text, NUMBER_PATTERN, f"try_cast({text} AS {QUANTITY_TYPE})"
    )


def count(value: str) -> str:
    """Parse a VARIANT holding a 32-bit integer in plain digits, quoted or unquoted."""
    text = extract_text(value)
    number = _parse_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS int)")
    return f"IF(schema_of_variant({value}) IN ('BIGINT', 'STRING'), {number}, NULL)"


def parse_money(value: str) -> str:
    """Parse a quoted or unquoted VARIANT amount, rejecting exponents and fractional cents."""
    text = extract_text(value)
    number = _parse_if_matches(
        text, WHOLE_CENTS_PATTERN, f"try_cast({text} AS {MONEY_TYPE})"
    )
    return f"IF(schema_of_variant({value}) = 'DOUBLE', NULL, {number})"


def any_parse_failed(value_pairs: Iterable[tuple[str, str]]) -> str:
    """Check whether any (raw, parsed) pair has a non-null raw value that parsed to null."""
    failures = (
        f"({raw} IS NOT NULL AND {parsed} IS NULL)" for raw, parsed in value_pairs
    )
    return "(" + " OR ".join(failures) + ")"


def any_not_null(*columns: str) -> str:
    """Check whether any of ``columns`` is non-null. Unlike in ``dropna``, NaN counts as a value."""
    return "(" + " OR ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def _parse_if_matches(text: str, pattern: str, parse_expr: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A(?:{pattern})\z' THEN {parse_expr} END"
