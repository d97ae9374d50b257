"""Compare a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
import re
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support.plain import canonical, group_by, parse


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timestamps to naive UTC."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns))
    return sorted((tuple(map(_to_naive_utc, row)) for row in rows), key=_row_sort_key)


def assert_rows(
    df: DataFrame, schema: str, expected, json_columns=(), hashed=None
) -> None:
    """Assert that ``df`` has exactly the given schema and rows, with a tolerance for doubles.

    Expected values for ``json_columns`` must be canonical JSON. The ``hashed`` column must contain
    MD5 hashes, with two rows sharing a hash if and only if their expected values are equal.
    """
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    column_names = df.columns
    actual = [
        tuple(
            (
                canonical(parse(value))
                if name in json_columns and value is not None
                else value
            )
            for name, value in zip(column_names, row)
        )
        for row in collect_sorted_rows(df)
    ]
    expected = list(expected)
    if hashed:
        hash_index = column_names.index(hashed)
        assert all(re.fullmatch("[0-9a-f]{32}", row[hash_index]) for row in actual)
        actual, expected = _normalize_hash_column(
            actual, hash_index
        ), _normalize_hash_column(expected, hash_index)
    for row, expected_row in zip_longest(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        if not (
            row
            and expected_row
            and all(
                _values_match(*pair) for pair in zip(row, expected_row, strict=True)
            )
        ):
            count_summary = f"{len(actual)} rows found, {len(expected)} expected"
            raise AssertionError(
                f"{count_summary}\nfound    {row}\nexpected {expected_row}"
            )


def distinct(rows) -> list[tuple]:
    """Deduplicate rows, treating NaN values as equal."""
    return list(
        {tuple("NaN" if v != v else v for v in row): row for row in rows}.values()
    )


def _normalize_hash_column(rows, hash_index):
    """Group rows by hash, drop the hash column and append a group ID based on the other columns."""
    groups = [
        sorted(
            (row[:hash_index] + row[hash_index + 1 :] for row in group),
            key=_row_sort_key,
        )
        for group in group_by(rows, lambda row: row[hash_index]).values()
    ]
    groups.sort(key=lambda group: [_row_sort_key(row) for row in group])
    return [(*row, group_id) for group_id, group in enumerate(groups) for row in group]


def _row_sort_key(row):
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value
