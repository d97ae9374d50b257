"""Helpers for ordering and batching raw rows by load time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions import forms
from marketmill.functions.documents import evaluate_once, parse_struct
from marketmill.functions.times import timestamp_literal
from marketmill.session import configure

# Later loads take precedence. Payload hash and array position break ties deterministically.
LOAD_ORDER = ("loaded_at", "raw_uid", "position")


def parse_load_time() -> Column:
    """Parse ``_loaded_at`` as a timestamp; null if it is missing or malformed."""
    return F.expr(forms.parse_load_timestamp("_loaded_at"))


def with_load_order(raw: DataFrame) -> DataFrame:
    """Add ``loaded_at`` and ``raw_uid`` (the payload's binary MD5) before rows are exploded."""
    configure(raw.sparkSession)
    return raw.withColumns(
        {"loaded_at": parse_load_time(), "raw_uid": F.unhex(F.md5("raw_value"))}
    )


def with_parsed_fields(
    raw: DataFrame, fields: Mapping[str, str], output_column: str
) -> DataFrame:
    """Add the load order columns and a struct of parsed ``fields``, null for non-object payloads."""
    parsed_expr = evaluate_once(parse_struct("raw_value", fields))
    return with_load_order(raw).selectExpr("*", f"{parsed_expr} AS {output_column}")


def split_by_load_time(raw: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split a raw table into batches at ``cutoffs``. Rows with no load time go in the first batch."""
    batch_index = sum(
        (
            F.when(parse_load_time() >= timestamp_literal(cutoff), 1).otherwise(0)
            for cutoff in cutoffs
        ),
        F.lit(0),
    )
    return [raw.filter(batch_index == index) for index in range(len(cutoffs) + 1)]
