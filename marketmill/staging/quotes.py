"""Staging model that parses stock quotes into typed hourly bars."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from marketmill.functions import documents as doc
from marketmill.functions import forms
from marketmill.providers import QUOTES
from marketmill.staging.model import Model
from marketmill.staging.parsing import (
    INVALID_JSON,
    HAS_CANONICAL_TEXT,
    NULL_VALUE,
    Source,
    unreadable_elements,
    wrong_shape,
)


class Field(NamedTuple):
    """Mapping from a quote record's JSON field to its output column, type and parser."""

    member: str
    column: str
    column_type: str
    read: Callable[[str], str]
    kind: str = doc.TEXT


# Quote record fields, identified by the provider's JSON keys.
TIME_FIELD = Field("Datetime", "datetime", "timestamp_ntz", forms.bar_time)
NUMBER_FIELDS = (
    Field("Open", "open", "double", forms.price),
    Field("High", "high", "double", forms.price),
    Field("Low", "low", "double", forms.price),
    Field("Close", "close", "double", forms.price),
    Field("Adj Close", "adj_close", "double", forms.price),
    Field("Volume", "volume", forms.QUANTITY_TYPE, forms.quantity),
    Field("Dividends", "dividends", "double", forms.price),
    Field("Stock Splits", "stock_splits", forms.QUANTITY_TYPE, forms.quantity),
)
FIELDS = (TIME_FIELD, *NUMBER_FIELDS)

# A record with no price or volume does not count as a bar, even if it has a dividend.
IS_PRICED = forms.any_not_null("open", "high", "low", "close", "adj_close", "volume")


def get_member_types(fields: Sequence[Field] = FIELDS) -> dict[str, str]:
    """Map each JSON key to the type used to extract its raw value before parsing."""
    return {field.member: field.kind for field in fields}


def parse_record(raw_record: str, fields: Sequence[Field] = FIELDS) -> str:
    """Build SQL that parses ``raw_record`` into a typed struct, or null if any field is invalid."""
    raw_fields = [(f"{raw_record}.`{field.member}`", field) for field in fields]
    projections = ", ".join(
        f"{field.read(raw)} AS {field.column}" for raw, field in raw_fields
    )
    parse_failed = forms.any_parse_failed(
        (raw, f"bar.{field.column}") for raw, field in raw_fields
    )
    return doc.bind_value(
        "bar",
        f"struct({projections})",
        f"IF({raw_record} IS NULL OR {parse_failed}, NULL, bar)",
    )


def parse_records(
    text: str, numbers: Sequence[Field] = NUMBER_FIELDS, known_plain: str = "false"
) -> str:
    """Build SQL that parses the timestamp and ``numbers`` fields of each record in a JSON array.

    Malformed records become null. The format check is skipped for rows where the
    ``known_plain`` predicate is true.
    """
    column_types = {field.column: field.column_type for field in (TIME_FIELD, *numbers)}
    json_types = {TIME_FIELD.member: doc.TEXT} | {
        field.member: field.column_type for field in numbers
    }
    fast_path_expr = f"from_json({text}, '{doc.struct_array_type(json_types)}')"

    projections = ", ".join(f"bar.{column}" for column in column_types)
    raw_records = doc.extract_struct_array(
        doc.parse_json(text), members=get_member_types()
    )
    validated_expr = (
        f"transform(transform({raw_records}, given -> {parse_record('given')}), "
        f"bar -> IF(bar IS NULL, NULL, struct({projections})))"
    )
    result_type = doc.struct_array_type(column_types)
    is_standard = f"{known_plain} OR {is_standard_format(text)}"
    return f"IF({is_standard}, {fast_path_expr}::{result_type}, {validated_expr}::{result_type})"


def is_standard_format(text: str, further_members: bool = True) -> str:
    """Build a SQL predicate that checks whether a document matches the standard format.

    The standard format has all nine fields in order, a valid timestamp, and short unquoted
    numbers. A match guarantees that every record is well-formed, so per-field validation can be
    skipped. Nearly all documents match.
    """
    month_day = (
        r"(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
    )
    date = rf"(?:[12]\d\d\d-{month_day}|20(?:[02468][048]|[13579][26])-02-29)"
    time = rf"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d{forms.FRACTION_PATTERN}(?:Z|[+-]0\d:[0-5]\d)?"
    number = r"(?:-?+(?:[1-9]\d{0,17}+|0)(?:\.\d{1,18}+)?+|null)"
    numeric_fields = "".join(f',"{field.member}":{number}' for field in NUMBER_FIELDS)
    known_keys = "|".join(field.member for field in FIELDS)
    extra_fields = (
        rf'(?:,"(?!(?:{known_keys})")[\w ]++":{number})*+' if further_members else ""
    )
    record = (
        rf'\{{"{TIME_FIELD.member}":"{date}T{time}"{numeric_fields}{extra_fields}\}}'
    )
    return rf"(({text} RLIKE r'\A\[{record}(?:,{record})*+\][ \n]*+\z') <=> true)"


def standard_canonical_text(text: str) -> str:
    """Build SQL equivalent to ``to_canonical_json`` for standard-format documents.

    Avoids JSON parsing by using a regex to sort keys, strip trailing zeros and normalize negative
    zero. The result is null unless the document is in the standard format with no extra fields.
    """
    number = r"(?:-(?=[0.]++[,}]))?+(-?+\d++(?:\.\d*[1-9])?+|null)[0.]*+"
    numeric_fields = "".join(f',"{field.member}":{number}' for field in NUMBER_FIELDS)
    record = rf'\{{"{TIME_FIELD.member}":("[^"]++"){numeric_fields}\}}'
    capture_groups = sorted(
        (field.member, group) for group, field in enumerate(FIELDS, 1)
    )
    sorted_fields = ",".join(f'"{key}":${group}' for key, group in capture_groups)
    canonical_expr = (
        rf"regexp_replace(btrim({text}, ' \n'), r'{record}', r'{{{sorted_fields}}}')"
    )
    return (
        f"IF({is_standard_format(text, further_members=False)}, {canonical_expr}, NULL)"
    )


_RECORDS = parse_records("raw_value", known_plain=HAS_CANONICAL_TEXT)
_PARSED_BAR = doc.bind_value(
    "given",
    doc.extract_struct("element", members=get_member_types()),
    parse_record("given"),
)

NOT_AN_ARRAY = wrong_shape(f"NOT {doc.is_array('document')}")
UNREADABLE_RECORDS = unreadable_elements(
    doc.extract_array("document"),
    f"{_PARSED_BAR} IS NULL AND NOT is_variant_null(element)",
)

SOURCE = Source(
    QUOTES,
    faults=(NULL_VALUE, INVALID_JSON, NOT_AN_ARRAY, UNREADABLE_RECORDS),
    suspect=f"NOT {is_standard_format('raw_value')}",
    content=f"{doc.evaluate_once(_RECORDS)} AS records",
    canonical=standard_canonical_text("raw_value"),
)

BARS = Model(
    name="stg_quote_bars",
    source=SOURCE,
    steps=f"""
        |> SELECT uid, inline(records), _ticker
        |> WHERE {IS_PRICED}
        |> SELECT DISTINCT *
    """,
    faults=(INVALID_JSON, NOT_AN_ARRAY, UNREADABLE_RECORDS),
    not_null=("uid", "datetime", "_ticker"),
)
