"""Test that the fast path and the JSON parser produce the same keys for synthetic quotes."""

from marketmill.functions.keys import content_key
from marketmill.providers import QUOTES
from marketmill.staging import quotes
from marketmill.staging.parsing import with_document
from tests.support.compare import collect_sorted_rows
from tests.support.documents import LOADED_AT

INTEGER_PARTS = ["0", "7", "100", "9" * 18]
FRACTIONAL_PARTS = [
    "",
    ".0",
    ".000",
    ".50",
    ".005",
    ".1020",
    "." + "0" * 17 + "1",
    "." + "9" * 18,
]
NUMBERS = [
    "null",
    *(s + i + f for s in ("", "-") for i in INTEGER_PARTS for f in FRACTIONAL_PARTS),
]


def make_record(number, extra_fields=""):
    numeric_fields = "".join(
        f',"{field.member}":{number if index % 2 else index}'
        for index, field in enumerate(quotes.NUMBER_FIELDS)
    )
    return (
        f'{{"Datetime":"2024-02-05T14:30:00.500-05:00"{numeric_fields}{extra_fields}}}'
    )


def test_standard_documents_are_keyed_without_parsing(raw):
    standard_docs = [
        f"[{make_record(number)},{make_record('1.10')}] \n" for number in NUMBERS
    ]
    fallback_docs = [
        f"[{make_record('1e2')}]",
        "[" + make_record("1", ',"Gains":0.0') + "]",
        "[]",
        None,
    ]
    raw_df = raw(
        QUOTES, *[(text, "acme", LOADED_AT) for text in standard_docs + fallback_docs]
    )

    fast_path_df = raw_df.filter(f"{quotes.SOURCE.canonical} IS NOT NULL")
    assert sorted(row.raw_value for row in fast_path_df.collect()) == sorted(
        standard_docs
    )
    parsed_df = with_document(raw_df).selectExpr(content_key(QUOTES, "document"))
    assert collect_sorted_rows(
        quotes.SOURCE.parse(raw_df).select("uid")
    ) == collect_sorted_rows(parsed_df)
