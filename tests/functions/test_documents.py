"""Test JSON parsing and hashing, using Python's json module as the reference."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketmill.functions import documents as doc
from marketmill.functions.keys import content_key, row_hash, surrogate_key
from marketmill.providers import NEWS
from marketmill.staging import quotes as staged
from tests.support import plain
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.documents import (
    bar,
    make_news_entry,
    quotes,
    related,
    make_search_response,
)
from tests.support.odd_rows import INVALID_JSON, UNEXPECTED_JSON

# Synthetic payloads that try to parse as a single value by closing and reopening the JSON wrapper.
INJECTION_PAYLOADS = [
    '{}],"items":[{},{"entries":[{"id":"x"}]}',
    '{},{"_seal":1}]}',
    "{},1]",
    '{},"a":1',
]

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**9), 10**9) | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=2), inner),
    max_leaves=6,
)


def make_corrupted_copies(text: str, count: int = 3000) -> list[str]:
    """Return copies of a synthetic document, each mutated at one random offset."""
    rng = random.Random(0)
    fragments = [
        "",
        *"0123456789\"\\,:[]{}-+.eE \t'",
        "null",
        "NaN",
        "true",
        '""',
        "{}",
        "[]",
        "5,",
    ]
    offsets = (rng.randrange(len(text) + 1) for _ in range(count))
    return [
        text[:i] + rng.choice(fragments) + text[i + rng.randrange(3) :] for i in offsets
    ]


def test_validation_and_field_extraction_match_reference_on_corrupted_json(table):
    document = make_search_response(
        "acme", make_news_entry("a", sub_articles=[related("b")]), make_news_entry(7)
    )
    texts = [
        None,
        *INVALID_JSON,
        *UNEXPECTED_JSON,
        *INJECTION_PAYLOADS,
        *make_corrupted_copies(document),
    ]
    fields = {"entries": doc.struct_array_type({"id": doc.TEXT})}
    actual = table("number int, text string", enumerate(texts)).selectExpr(
        "number",
        f"{doc.is_valid_json('text')} AS valid",
        f"{doc.extract_struct(doc.parse_json('text'), members=fields)}.entries.id AS in_full",
        f"{doc.parse_struct('text', fields)}.entries.id AS quickly",
    )
    for index, is_valid, full_parse_ids, fast_path_ids in collect_sorted_rows(actual):
        value = plain.parse(texts[index])
        entries = plain.get(value, "entries")
        ids = (
            [plain.text(item, "id") for item in entries]
            if type(entries) is list
            else None
        )
        assert (is_valid, full_parse_ids, fast_path_ids) == (
            value is not plain.INVALID,
            ids,
            ids,
        )


def test_typed_records_match_reference_on_corrupted_json(table):
    texts = make_corrupted_copies(
        quotes(bar("2024-02-29T14:30:00.5-05:00", 10.25), bar("2023-02-28T23:59:59Z"))
    )
    records_expr = f"posexplode({staged.parse_records('text')}) AS (position, record)"
    actual = table("number int, text string", enumerate(texts)).selectExpr(
        "number", records_expr
    )
    actual = actual.filter("record IS NOT NULL").select(
        "number", "position", "record.*"
    )
    expected = [
        (index, position, *record.values)
        for index, text in enumerate(texts)
        for position, record in enumerate(
            map(plain.read_quote, plain.get_array(plain.parse(text)))
        )
        if record
    ]
    assert_rows(actual, actual.schema.toDDL(), expected)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_VALUES, min_size=50, max_size=50))
def test_content_keys_are_equal_iff_documents_are_equal(table, values):
    dump_options = [{}, {"sort_keys": True, "indent": 1, "ensure_ascii": False}]
    rows = [
        (plain.canonical(v), json.dumps(v, **opts))
        for v in values
        for opts in dump_options
    ]
    keyed = table("content string, text string", rows).selectExpr(
        "content", content_key(NEWS, doc.parse_json("text"))
    )
    pairs = set(collect_sorted_rows(keyed))
    assert (
        len(pairs)
        == len({content for content, _ in pairs})
        == len({key for _, key in pairs})
    )


def test_surrogate_key_treats_null_as_empty_string_but_row_hash_does_not(table):
    rows = [("a", None), ("a", ""), ("a-", "b"), ("a", "-b")]
    keyed = table("x string, y string", rows).selectExpr(
        "*", surrogate_key("x", "y"), row_hash("x", "y")
    )
    actual = collect_sorted_rows(keyed)
    assert all(key == plain.md5(x, y) for x, y, key, _ in actual)
    assert len({row[-1] for row in actual}) == len(rows)
