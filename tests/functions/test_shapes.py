"""Test that the path inventory traverses each JSON shape once. Malformed inputs are synthetic."""

import random

from marketmill.functions.documents import is_valid_json
from marketmill.providers import NEWS
from marketmill.quality.drift import _SHAPE, build_path_inventory
from tests.support.compare import collect_sorted_rows
from tests.support.documents import LOADED_AT

JSON_FRAGMENTS = [
    *'"\\,:[]{}019-+.eE \n\tué',
    '"a"',
    '"k":',
    "\\u00e9",
    "\\u00g",
    '\\"',
    "true",
    "null",
]


def test_same_shape_documents_are_traversed_once_and_all_counted(raw):
    texts = [
        f'{{"k1" : [{number}.5, -{number}, "\\":{number}"]}}' for number in range(50)
    ]
    raw_df = raw(NEWS, *[(text, LOADED_AT) for text in texts])
    assert collect_sorted_rows(raw_df.selectExpr(_SHAPE).distinct()) == [
        ('{"k1" : [0, 0, "0"]}',)
    ]
    inventory = build_path_inventory(raw_df).select(
        "path", "json_type", "occurrences", "documents"
    )
    assert set(collect_sorted_rows(inventory)) == {
        ("$", "object", 50, 50),
        ("$.k1", "array", 50, 50),
        ("$.k1[]", "number", 100, 50),
        ("$.k1[]", "string", 50, 50),
    }


def test_shape_is_valid_json_iff_document_is(raw):
    rng = random.Random(0)
    fragments = [
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(6))) for _ in range(2000)
    ]
    templates = ["%s", "[%s]", "[1%s]", '["%s", 2]', '{"a":%s}', '{"%s":1}']
    raw_df = raw(
        NEWS,
        *[
            (template % fragment, LOADED_AT)
            for template in templates
            for fragment in fragments
        ],
    )
    assert raw_df.filter(is_valid_json("raw_value")).count() > 1000
    assert (
        raw_df.filter(
            f"{is_valid_json('raw_value')} != {is_valid_json(_SHAPE)}"
        ).collect()
        == []
    )
