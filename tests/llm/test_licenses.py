"""Tests for license span detection on exact, modified and near-miss notices."""

import re

import pytest
from pyspark.sql import functions as F

from marketmill.llm.license_notices import GRANT_NOTICES, LicenseNotice
from marketmill.llm.licenses import scan_licenses


def collect_license_spans(docs_df, *notices):
    rows = scan_licenses(docs_df, *notices).orderBy("doc_id", "n_words").collect()
    return [
        [(s.first_word, s.n_words, s.label, s.similarity) for s in row.spans]
        for row in rows
    ]


def test_matches_exact_phrases(documents, prose):
    cases = {
        "Released UNDER the\nMIT-License.": [(1, 4, "mit", 1)],
        "cc by nc cc by nc, CC_BY_NC": [
            (start, 3, "cc-by-nc", 1) for start in (0, 3, 6)
        ],
        "under the mit x the mit license": [],
        "apache license version 20": [],
        "écc by nc": [],
        "under the mİt license": [],
        f"{prose(100_000)} Apache License, Version 2.0": [(100_000, 4, "apache-2", 1)],
        "": [],
        None: [],
    }
    docs_df = documents(enumerate(cases)).withColumns(
        {"key": F.lit(1), "words": F.lit(2)}
    )
    assert collect_license_spans(docs_df) == list(cases.values())


def test_merges_adjacent_alignment_diagonals_into_one_span(documents, prose):
    words = [f"w{i}" for i in range(40)]
    edited = [
        *words[:10],
        "extra",
        "words",
        *words[10:20],
        *words[21:30],
        "other",
        *words[31:],
    ]
    variants = [edited, words + words, words[:25], words[20:] + words[:20]]
    docs_df = documents(
        (doc_id, f"{prose(7)} {' '.join(variant)}")
        for doc_id, variant in enumerate(variants)
    )
    assert collect_license_spans(
        docs_df, [LicenseNotice("own", " ".join(words), 80)]
    ) == [
        [(7, 41, "own", 0.9)],
        [(7, 40, "own", 1), (47, 40, "own", 1)],
        [],
        [],
    ]


def test_detects_every_grant_after_rewording(documents):
    texts = [
        re.sub(r"(?<=.{60}) \w+ ", " two others ", grant.wording, count=1)
        for grant in GRANT_NOTICES
    ]
    for grant, spans in zip(
        GRANT_NOTICES, collect_license_spans(documents(enumerate(texts))), strict=True
    ):
        assert any(
            label == grant.label and 0.8 < similarity < 1
            for *_, label, similarity in spans
        )


def test_change_near_notice_boundary_counts_as_one_edit(documents, prose):
    grant = next(grant for grant in GRANT_NOTICES if grant.label == "gpl")
    words = re.findall(r"\w+", grant.wording)
    cases = [
        ([*words[:2], "was", *words[3:26], "Open", *words[27:]], 2),
        (["This", "library", *words[2:]], 1),
        ([*words[:2], "here", *words[2:27], "new", *words[27:]], 2),
        ([*words[:2], *words[3:26], *words[27:]], 2),
        (
            [
                "other" if i in (2, 5, 8, 11, 14) else word
                for i, word in enumerate(words)
            ],
            5,
        ),
    ]
    for padding in (0, 40):
        texts = [
            f"{prose(padding)} {' '.join(variant)} {prose(padding)}"
            for variant, _ in cases
        ]
        expected = [
            [(padding, len(variant), "gpl", 1 - num_edits / 29)]
            for variant, num_edits in cases
        ]
        assert collect_license_spans(documents(enumerate(texts)), [grant]) == expected


def test_handles_edge_case_rows(documents):
    rows = [
        (None, "cc by nc"),
        (1, "cc by sa"),
        (1, "cc by sa"),
        (1, "nothing to see here"),
    ]
    share_alike = [(0, 3, "cc-by-sa", 1)]
    assert collect_license_spans(documents(rows)) == [
        [(0, 3, "cc-by-nc", 1)],
        share_alike,
        share_alike,
        [],
    ]
    assert collect_license_spans(documents([])) == []
    with pytest.raises(ValueError):
        scan_licenses(documents([]), [LicenseNotice("short", "two words")])
