"""Tests for the corpus pipeline stages, in isolation and end to end."""

import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketmill.session import new_run_folder
from marketmill.sources.folders import Folder

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "score",
    "kept",
    "document",
    "path",
    "copy",
    "shard",
    "odd.name",
]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, samples, documents, name):
    assert STAGES[name](spark, documents([]), samples).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4, 5]),
        ("toxicity", [None, 1, 2, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 5]),
        ("secret_scans", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_preserves_schema_for_edge_case_rows(
    spark, samples, documents, prose, name, kept
):
    text = prose(200)
    # Synthetic toxic text written for this test.
    toxic_text = (
        f"{prose(20)} stupid idiot.\npathetic worthless loser.\ndisgusting trash."
    )
    rows = [(None, prose(20_000), None, None), (1, None), (2, ""), (3, text), (3, text)]
    docs_df = documents([*rows, (4, text + " more"), (5, toxic_text)])
    docs_df = docs_df.withColumns(
        {column: F.create_map(F.lit(1), F.lit(2)) for column in CONFLICTING_COLUMNS}
    )
    result_df = STAGES[name](spark, docs_df, samples)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_pipeline_applies_filters_end_to_end(spark, samples, sample_rows):
    scratch_dir = Folder(spark, posixpath.dirname(new_run_folder(spark, "any")))
    initial_count = len(scratch_dir.names())
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, samples).select("doc_id").collect()
    }
    assert len(scratch_dir.names()) == initial_count + len(STAGES)
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)

    def retention_rate(predicate):
        ids = [label["doc_id"] for label in sample_rows("labels") if predicate(label)]
        return len(packed_ids.intersection(ids)) / len(ids)

    assert retention_rate(lambda label: label["toxic"]) < 0.15
    assert retention_rate(lambda label: not label["quality"]) < 0.05
    assert retention_rate(lambda label: label["quality"] and not label["toxic"]) > 0.7
