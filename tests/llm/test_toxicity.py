"""Tests for the string kernel and the toxicity classifier on unseen text. Insults are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm import queries
from marketmill.llm.string_kernel import DECAY, MAX_SKIPPED, POWER, SubsequenceKernel
from marketmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

INSULTS = ["blockhead", "nitwit", "dunderpate", "numbskull"]
WORD_LISTS = st.lists(
    st.text("abcé漢", min_size=1, max_size=12), min_size=1, max_size=5
)
LABELS_SCHEMA = "doc_id long, toxic int"


def subsequences(word):
    padded, weights = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
            weights[tuple(padded[i] for i in indices)] += DECAY**skipped
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


@settings(deadline=None)
@given(WORD_LISTS, WORD_LISTS)
def test_subsequence_kernel_matches_brute_force(words, landmarks):
    expected = [
        [
            sum(left[key] * right.get(key, 0) for key in left)
            for right in map(subsequences, landmarks)
        ]
        for left in map(subsequences, words)
    ]
    actual = SubsequenceKernel(landmarks).values(pa.array(words))
    assert actual == pytest.approx(np.array(expected) ** POWER, abs=1e-4)


def test_drop_toxic_handles_obfuscated_insults_and_edge_cases(documents, table, prose):
    rows = [
        (n, f"{prose(4)} {INSULTS[n % 8 // 2] * (n % 2)} {prose(4)}")
        for n in range(400)
    ]
    labels = [(n, n % 2) for n in range(400)] + [(1, 0), (2, None), (None, 1), (400, 0)]
    model = train_toxicity(
        documents([*rows, rows[0], (400, None)]), table(LABELS_SCHEMA, labels)
    )

    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n u m b s k u l l",
        "blockxhead",
        "dundeerpate",
    ]
    toxic = [f"{prose(5)} {insult} {prose(5)}" for insult in obfuscated]
    toxic.append(f"{prose(30_000)}\n" + "you nitwit.\nyou numbskull.\n" * 5)
    clean = [None, "", "...", "x" * 100_000, "block", prose(30_000), *[prose(12)] * 2]
    docs = documents([(None, text) for text in toxic + clean]).withColumn(
        "score", F.lit("own")
    )
    filtered_df = drop_toxic(docs, model)
    assert (
        filtered_df.dtypes == docs.dtypes
        and [row.text for row in filtered_df.collect()] == clean
    )
    assert score_toxicity(documents([]), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(documents, table, labels):
    docs = documents([(1, "some words"), (2, "")])
    scores = score_toxicity(
        docs, train_toxicity(docs, table(LABELS_SCHEMA, labels))
    ).collect()
    assert len(scores) == 2 and all(0 <= row.score < 0.5 for row in scores)


def test_accuracy_on_held_out_documents(spark, samples, sample_rows):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, samples).collect()
    }
    labelled = [
        (predictions[label["doc_id"]], label["toxic"])
        for label in sample_rows("labels")
    ]
    confusion = Counter(
        (toxic, row.predicted) for row, toxic in labelled if row.held_out
    )
    assert len(predictions) == len(sample_rows("documents"))
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )
