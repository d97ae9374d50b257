"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import hashlib
import random
import struct
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm import jaccard, sharing
from marketmill.llm.shingles import JaccardSimilarity


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    return {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    }


def expected_duplicate_groups(rows, similarity):
    components = [{i} for i in range(len(rows))]
    for a, b in find_similar_pairs([text for _, text in rows], similarity):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [[rows[member][0] for member in members] for members in components]
    min_ids = [
        min((id_ for id_ in ids if id_ is not None), default=None) for ids in member_ids
    ]
    shingle_counts = [len(get_shingles(text, similarity.width)) for _, text in rows]
    return Counter(zip((doc_id for doc_id, _ in rows), shingle_counts, min_ids))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(9)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.fixture
def corpus(prose):
    rng = random.Random(1)
    passage = prose(80)
    long_text = prose(60_000)
    duplicate_text = prose(40)
    texts = [
        long_text,
        apply_random_edits(long_text, 300, rng),
        passage,
        passage.upper().replace(" ", "\t\n"),
    ]
    for size in (3, 6, 9, 14, 25, 60, 150, 400):
        base_text = prose(size)
        texts += [
            apply_random_edits(base_text, rng.randint(0, 1 + size // 30), rng)
            for _ in range(25)
        ]
        texts += [
            " ".join(base_text.split()[: size * percent // 100])
            for percent in range(50, 100, 4)
        ]
    texts += [f"{prose(size)} {passage}" for size in range(1, 60, 2)]
    texts += [prose(50) for _ in range(20)] + ["É b", "é b", "", "", " \n", None]
    edge_cases = [
        (None, duplicate_text),
        (900, duplicate_text),
        (None, prose(9)),
        (901, prose(30)),
        (901, prose(30)),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        *[(902, prose(20))] * 3,
        (903, ""),
        (903, None),
    ]


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(), JaccardSimilarity(width=2, percent=55)]
)
def test_duplicate_groups_match_brute_force(documents, corpus, similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "PACK_TEXTS", 4)
    docs_df = documents(corpus).withColumns({"id": F.lit(1), "n_shingles": F.lit("x")})
    groups_df = jaccard.find_near_duplicate_groups(docs_df, similarity)
    rows = groups_df.select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, rows)) == expected_duplicate_groups(corpus, similarity)


def test_join_finds_all_similar_pairs_of_distinct_texts(documents, corpus):
    texts = list({text or "" for _, text in corpus})
    digests = [hashlib.md5(text.encode()).hexdigest() for text in texts]
    pair_scores = find_similar_pairs(texts, JaccardSimilarity())
    expected = [
        (*sorted([digests[a], digests[b]]), score)
        for (a, b), score in pair_scores.items()
    ]
    pairs_df, members_df = jaccard.jaccard_join(documents(corpus))
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)
    assert 0.8 in pair_scores.values() and members_df.count() == len(corpus)


def test_near_duplicates_need_one_comparison_each(documents, prose, monkeypatch):
    base_text = prose(200)
    original_verify = jaccard._verify
    comparison_counts = []

    def verify_spy(pairs_df, *args, **kwargs):
        comparison_counts.append(
            pairs_df.agg(F.sum(F.size("left") * F.size("right"))).first()[0] or 0
        )
        return original_verify(pairs_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    docs_df = documents(
        [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(600)]
    )
    assert {
        row.component_id
        for row in jaccard.find_near_duplicate_groups(docs_df).collect()
    } == {0}
    assert sum(comparison_counts) == 599


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.integers(0, 90), min_size=1),
    st.sets(st.integers(0, 90)),
    st.integers(40, 100),
)
def test_similar_sets_share_more_signatures_than_slack(words, changes, percent):
    similarity = JaccardSimilarity(1, percent)
    changes = set(sorted(changes)[: len(words) * (100 - percent) // 100])
    texts = pa.array(
        [" ".join(map(str, word_set)) for word_set in (words, words ^ changes)]
    )
    signatures, signature_counts, slack = similarity.subsets(similarity.sets(texts))
    shared = set(signatures[: signature_counts[0]]) & set(
        signatures[signature_counts[0] :]
    )
    counts_by_side = Counter(signature & 1 for signature in shared)
    assert any(counts_by_side[side] > slack[side].max() for side in (0, 1))


def test_counts_shared_signatures_across_shards_with_duplicate_rows(table, monkeypatch):
    monkeypatch.setattr(sharing, "SHARD_BYTES", 800)
    hot_key = 4
    pair_key = lambda n: 1001 + n // 2 * 4
    unique_key = lambda n: 9000 + n * 4
    rows = [
        (n << 40, struct.pack("<3q", hot_key, pair_key(n), unique_key(n)))
        for n in range(200)
    ]
    rows = table(
        "holder long, signatures binary", rows + [(7, struct.pack("<q", 8))] * 9
    )
    actual = sharing.count_shared_signatures(rows.repartition(3)).collect()
    assert sorted(map(tuple, actual)) == [(n << 40, 1, 1) for n in range(200)]
