"""Tests for sorted-projection near-duplicate search against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmill.llm import embeddings
from marketmill.llm.embeddings import find_near_duplicate_vectors, compute_num_passes

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_against_brute_force(table, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 200)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 100)
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(2000, 64))
    near_duplicates = originals[:600] + rng.normal(scale=0.19, size=(600, 64))
    cluster = originals[-1] + rng.normal(size=(1200, 64)) * rng.uniform(
        0.02, 0.15, (1200, 1)
    )
    vectors = np.vstack(
        [originals, near_duplicates, cluster, cluster[:40], originals[:40]]
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    components = np.arange(len(vectors))
    for _ in range(4):
        components = np.where(adjacency, components, len(components)).min(axis=1)

    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    actual = (
        find_near_duplicate_vectors(table(SCHEMA, rows))
        .toPandas()
        .sort_values("vec_id")
    )
    degrees = actual.n_links.to_numpy()
    true_degrees = adjacency.sum(axis=1) - 1
    assert (degrees <= true_degrees).all() and (
        components[actual.component_id] == components
    ).all()
    assert degrees[:600].sum() >= 0.97 * true_degrees[:600].sum() > 300
    assert (degrees == true_degrees)[2600:3840].all()
    assert (actual.component_id == components).mean() > 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


@pytest.mark.parametrize("cosine", [0.8, 0.95])
def test_finds_pairs_in_dense_cluster(table, cosine):
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    rng, num_pairs = np.random.default_rng(6), 2000
    centroid = normalize(rng.normal(size=64))
    noise = normalize(rng.normal(size=(20_000, 64)))
    cluster = normalize(math.sqrt(cosine) * centroid + math.sqrt(1 - cosine) * noise)
    anchors = cluster[:num_pairs]
    orthogonal = rng.normal(size=(num_pairs, 64))
    orthogonal = normalize(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    near_duplicates = 0.9801 * anchors + math.sqrt(1 - 0.9801**2) * orthogonal
    vectors = np.vstack([cluster, near_duplicates]).astype(np.float32)
    unit_vectors = normalize(vectors.astype(float))
    true_degrees = (unit_vectors[:num_pairs] @ unit_vectors.T >= 0.98).sum(axis=1) - 1

    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    actual = (
        find_near_duplicate_vectors(table(SCHEMA, rows))
        .toPandas()
        .sort_values("vec_id")
    )
    components = actual.component_id.to_numpy()
    degrees = actual.n_links.to_numpy()[:num_pairs]
    recalls = (
        components[:num_pairs] == components[-num_pairs:]
    ).mean(), degrees.sum() / true_degrees.sum()
    print(
        f"cosine {cosine}: recall of planted pairs {recalls[0]:.4f}, of links {recalls[1]:.4f}"
    )
    assert min(recalls) >= 0.99 and (degrees <= true_degrees).all()


def test_handles_edge_case_rows(table):
    unit_x = [1.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (1, unit_x, 0),
        (1, unit_x, 0),
        (2, [3e38, 1e30], 0),
        (None, [1e-40, 0.0], 0),
    ]
    rows += [
        (3, unit_x, 1),
        (4, unit_x, None),
        (5, unit_x, None),
        (6, [*unit_x, 0.0], 0),
        (7, [-1.0, 0.0], 0),
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    vectors_df = table(SCHEMA, rows).withColumns({"id": F.lit("x"), "kept": F.lit(3)})
    expected = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    expected += [(row[0], 0, row[0], True) for row in rows[4:]]
    assert Counter(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect())
    ) == Counter(expected)
    assert find_near_duplicate_vectors(table(SCHEMA, [])).collect() == []


def test_num_passes_grows_slowly_with_vector_count():
    passes = [compute_num_passes(10**power, 32, 0.98, 0.995) for power in range(10)]
    assert passes == sorted(passes) and passes[-1] < 32
