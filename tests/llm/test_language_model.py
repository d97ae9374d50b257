"""Tests for GRU gradients and probabilities, and for document scores against unigram counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketmill.llm import queries
from marketmill.llm.gru import END_SLOT, GRUNetwork, Trainer
from marketmill.llm.language_model import score_documents, train_language_model

SMALL_NETWORK = GRUNetwork(hidden=3, classes=2, members=2, window=2)


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(4), 0))
    )


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    block = rng.integers(0, 4, (7, 5)).astype(np.uint16)
    state = rng.normal(size=(3, 5))

    def loss(delta):
        return SMALL_NETWORK.gradient(weights + delta, block, state)[0]

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert SMALL_NETWORK.gradient(weights, block, state)[1] == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_probabilities_sum_to_one(weights):
    sequences = [
        np.array(sequence, np.uint16) for sequence in product(range(4), repeat=3)
    ]
    log_probs = [
        SMALL_NETWORK.log_likelihoods(weights, sequence, np.array([3]))[0]
        for sequence in sequences
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_slots_sharing_cells_have_exact_probabilities_and_gradients():
    rng = np.random.default_rng(3)
    masses = 1 / np.arange(1, 16) ** 1.5
    network = SMALL_NETWORK.widened(masses)
    one = np.array([1])

    def first_token_probs(weights):
        return np.exp(
            [network.log_likelihoods(weights, one * slot, one)[0] for slot in range(15)]
        )

    initial_weights = network.initial_weights(masses, 0)
    assert first_token_probs(initial_weights) == pytest.approx(
        masses / masses.sum(), rel=1e-5
    )
    weights = rng.normal(size=len(initial_weights))
    assert first_token_probs(weights).sum() == pytest.approx(1)

    block = rng.integers(0, 15, (7, 5))
    state = rng.normal(size=(3, 5))

    def loss(delta):
        return network.gradient(weights + delta, block, state)[0]

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, block, state)[1] == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_weight_updates_are_sparse_for_large_vocabulary():
    masses = np.ones(200_000)
    network = SMALL_NETWORK.widened(masses)
    weights = network.initial_weights(masses, 0)
    trainer = Trainer(network, weights, 0.02)
    trainer.learn(np.array([150_000, 70_000, END_SLOT]))
    assert network.slots == len(masses)
    assert 0 < (trainer.weights != weights).sum() < 300


def test_hidden_state_resets_only_at_document_boundaries(weights):
    rng = np.random.default_rng(2)
    lengths = np.array([1500, 1, 700, 2, 900, 1400, 30, 800])
    docs = [
        np.append(rng.integers(1, 4, size - 1), END_SLOT).astype(np.uint16)
        for size in lengths
    ]
    per_doc_results = [
        SMALL_NETWORK.gradient(
            weights, np.append(END_SLOT, doc)[:, None], np.zeros((3, 1))
        )
        for doc in docs
    ]
    actual = SMALL_NETWORK.log_likelihoods(weights, np.concatenate(docs), lengths)
    assert actual == pytest.approx(
        [-loss * size for (loss, *_), size in zip(per_doc_results, lengths)]
    )


def test_scores_edge_case_rows(documents, prose):
    train_texts = [prose(300) for _ in range(20)] + [
        None,
        "",
        "É A a",
        "É A a",
        "x" * 100,
    ]
    texts = [*train_texts, "never seen é", prose(30_000)]
    model = train_language_model(
        documents((1, text) for text in train_texts), common_share=0.001
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    assert 0 < len(model.common) < 100

    expected = []
    for text in texts:
        frequencies = np.array([counts[token] for token in tokens(text)])
        slots = model.slots.of(pa.array(tokens(text)))
        log_likelihood = model.network.log_likelihoods(
            model.weights, slots, np.array([len(frequencies)])
        )[0]
        score = (
            log_likelihood / math.log(10)
            + np.log10((frequencies + 0.1) / model.masses[slots]).sum()
        )
        base_score = np.log10(
            (frequencies + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        expected.append((len(frequencies), (frequencies > 0).sum(), base_score, score))
    docs_df = documents((None, text) for text in texts).withColumn("row", F.lit("x"))
    scores_df = score_documents(docs_df, model).select(
        "n_tokens", "n_known", "base_score", "score"
    )
    assert np.array(sorted(scores_df.collect())) == pytest.approx(
        np.array(sorted(expected)), rel=1e-5
    )


def test_learns_word_order(documents):
    line = "one two three four five six seven "
    model = train_language_model(documents((n, line * (20 + n)) for n in range(40)))
    docs_df = documents([(1, line * 5), (2, " ".join(reversed(line.split() * 5)))])
    forward, backward = score_documents(docs_df, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.perplexity < 2 and backward.perplexity > 20


def test_learns_order_of_many_words_with_same_suffix(documents):
    words = [f"w{i:03}ing" for i in range(600)]
    model = train_language_model(
        documents((n, " ".join(words * (5 + n))) for n in range(16))
    )
    assert len(set(model.slots.of(pa.array(words)))) == len(words)
    docs_df = documents(
        [(1, " ".join(words[300:])), (2, " ".join(reversed(words[300:])))]
    )
    forward, backward = score_documents(docs_df, model).orderBy("doc_id").collect()
    assert 10 * forward.perplexity < backward.perplexity


def test_handles_empty_training_set(documents):
    model = train_language_model(documents([]))
    assert score_documents(documents([]), model).collect() == []
    row = score_documents(documents([(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, samples):
    scores = queries.language_model_scores(spark, samples).where("held_out").toPandas()
    assert (scores.score > scores.base_score).mean() > 0.85
