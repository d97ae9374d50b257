"""Train a recurrent language model on a corpus, and score whole documents with it.

Text is split on ASCII whitespace, A-Z is lower-cased, and an end-of-document token is appended. A
token's probability is P(slot), which the network predicts, times P(word | slot). The words that
cover most of the text each get a dedicated slot. The network grows with their number, but its cost
per token grows only logarithmically. All other words are hashed into shared slots by suffix: the
network sees only the suffix, and the second factor distinguishes them by their exact counts.

Training is a single epoch, split into a few phases. In each phase, every task trains from the
current weights on its own partition, and Spark averages the results, weighted by token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.batches import (
    TokenizedTexts,
    hash_strings,
    apply_in_batches,
    tokenize_lowercase,
    sizes_to_offsets,
    slice_by_bytes,
)
from marketmill.llm.frames import releasing_shuffles, text_or_empty, with_struct_fields
from marketmill.llm.gru import GRUNetwork, Trainer
from marketmill.session import materialize

# End-of-document token. Words are never empty, so it cannot collide with one.
END_WORD = ""

# Additive smoothing, applied to every word count including those of unseen words.
PSEUDO_COUNT = 0.1

# Counts of common words are broadcast to tasks; all others are joined. At most 2 ** 21 words can
# each have this share of the tokens, which together with the byte limit bounds the broadcast size.
COMMON_SHARE, COMMON_BYTES = 2.0**-21, 32

# The most frequent words that together cover this fraction of all tokens get dedicated slots.
VOCAB_COVERAGE = 0.9

# Minimum number of slots shared by the remaining words, and the suffix length they are hashed by.
SHARED_SLOTS, ENDING = 200, 2

# Each task's weight deltas are shuffled at half precision, in chunks of this many values.
WEIGHT_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class VocabularySlots:
    """Maps words to ``count`` slots: dedicated slots for the words in ``own``, then shared ones."""

    own: pa.Array
    count: int

    def of(self, words: pa.Array) -> np.ndarray:
        offset = len(self.own)
        suffixes = pc.utf8_slice_codeunits(words, -ENDING).dictionary_encode()
        shared = offset + hash_strings(suffixes.dictionary) % np.uint64(
            self.count - offset
        )
        dedicated = pc.index_in(words, self.own).fill_null(-1).to_numpy()
        slots = np.where(dedicated < 0, shared[suffixes.indices.to_numpy()], dedicated)
        return slots.astype(np.uint16 if self.count < 2**16 else np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` (``word``, ``count``) is a DataFrame of the full vocabulary."""

    counts: DataFrame
    tokens: int
    distinct: int
    common: pa.Table
    slots: VocabularySlots
    masses: np.ndarray
    network: GRUNetwork
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    network: GRUNetwork = GRUNetwork(),
    phases: int = 4,
    learning_rate: float = 0.02,
    common_share: float = COMMON_SHARE,
    seed: int = 0,
    coverage: float = VOCAB_COVERAGE,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. Null text is treated as empty.

    The ``network`` is expanded until the words with a dedicated slot cover the fraction
    ``coverage`` of all tokens, or include every word that occurs more than once.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with releasing_shuffles(docs.sparkSession):
        counts = materialize(
            texts.mapInArrow(_count_tokens, "word string, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
    short_words = counts.filter(F.octet_length("word") <= COMMON_BYTES)
    top_words = _select_top_words(counts, coverage)
    slots = VocabularySlots(
        top_words, max(network.slots, len(top_words) + SHARED_SLOTS)
    )

    slot_col = apply_in_batches(
        F.col("word"), "slot int", lambda: lambda words: [slots.of(words)]
    )["slot"]
    slot_stats = np.zeros((slots.count, 2), np.int64)
    for slot_id, *sums in (
        counts.groupBy(slot_col).agg(F.sum("count"), F.count("*")).collect()
    ):
        slot_stats[slot_id] = sums
    n_tokens, vocab_size = slot_stats.sum(axis=0).tolist()
    # Each shared slot reserves probability mass for an unseen word; a dedicated slot has one word.
    words_per_slot = np.where(
        np.arange(slots.count) < len(top_words), 1, slot_stats[:, 1] + 1
    )
    slot_counts = slot_stats[:, 0] + PSEUDO_COUNT * words_per_slot

    network = network.widened(slot_counts)
    weights = network.initial_weights(slot_counts, seed)
    # Each task emits a delta for every weight, so coalesce to a full split's worth of text per task.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * max(texts.rdd.getNumPartitions() // (max(phases, 1) * cores), 1)
    for phase in range(phases):
        shard = texts.filter(F.pmod(F.xxhash64("text", F.lit(seed)), phases) == phase)
        phase_rate = learning_rate * (1 - phase / phases)
        with releasing_shuffles(docs.sparkSession):
            weights = _train_phase(
                shard.coalesce(n_tasks), slots, network, weights, phase_rate
            )
    common = short_words.filter(F.col("count") >= n_tokens * common_share).toArrow()
    return LanguageModel(
        counts, n_tokens, vocab_size, common, slots, slot_counts, network, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``). Other columns are ignored.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), the model's log10 probability
    of the whole text (``score``), its ``perplexity`` per token, and the log10 probability under a
    smoothed unigram baseline (``base_score``). A null or empty text consists of just the
    end-of-document token. Rows are scored independently, regardless of ``doc_id``.
    """
    schema = "n_tokens long, n_known long, count_logs double, slot_logs double, rare array<string>"
    scorer = _Scorer(
        model.common, model.slots, model.masses, model.network, model.weights
    )
    scored = materialize(
        with_struct_fields(
            docs.select("doc_id", "text"),
            apply_in_batches(text_or_empty(), schema, lambda: scorer),
        )
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    log_count = F.log10(F.coalesce("count", F.lit(0)) + PSEUDO_COUNT)
    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_stats = (
        rare_words.join(model.counts.hint("shuffle_hash"), "word", "left")
        .groupBy("row")
        .agg(F.count("count").alias("rare_known"), F.sum(log_count).alias("rare_logs"))
    )
    log_count_sum = F.col("count_logs") + F.coalesce("rare_logs", F.lit(0.0))
    log_total = math.log10(model.tokens + PSEUDO_COUNT * (model.distinct + 1))
    score = log_count_sum + F.col("slot_logs")
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Scorer:
    """Computes map-side partial scores, and lists the ``rare`` words whose counts need a join."""

    common: pa.Table
    slots: VocabularySlots
    masses: np.ndarray
    network: GRUNetwork
    weights: np.ndarray

    def __call__(self, texts: pa.Array):
        vocab, token_ids, lengths = _tokenize(texts)
        offsets = sizes_to_offsets(lengths)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[token_ids], offsets[:-1])

        slots = self.slots.of(vocab)
        log_probs = self.network.log_likelihoods(
            self.weights, slots[token_ids], lengths
        )
        slot_scores = log_probs / math.log(10) - sum_per_text(
            np.log10(self.masses)[slots]
        )

        common_idx = pc.index_in(vocab, self.common["word"])
        counts = self.common["count"].take(common_idx).fill_null(0).to_numpy()
        n_known = sum_per_text((counts > 0).astype(np.int64))
        log_count_sums = sum_per_text(np.log10(counts + PSEUDO_COUNT) * (counts > 0))
        rare_words = vocab.take(token_ids[(counts == 0)[token_ids]])
        rare_words = pa.ListArray.from_arrays(
            sizes_to_offsets(lengths - n_known), rare_words
        )
        return lengths, n_known, log_count_sums, slot_scores, rare_words


def _select_top_words(counts: DataFrame, coverage: float) -> pa.Array:
    """Return ``END_WORD``, then the most frequent words. Ties are kept or dropped together."""
    histogram = sorted(
        counts.groupBy("count").agg(F.sum("count")).collect(), reverse=True
    )
    remaining = coverage * sum(n_tokens for _, n_tokens in histogram)
    min_count = math.inf
    for count, n_tokens in histogram:
        if remaining > 0 and count > 1:
            min_count = count
        remaining -= n_tokens
    top_words = counts.filter(
        (F.col("count") >= min_count) & (F.col("word") != END_WORD)
    ).toArrow()
    ordered = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.array([END_WORD, *ordered["word"].to_pylist()])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocab, token_ids, lengths = tokenize_lowercase(texts)
    token_ids = np.insert(token_ids, sizes_to_offsets(lengths)[1:], len(vocab))
    return TokenizedTexts(
        pa.concat_arrays([vocab, pa.array([END_WORD])]), token_ids, lengths + 1
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (
        _tokenize(batch["text"][chunk])
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.numbers)}
        )


def _train_phase(
    texts: DataFrame,
    slots: VocabularySlots,
    network: GRUNetwork,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, weights, learning_rate)
        for tokens in _tokenize_batches(batches):
            trainer.learn(slots.of(tokens.distinct)[tokens.numbers])
        deltas = (trainer.weights - weights).astype(np.float16)
        for start in (
            range(0, len(weights), WEIGHT_CHUNK_SIZE) if trainer.tokens else ()
        ):
            chunk = deltas[start : start + WEIGHT_CHUNK_SIZE].tobytes()
            yield pa.record_batch(
                {"start": [start], "tokens": [trainer.tokens], "chunk": [chunk]}
            )

    def average_deltas(chunks: pa.Table) -> pa.Table:
        deltas = [
            np.frombuffer(chunk, np.float16) for chunk in chunks["chunk"].to_pylist()
        ]
        mean = np.average(np.stack(deltas), 0, chunks["tokens"].to_numpy())
        return pa.table(
            {"start": chunks["start"][:1], "chunk": [mean.astype(np.float32)]}
        )

    averaged = (
        texts.mapInArrow(train_partition, "start long, tokens long, chunk binary")
        .groupBy("start")
        .applyInArrow(average_deltas, "start long, chunk array<float>")
        .toArrow()
        .sort_by("start")
    )
    return (
        weights + np.concatenate(averaged["chunk"].to_numpy())
        if len(averaged)
        else weights
    )
