"""Score toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences sums the subsequence kernel over their distinct words. The Nystroem
approximation maps it to one feature per landmark word, on which a linear SVM is fitted. Scoring
then compares each distinct word in a batch with the landmarks only once.

A labelled text may be one sentence or a whole document, so training uses multiple-instance
learning. All sentences of a clean text are negative examples. The highest-scoring sentences of a
toxic text are selected as positives, and the SVM is refitted. A text's score comes from its most
toxic sentences, regardless of their position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketmill.llm.batches import (
    apply_in_batches,
    tokenize_lowercase,
    sizes_to_offsets,
    sizes_to_group_ids,
    sizes_to_positions,
    slice_by_bytes,
    to_object_array,
)
from marketmill.llm.frames import text_or_empty, with_struct_fields
from marketmill.llm.string_kernel import SubsequenceKernel
from marketmill.session import materialize

# Maximum sentence and word lengths. Longer ones are split into chunks of this size.
SENTENCE_WORDS, WORD_LETTERS = 32, 32

# Scoring a slice of text takes roughly 15 times its size in memory.
SLICE_BYTES = 6 << 20

# Four or more single letters in a row, as in "s p e l l e d", which are treated as one word.
SPELLED_OUT_PATTERN = r"(?:^|\s)\pL(?: \pL){3,}(?:$|\PL)"

# SVM penalty on margin violations, and the number of rounds of selecting positives and refitting.
PENALTY, REFITS = 10.0, 3

# Data augmentation: misspellings (one inserted character) per landmark that is toxic on its own.
MISSPELLINGS_PER_WORD = 8

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "weights": _FLOAT_LIST_TYPE,
        "bias": pa.float64(),
        "calibration": _FLOAT_LIST_TYPE,
    }
)


class TokenizedSentences(NamedTuple):
    """A dictionary-encoded batch of sentences.

    ``distinct`` is the vocabulary, ``words`` and ``sentences`` are parallel arrays of word and
    sentence indices, and ``per_text`` is the number of sentences in each text.
    """

    distinct: pa.Array
    words: np.ndarray
    sentences: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    A sentence's margin is ``bias`` plus ``weights`` times its kernel with the ``landmarks``.
    ``calibration`` holds the logistic coefficients that map a text's top margins to its score.
    """

    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that scores an array of non-null texts."""
        kernel = SubsequenceKernel(self.landmarks)

        def score(texts: pa.Array) -> np.ndarray:
            tokens = split_sentences(texts)
            word_scores = kernel.weighted(tokens.distinct, self.weights)
            margins = (
                np.bincount(tokens.sentences, word_scores[tokens.words]) + self.bias
            )
            scores = _logistic(
                _build_calibration_features(margins, tokens.per_text) @ self.calibration
            )
            return scores * (tokens.per_text > 0)

        return score


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_landmarks: int = 160,
    max_texts: int = 3000,
    max_bytes: int = 3 << 20,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Training uses a hash-based sample of at most ``max_texts`` whole texts and ``max_bytes`` per
    class. Sampling favours short texts, whose labels are more informative about each sentence.
    Rows with a null id or label are ignored, texts are deduplicated, and conflicting labels
    resolve to toxic. If either class is missing, the model predicts the class prior.
    """
    doc_labels = materialize(
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    class_samples = [
        doc_labels.where(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts)
        for toxic in (False, True)
    ]
    sample_key = F.pmod(F.xxhash64("text"), 1 << 20) * F.octet_length("text")
    sample_window = Window.partitionBy("toxic").orderBy(sample_key, "text")
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .where(F.octet_length("text") <= max_bytes // 8)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("number", F.row_number().over(sample_window))
        .where(F.col("number") <= max_texts)
        .withColumn("bytes", F.sum(F.octet_length("text")).over(sample_window))
        .where(F.col("bytes") <= max_bytes)
    )
    prior = (class_counts.get(True, 0) + 0.25) / (sum(class_counts.values()) + 1)

    def fit_sample(table: pa.Table) -> pa.Table:
        table = table.sort_by("text")
        model = fit(
            table["text"].combine_chunks(),
            table["toxic"].to_numpy(),
            prior,
            max_landmarks,
        )
        return pa.Table.from_pylist([vars(model)], _MODEL_SCHEMA)

    model_rows = (
        sample.groupBy()
        .applyInArrow(fit_sample, from_arrow_schema(_MODEL_SCHEMA))
        .collect()
    )
    if not model_rows:
        return _build_constant_model(prior)
    landmarks, weights, bias, calibration = model_rows[0]
    return ToxicityModel(
        tuple(landmarks), np.array(weights), bias, np.array(calibration)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity of each full ``text``, from 0 to 1.

    The score depends only on the text, and is 0 if the text is null or has no words.
    """

    def build_batch_scorer():
        score = model.scorer()
        return lambda texts: [score(texts)]

    return with_struct_fields(
        docs,
        apply_in_batches(
            text_or_empty(), "score double", build_batch_scorer, SLICE_BYTES
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with only the input columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def fit(
    texts: pa.Array, toxic: np.ndarray, prior: float, max_landmarks: int
) -> ToxicityModel:
    """Fit a model to a labelled sample. ``prior`` is the toxic fraction of the full corpus."""
    purities = (
        _choose_landmarks(texts, toxic, max_landmarks)
        if 0 < toxic.sum() < len(toxic)
        else {}
    )
    landmarks = list(purities)
    if not landmarks:
        return _build_constant_model(prior)
    kernel = SubsequenceKernel(landmarks)
    gram_matrix = kernel.values(pa.array(landmarks)).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    nystrom = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    # The last rows are augmented examples: a misspelled landmark added to a clean sentence.
    misspelled = _generate_misspellings(landmarks)
    batches = [
        split_sentences(texts[batch_slice])
        for batch_slice in slice_by_bytes(texts, 1 << 20)
    ]
    sentence_counts = np.concatenate([batch.per_text for batch in batches])
    features = np.ones(
        (sentence_counts.sum() + len(misspelled), nystrom.shape[1] + 1), np.float32
    )
    features[sentence_counts.sum() :, :-1], num_sentences = (
        kernel.values(misspelled) @ nystrom,
        0,
    )
    for batch in batches:
        word_vectors = kernel.values(batch.distinct) @ nystrom.astype(np.float32)
        sentence_vectors = _sum_word_vectors(
            word_vectors, batch.words, np.bincount(batch.sentences)
        )
        features[num_sentences : num_sentences + len(sentence_vectors), :-1] = (
            sentence_vectors
        )
        num_sentences += len(sentence_vectors)

    in_toxic_text = np.repeat(toxic, sentence_counts)
    is_toxic_landmark = np.zeros(len(landmarks), bool)
    clean_indices = np.resize(np.flatnonzero(~in_toxic_text), len(misspelled))
    features[num_sentences:, :-1] += features[clean_indices, :-1]
    weights = np.append(list(purities.values()) @ nystrom, 0.0)
    for _ in range(REFITS):
        ranks = _rank_sentences(
            features[:num_sentences] @ weights.astype(np.float32), sentence_counts
        )
        labels = np.where(
            in_toxic_text,
            ranks <= np.repeat(sentence_counts // 16, sentence_counts),
            -1,
        )
        labels = np.append(labels, np.repeat(is_toxic_landmark, MISSPELLINGS_PER_WORD))
        weights = _fit_svm(features, labels)
        is_toxic_landmark = gram_matrix @ nystrom @ weights[:-1] + weights[-1] > 0.5

    has_words = sentence_counts > 0
    text_features = _build_calibration_features(
        features[:num_sentences] @ weights.astype(np.float32), sentence_counts
    )
    calibration = _calibrate(text_features[has_words], toxic[has_words], prior)
    return ToxicityModel(
        tuple(landmarks), nystrom @ weights[:-1], weights[-1], calibration
    )


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Split texts at line breaks and after ``.!?`` into sentences of lowercase alphanumeric tokens."""
    lines = pc.split_pattern(texts, "\n")
    raw_vocab, token_ids, tokens_per_line = tokenize_lowercase(
        _normalize_spacing(lines.flatten())
    )
    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(raw_vocab), r"[^\pL\pN]+", ""
    )

    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(raw_vocab, -1), pa.array(list(".!?"))
    )
    is_start = np.append(True, to_object_array(ends_sentence)[token_ids])
    line_starts = sizes_to_offsets(tokens_per_line)
    is_start[line_starts] = True
    starts = np.flatnonzero(is_start)
    extra_splits = (np.diff(starts) - 1) // SENTENCE_WORDS
    is_start[
        np.repeat(starts[:-1], extra_splits)
        + (sizes_to_positions(extra_splits) + 1) * SENTENCE_WORDS
    ] = True
    token_to_sentence = np.cumsum(is_start) - 1

    encoded = normalized_vocab.dictionary_encode()
    pairs = np.sort(
        token_to_sentence[:-1] << 32 | encoded.indices.to_numpy()[token_ids]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    sentence_counts = np.diff(token_to_sentence[line_starts[lines.offsets.to_numpy()]])
    word_ids = pairs.astype(np.int32)
    sentence_ids = (pairs >> 32).astype(np.int32)
    return TokenizedSentences(
        encoded.dictionary, word_ids, sentence_ids, sentence_counts
    )


def _build_constant_model(prior: float) -> ToxicityModel:
    return ToxicityModel((), np.zeros(0), 0.0, np.array([0, 0, 0, _logit(prior)]))


def _normalize_spacing(lines: pa.Array) -> pa.Array:
    """Join spelled-out words and split overlong ones, rewriting only the few affected lines."""
    long_word_pattern = rf"\S{{{WORD_LETTERS}}}"

    def normalize_line(line: str) -> str:
        joined = regex.sub(
            SPELLED_OUT_PATTERN, lambda match: f" {match[0].replace(' ', '')} ", line
        )
        return regex.sub(long_word_pattern, r"\g<0> ", joined, flags=regex.ASCII)

    is_affected = pc.match_substring_regex(
        lines, f"{SPELLED_OUT_PATTERN}|{long_word_pattern}"
    )
    normalized = [
        normalize_line(line) for line in to_object_array(lines.filter(is_affected))
    ]
    return pc.replace_with_mask(lines, is_affected, pa.array(normalized, lines.type))


def _choose_landmarks(
    texts: pa.Array, toxic: np.ndarray, max_landmarks: int
) -> dict[str, float]:
    """Greedily select words that cover the toxic texts, downweighting texts already covered.

    Return each word with its purity: a score from 0 to 1 of how specific it is to toxic texts.
    """
    tokens = split_sentences(texts)
    vocab_size = len(tokens.distinct)
    text_ids, word_ids = np.divmod(
        np.unique(
            sizes_to_group_ids(tokens.per_text)[tokens.sentences] * vocab_size
            + tokens.words
        ),
        max(vocab_size, 1),
    )
    clean_freq = (
        np.bincount(word_ids[~toxic[text_ids]], minlength=vocab_size)
        * toxic.sum()
        / (~toxic).sum()
    )
    text_ids, word_ids = text_ids[toxic[text_ids]], word_ids[toxic[text_ids]]
    toxic_freq = np.bincount(word_ids, minlength=vocab_size)
    purity = (
        np.clip((toxic_freq - clean_freq) / (toxic_freq + clean_freq + 4), 0, None) ** 3
    )
    purity *= pc.binary_length(tokens.distinct).to_numpy() > 0

    landmarks, text_weights = {}, np.ones(len(texts))
    text_ids = text_ids[purity[word_ids] > 0]
    word_ids = word_ids[purity[word_ids] > 0]
    # With more landmarks than toxic texts, the SVM could overfit by memorizing those texts.
    while len(landmarks) < min(max_landmarks, toxic.sum()) and purity.any():
        best = np.argmax(
            np.bincount(word_ids, text_weights[text_ids], vocab_size) * purity
        )
        text_weights[text_ids[word_ids == best]] *= 0.8
        landmarks[tokens.distinct[best].as_py()], purity[best] = purity[best], 0
    return landmarks


def _generate_misspellings(words: list[str]) -> pa.Array:
    """Misspell each word by inserting one out-of-vocabulary character at evenly spaced positions."""
    steps = range(1, MISSPELLINGS_PER_WORD + 1)
    insertions = [
        (word, len(word) * step // (MISSPELLINGS_PER_WORD + 1))
        for word in words
        for step in steps
    ]
    return pa.array(
        [f"{word[:position]}?{word[position:]}" for word, position in insertions]
    )


def _sum_word_vectors(
    word_vectors: np.ndarray, word_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum word vectors over consecutive segments of the given sizes, vectorized across segments."""
    sums = np.zeros((len(sizes), word_vectors.shape[1]), word_vectors.dtype)
    starts = sizes_to_offsets(sizes)[:-1]
    for position in range(sizes.max(initial=0)):
        sums[sizes > position] += word_vectors[
            word_ids[starts[sizes > position] + position]
        ]
    return sums


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the squared hinge loss by Newton's method. Rows labelled 0 are ignored."""
    weights = np.zeros(features.shape[1])
    active_set = None
    for _ in range(30):
        margins = labels * (features @ weights.astype(np.float32))
        previous_set = active_set
        active_set = np.flatnonzero((margins < 1) & (labels != 0))
        if np.array_equal(previous_set, active_set):
            break
        hessian = np.eye(len(weights)) / PENALTY
        rhs = np.zeros(len(weights))
        for indices in np.array_split(active_set, len(active_set) // 8192 + 1):
            batch = features[indices].astype(float)
            hessian += batch.T @ batch
            rhs += labels[indices] @ batch
        weights = np.linalg.solve(hessian, rhs)
    return weights


def _rank_sentences(margins: np.ndarray, sentence_counts: np.ndarray) -> np.ndarray:
    """Rank the sentences within each text by descending margin, with 0 for the most toxic."""
    ranks = np.empty(len(margins), np.int64)
    ranks[np.lexsort([-margins, sizes_to_group_ids(sentence_counts)])] = (
        sizes_to_positions(sentence_counts)
    )
    return ranks


def _build_calibration_features(
    margins: np.ndarray, sentence_counts: np.ndarray
) -> np.ndarray:
    """Average each text's top 1, top 2 and top 1/16 of clipped margins, and add an intercept."""
    ranks = _rank_sentences(margins, sentence_counts)
    text_ids = sizes_to_group_ids(sentence_counts)
    margins, columns = np.clip(margins, -1, 2), []
    for k in (1, 2, sentence_counts[text_ids] // 16 + 1):
        in_top_k = ranks < k
        counts = np.bincount(text_ids[in_top_k], minlength=len(sentence_counts))
        columns.append(
            np.bincount(text_ids[in_top_k], margins[in_top_k], len(counts))
            / counts.clip(1)
        )
    return np.column_stack([*columns, np.ones(len(sentence_counts))])


def _calibrate(features: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Fit ridge logistic regression and shift the intercept from the sample's toxic rate to ``prior``."""
    coefficients = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        scores = _logistic(features @ coefficients)
        hessian = features.T * (scores * (1 - scores)) @ features + ridge
        gradient = features.T @ (scores - toxic) + ridge @ coefficients
        coefficients -= np.linalg.solve(hessian, gradient)
    coefficients[-1] += _logit(prior) - _logit((toxic.sum() + 0.5) / (len(toxic) + 1))
    return coefficients


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
