"""A gap-weighted subsequence kernel between words and a fixed set of landmark words.

Two words are similar if they share three-character subsequences. Each skipped character decays an
occurrence's weight, so inserting a letter weakens a word's matches without eliminating them
(Lodhi et al., "Text Classification using String Kernels", 2002). Occurrences with large gaps have
negligible weight and are omitted, which keeps the cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.llm.batches import to_object_array

DECAY, MAX_SKIPPED = 0.7, 3

# Exponent applied to the normalized kernel to separate close matches from loosely related words.
POWER = 3

# Approximate number of subsequences compared per block, sized to fit the CPU cache.
BLOCK = 1024


class SubsequenceKernel:
    """Compute kernel values in [0, 1] between arbitrary words and ``landmarks``."""

    def __init__(self, landmarks: Sequence[str]):
        alphabet = sorted(set("".join(landmarks)) | {" "})
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[[ord(letter) for letter in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        self._letters = len(alphabet) + 1

        # Two-level subsequence lookup: the first two letters, then the third. 0 means not found.
        code_points = [_to_code_points([word]) for word in landmarks]
        triples = [
            self._letter[word[0]][_enumerate_subsequences(word.shape[1])[0]]
            for word in code_points
        ]
        first, second, third = np.concatenate(
            [np.zeros((3, 0), np.int32), *triples], axis=1
        )
        self._pair = _build_index_lookup(
            first * self._letters + second, self._letters**2
        )
        triple_keys = self._pair[first * self._letters + second] * self._letters + third
        self._triple = _build_index_lookup(
            triple_keys, (self._pair.max() + 1) * self._letters
        )

        self._table = np.zeros((self._triple.max() + 1, len(landmarks)), np.float32)
        for column, word in enumerate(code_points):
            positions, gaps = _enumerate_subsequences(word.shape[1])
            weights = DECAY**gaps / _compute_norms(word, positions, gaps)
            np.add.at(self._table[:, column], self._rows(word, positions)[0], weights)

    def values(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), self._table.shape[1]), np.float32)
        for indices, block in self._blocks(words):
            values[indices] = block
        return values

    def weighted(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``values(words) @ weights`` without materializing the full kernel matrix."""
        sums = np.zeros(len(words))
        for indices, block in self._blocks(words):
            sums[indices] = block @ weights.astype(np.float32)
        return sums

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = pc.utf8_length(words).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            positions, gaps = _enumerate_subsequences(length + 2)
            weights = (DECAY**gaps).astype(np.float32)
            step = BLOCK // len(gaps) + 1
            same_length = np.flatnonzero(lengths == length)
            for indices in np.array_split(same_length, len(same_length) // BLOCK + 1):
                code_points = _to_code_points(to_object_array(words.take(indices)))
                rows = self._rows(code_points, positions)
                similarity = np.empty((len(indices), self._table.shape[1]), np.float32)
                for start in range(0, len(indices), step):
                    landmark_weights = self._table.take(
                        rows[start : start + step], axis=0
                    )
                    np.matmul(
                        weights, landmark_weights, out=similarity[start : start + step]
                    )
                similarity /= _compute_norms(code_points, positions, gaps)[:, None]
                yield indices, np.prod([similarity] * POWER, axis=0)

    def _rows(self, code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
        letters = self._letter.take(code_points)
        first, second, third = (letters.take(pos, axis=1) for pos in positions)
        pairs = self._pair.take(first * self._letters + second)
        return self._triple.take(pairs * self._letters + third)


def _to_code_points(words: Sequence[str]) -> np.ndarray:
    """Convert equal-length words to rows of code points, with spaces as boundary markers."""
    joined = f" {'  '.join(words)} ".encode("utf-32-le")
    return np.frombuffer(joined, "<u4").reshape(len(words), -1)


def _enumerate_subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the three positions and total gap size of each subsequence in a row of ``length``."""
    triples = [
        (first, second, third)
        for first in range(length)
        for third in range(first + 2, min(first + 3 + MAX_SKIPPED, length))
        for second in range(first + 1, third)
    ]
    positions = np.array(triples).T
    return positions, positions[2] - positions[0] - 2


def _compute_norms(
    code_points: np.ndarray, positions: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return ``sqrt(K(word, word))`` for each word, sorting hashes to group equal subsequences."""
    keys = np.zeros((len(code_points), len(gaps)), np.uint32)
    for pos in positions:
        keys = (keys + code_points.take(pos, axis=1)) * np.uint32(0x9E3779B1)
    keys = np.sort(keys & ~np.uint32(7) | gaps.astype(np.uint32), axis=1)
    weights = (DECAY ** np.arange(8)).astype(np.float32).take(keys & np.uint32(7))
    keys >>= np.uint32(3)
    sq_norms = np.einsum("ij,ij->i", weights, weights)
    rows = np.arange(len(code_points))
    for lag in range(1, len(gaps)):
        matches = keys[:, lag:] == keys[:, :-lag]
        active = matches.any(axis=1)
        if not active.any():
            break
        rows = rows[active]
        keys = keys[active]
        weights = weights[active]
        matches = matches[active]
        sq_norms[rows] += 2 * (weights[:, lag:] * weights[:, :-lag] * matches).sum(
            axis=1
        )
    return np.sqrt(sq_norms)


def _build_index_lookup(keys: np.ndarray, size: int) -> np.ndarray:
    """Build a lookup table mapping each distinct key to a 1-based index, and all others to 0."""
    table = np.zeros(size, np.int32)
    unique_keys = np.unique(keys)
    table[unique_keys] = np.arange(1, len(unique_keys) + 1)
    return table
