"""Compute word shingle sets, segment signatures and exact overlaps for a batch of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketmill.llm.batches import (
    hash_lowercase_words,
    tokenize_lowercase,
    sizes_to_offsets,
    sizes_to_group_ids,
    sizes_to_positions,
    mix64,
)

# Extra segments beyond the required minimum, so a set can skip its most frequent ones.
SPARE_SHARE, SPARE_SEGMENTS = 0.1, 4

# Number of distinct shingles processed at a time when counting overlaps.
COLUMN_BATCH_SIZE = 4096


class ShingleSets(NamedTuple):
    """Distinct shingle hashes of each text, concatenated in text order, and the count per text."""

    hashes: np.ndarray
    sizes: np.ndarray


class SubsetSignatures(NamedTuple):
    """Signatures of non-empty subsets, concatenated in text order, and the count per text.

    A text can have a match only if its number of shared subsets exceeds its ``slack`` on a side.
    """

    signatures: np.ndarray
    per_text: np.ndarray
    slack: list[np.ndarray]


class IndexEntries(NamedTuple):
    """Index entries, each a text's subset in one segment, full or with one shingle ``deleted``."""

    owner: np.ndarray
    signature: np.ndarray
    segment: np.ndarray
    deleted: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose ``width``-word shingle sets have Jaccard similarity of at least ``percent``.

    Sets are bucketed by size into bands, and each band hashes shingles into its own number of
    segments. A set is indexed in its own band, and also in the next if it could match a set there.
    One of these bands is even and the other odd. This parity is the ``side``, stored in the lowest
    bit of the set's signatures for that band.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return the distinct shingle hashes of each text."""
        padded, starts, text_ids = self._windows(*hash_lowercase_words(texts))
        rolling = np.zeros(len(padded) - self.width, np.uint64)
        for step in range(self.width):
            rolling = (
                rolling * np.uint64(0xD6E8FEB86659FD93)
                + padded[step : step - self.width]
            )
        hashes = mix64(rolling[starts])
        distinct = _first_occurrence_mask(pa.array(hashes + text_ids.view(np.uint64)))
        return ShingleSets(
            hashes[distinct], np.bincount(text_ids[distinct], minlength=len(texts))
        )

    def subsets(self, sets: ShingleSets) -> SubsetSignatures:
        """Return the signatures and slack used to prune texts that have no candidate matches."""
        text_ids, signatures, slack = [], [], []
        for side in (0, 1):
            subsets, subset_ids, required_diffs = self._partition(sets, side)
            non_empty = np.bincount(subset_ids, minlength=len(subsets.owner)) > 0
            text_ids.append(subsets.owner[non_empty])
            signatures.append(subsets.signature[non_empty])
            slack.append(
                np.bincount(text_ids[-1], minlength=len(required_diffs))
                - required_diffs
            )
        text_ids = np.concatenate(text_ids)
        by_text = np.concatenate(signatures)[np.argsort(text_ids, kind="stable")]
        return SubsetSignatures(
            by_text, np.bincount(text_ids, minlength=len(sets.sizes)), slack
        )

    def entries(self, sets: ShingleSets) -> Iterator[IndexEntries]:
        """Yield each side's subsets, including empty ones, then their one-deletion neighbours."""
        for side in (0, 1):
            subsets, subset_ids, required_diffs = self._partition(sets, side)
            neighbours = IndexEntries(*(column[subset_ids] for column in subsets))
            deleted = (
                sets.hashes[np.repeat(required_diffs > 0, sets.sizes)].view(np.int64)
                << 1
            )
            yield subsets
            yield neighbours._replace(
                signature=neighbours.signature - deleted, deleted=~neighbours.deleted
            )

    def compare(self, left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a match mask and the Jaccard similarity for every pair of left and right texts.

        Shingles are compared by their words rather than by hash.
        """
        words = tokenize_lowercase(pa.concat_arrays([left, right]))
        num_left = len(left)
        padded, starts, text_ids = self._windows(words.numbers + 1, words.per_text)
        shingles = _to_fixed_size_binary(
            padded[starts[:, None] + np.arange(self.width)]
        )
        columns = shingles.dictionary_encode().indices.to_numpy()
        distinct = _first_occurrence_mask(pa.array(text_ids << 32 | columns))
        sizes = np.bincount(text_ids[distinct], minlength=len(words.per_text))
        seen = np.zeros((2, len(columns)), bool)
        seen[(text_ids >= num_left).astype(int), columns] = True
        in_both = seen.all(axis=0)
        text_ids = text_ids[in_both[columns]]
        columns = sizes_to_offsets(in_both)[columns[in_both[columns]]]

        overlap = np.zeros((num_left, len(right)), np.int64)
        num_columns = int(in_both.sum())
        for start in range(0, num_columns, COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(sizes), min(COLUMN_BATCH_SIZE, num_columns - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + COLUMN_BATCH_SIZE)
            incidence[text_ids[in_batch], columns[in_batch] - start] = 1
            overlap += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
        union = sizes[:num_left, None] + sizes[num_left:] - overlap
        return (100 * overlap >= self.percent * union) & (
            union > 0
        ), overlap / np.maximum(union, 1)

    def _windows(self, words: np.ndarray, word_counts: np.ndarray):
        """Return the words zero-padded after each text, and each shingle's offset and text index.

        A non-empty text shorter than ``width`` yields one shingle that extends into the padding.
        """
        counts = np.maximum(word_counts - self.width + 1, np.minimum(word_counts, 1))
        padded = np.zeros(len(words) + self.width * len(word_counts), words.dtype)
        padded[np.arange(len(words)) + self.width * sizes_to_group_ids(word_counts)] = (
            words
        )
        offsets = sizes_to_offsets(word_counts + self.width)[:-1]
        return (
            padded,
            np.repeat(offsets, counts) + sizes_to_positions(counts),
            sizes_to_group_ids(counts),
        )

    def _partition(
        self, sets: ShingleSets, side: int
    ) -> tuple[IndexEntries, np.ndarray, np.ndarray]:
        """Return the full subsets on one side and the subset index of each shingle on that side.

        Also return, per text, the number of differences required to rule out any match on that
        side, or 0 if the text is not indexed there.
        """
        limits = self._band_limits()
        max_match_size = sets.sizes * 100 // self.percent
        base_bands = np.searchsorted(limits, sets.sizes)
        bands = base_bands + (base_bands + side) % 2
        present = (sets.sizes > 0) & (bands <= np.searchsorted(limits, max_match_size))
        limits = limits[bands]
        sizes = sets.sizes * present
        required_diffs = (
            self._most_differences(sizes, np.minimum(limits, max_match_size)) + 1
        ) * present
        min_segments = self._most_differences(limits, limits) + 1
        counts = (
            np.ceil(min_segments * (1 + SPARE_SHARE)).astype(np.int64) + SPARE_SEGMENTS
        ) * present

        hashes = sets.hashes[np.repeat(present, sets.sizes)]
        segment_ids = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        subset_ids = np.repeat(sizes_to_offsets(counts)[:-1], sizes) + segment_ids
        text_ids = sizes_to_group_ids(counts)
        segments = sizes_to_positions(counts)
        signatures = mix64(bands[text_ids] << 32 | segments).view(np.int64) << 1 | side
        np.add.at(signatures, subset_ids, hashes.view(np.int64) << 1)
        deleted = np.zeros(len(text_ids), bool)
        spare = (2 * counts - required_diffs)[text_ids]
        return (
            IndexEntries(text_ids, signatures, segments, deleted, spare),
            subset_ids,
            required_diffs,
        )

    def _band_limits(self) -> np.ndarray:
        limits = [1]
        while limits[-1] < 1 << 31:
            limits.append(math.ceil(limits[-1] * max(1.5, 100 / self.percent)))
        return np.array(limits)

    def _most_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)


def _first_occurrence_mask(values: pa.Array) -> np.ndarray:
    """Return a mask that is true at the first occurrence of each distinct value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _to_fixed_size_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one fixed-size binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
