"""Vectorized Arrow and NumPy helpers for Spark tasks, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 16 << 20

BatchFunction = Callable[[pa.Array], Sequence]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: ``numbers`` holds each token's index in ``distinct``, in order."""

    distinct: pa.Array
    numbers: np.ndarray
    per_text: np.ndarray


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    is_nonempty = (
        pc.binary_length(encoded.dictionary).to_numpy().astype(bool)[token_ids]
    )
    token_counts = np.diff(sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, token_ids[is_nonempty], token_counts)


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word count of each text.

    Words are split as in ``tokenize_lowercase``. A word's hash is the sum of its 8-byte blocks,
    each mixed with the number of bytes remaining in the word.
    """
    padded = pc.binary_join_element_wise("", pc.ascii_lower(texts), " " * 8, " ")
    data, offsets = get_bytes_and_offsets(padded)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * sizes_to_positions(
        block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    blocks = uint64_view[block_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    ).view(np.uint64)
    block_hashes = mix64(mix64(blocks) + remaining_bytes.view(np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(block_hashes))[
        sizes_to_offsets(block_counts)
    ]
    return np.diff(prefix_sums), np.diff(np.searchsorted(starts, offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    data = pa.concat_arrays([values]).buffers()[2] or b""
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def pack_as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive groups of numbers as binary, which Spark transfers far faster than arrays."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert Arrow values to a NumPy array of Python objects in bulk."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = to_object_array(values.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to distribute 64-bit values uniformly."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sizes_to_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string or binary array into balanced slices of up to roughly ``max_bytes``."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy() + 1)
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // max_bytes + 2)
    boundaries = np.unique(np.searchsorted(offsets, target_offsets)).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since an idle worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def apply_in_batches(
    values: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct column from non-null string or binary values, in size-bounded slices.

    ``make_batch_fn`` runs once per task and returns a function that maps a slice to one array
    per struct field.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for batch_slice in slice_by_bytes(batch, max_bytes):
                columns = zip(batch_fn(batch[batch_slice]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    return process_batches(values)
