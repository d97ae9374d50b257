"""Encode batches of texts as token ids.

Ids are packed as little-endian unsigned 32-bit integers in one binary value per text. Training
loaders memory-map this format, and Spark can slice, concatenate and hash it without unpacking.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from marketmill.llm.batches import (
    get_bytes_and_offsets,
    pack_as_binary,
    to_object_array,
)

ID_TYPE = np.dtype("<u4")

# Encoding a slice of text takes over ten times its size in memory.
CHUNKED_BYTES = 4 << 20

# Capacity and maximum chunk length of the per-task token id cache, which is reused across slices.
CHUNKS_REMEMBERED = 1 << 17
LONGEST_REMEMBERED = 32

# Terminates each text in a bulk call. Those texts use only European alphabets, so never contain it.
_SEPARATOR = "\uffff"

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256 up.
BYTE_TO_CODE_POINT = dict(
    zip(
        _PRINTABLE_BYTES + _NON_PRINTABLE_BYTES,
        _PRINTABLE_BYTES + list(range(0x100, 0x100 + len(_NON_PRINTABLE_BYTES))),
    )
)
CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
}


class BulkEncoder(NamedTuple):
    """An encoder optimized for encoding a whole array of texts in one call."""

    encode_all: Callable[[pa.Array], pa.Array]

    def __call__(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0].as_py()


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(CODE_POINT_TO_BYTE).encode("latin-1")


def encode_with_chunk_dedup(
    texts: pa.Array, encode: Callable[[str], bytes]
) -> pa.Array:
    """Return the packed ids of each text, encoding each distinct chunk in the batch only once.

    A chunk is a word with its leading whitespace. Texts are split only at boundaries no token can
    span: before whitespace that follows a visible ASCII character, or a space that precedes one.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_visible = data - np.uint8(0x21) < 0x5E
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == 0x0A))[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, buffers
    ).dictionary_encode()
    ids = _encode_all(chunks.dictionary, encode)
    per_text = pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets), ids.take(chunks.indices)
    )
    return pc.binary_join(per_text, b"")


def byte_level_encoder(definition: str) -> BulkEncoder:
    """Build an encoder for a plain byte-level BPE whose packed ids match the tokenizers library.

    Ordinary text goes through tiktoken with the same vocabulary, which is several times faster.
    Those texts are batched into one call, since Python call overhead exceeds the cost of a word.
    """
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or not pre_tokenizer.get("use_regex")
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "expected a byte-level BPE without a normalizer or a prefix space"
        )
    # The ByteLevel pre-tokenizer's built-in split pattern.
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    ranks = {
        token_bytes(token): rank for token, rank in config["model"]["vocab"].items()
    }
    separator_id = max(ranks.values()) + 1
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: separator_id},
    )
    get_tokenizer = cache(lambda: Tokenizer.from_str(definition))
    added_tokens = [re.escape(token["content"]) for token in config["added_tokens"]]
    # Fall back outside the European alphabets, as the libraries may use different Unicode versions.
    fallback_pattern = "|".join([*added_tokens, r"[^\x00-\x{52F}]"])

    def encode(text: str) -> bytes:
        return pack_ids(get_tokenizer().encode(text, add_special_tokens=False).ids)

    encode_cached = lru_cache(CHUNKS_REMEMBERED)(encode)

    def encode_fallback(text: str) -> bytes:
        return encode_cached(text) if len(text) <= LONGEST_REMEMBERED else encode(text)

    def encode_with_tiktoken(texts: pa.Array) -> pa.Array:
        ids = encoding.encode_to_numpy(
            _SEPARATOR.join([*to_object_array(texts), ""]), allowed_special="all"
        )
        is_separator = ids == separator_id
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pack_as_binary(ids[~is_separator].astype(ID_TYPE, copy=False), sizes)

    def encode_all(texts: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(texts, fallback_pattern)
        ids = encode_with_tiktoken(pc.if_else(needs_fallback, "", texts))
        fallback_ids = _encode_all(texts.filter(needs_fallback), encode_fallback)
        return pc.replace_with_mask(ids, needs_fallback, fallback_ids)

    return BulkEncoder(encode_all)


def _encode_all(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    if isinstance(encode, BulkEncoder):
        return encode.encode_all(texts)
    return pa.array(list(map(encode, to_object_array(texts))), pa.binary())
