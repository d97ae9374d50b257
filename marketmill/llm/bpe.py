"""Single-pass byte-pair encoding (BPE), and decoding.

A token sequence is a valid BPE encoding if and only if all adjacent tokens are compatible, meaning
that no merge would have crossed their boundary. So each prefix of a word has exactly one possible
last token: the one that ends there and is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton lists the tokens that end at each position, and backtracking through the
stored last tokens from the end of the word yields its ids, in time linear in the word's length.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmill.llm.batches import (
    BatchFunction,
    get_bytes_and_offsets,
    apply_in_batches,
    to_object_array,
)
from marketmill.llm.frames import text_or_empty, with_struct_fields
from marketmill.llm.tokens import (
    CHUNKED_BYTES,
    ID_TYPE,
    BYTE_TO_CODE_POINT,
    LONGEST_REMEMBERED,
    encode_with_chunk_dedup,
    pack_ids,
    token_bytes,
)

ENCODED = "ids binary, n_tokens long"
DECODED = "decoded string"

# Sentinel for the vocabulary's end-of-word suffix. Byte-level words never contain a plain space.
WORD_END = " "

# Maximum entries in each per-task LRU cache (words and token pairs).
CACHE_SIZE = 1 << 18

# Normalizers used by lowercase word tokenizers. On Latin text they only lowercase the words.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
LAST_LATIN_CHAR = chr(0x24F)


def encode(docs_df: DataFrame, definition: str) -> DataFrame:
    """Tokenize each ``text`` in full, adding or replacing the packed ``ids`` and ``n_tokens``.

    ``definition`` is the tokenizers JSON of a byte-level BPE, with or without an end-of-word
    suffix. The ids match that library's, without added start or end tokens. A null text is
    treated as empty and produces no ids.
    """
    encoded = apply_in_batches(
        text_or_empty(), ENCODED, lambda: _make_batch_encoder(definition), CHUNKED_BYTES
    )
    return with_struct_fields(docs_df, encoded)


def decode(encoded_df: DataFrame, definition: str, readable: bool = False) -> DataFrame:
    """Decode packed ``ids`` into a ``decoded`` column, keeping special tokens. Null ids give "".

    If the definition has no decoder, the raw token strings are joined with spaces, as in the
    tokenizers library. Set ``readable`` to decode their bytes instead, with a space at the end of
    each word. An out-of-vocabulary id raises an error.
    """
    ids = F.coalesce("ids", F.lit(b""))
    make_decoder = partial(_make_batch_decoder, definition, readable)
    return with_struct_fields(
        encoded_df, apply_in_batches(ids, DECODED, make_decoder, CHUNKED_BYTES)
    )


def round_trip(docs_df: DataFrame, definition: str) -> DataFrame:
    """Run ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def make_batch_function() -> BatchFunction:
        encode_batch = _make_batch_encoder(definition)
        decode_batch = _make_batch_decoder(definition, readable=False)

        def round_trip_batch(texts: pa.Array):
            ids, token_counts = encode_batch(texts)
            return ids, token_counts, *decode_batch(ids)

        return round_trip_batch

    schema = f"{ENCODED}, {DECODED}"
    return with_struct_fields(
        docs_df,
        apply_in_batches(text_or_empty(), schema, make_batch_function, CHUNKED_BYTES),
    )


def _make_batch_encoder(definition: str) -> BatchFunction:
    encoder = Encoder(definition)

    def encode_batch(texts: pa.Array):
        ids = encode_with_chunk_dedup(texts, encoder.encode)
        return ids, pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize

    return encode_batch


def _make_batch_decoder(definition: str, readable: bool) -> BatchFunction:
    config = json.loads(definition)
    as_bytes = readable or config["decoder"] is not None
    bytes_by_id = {
        token_id: (
            token_bytes(_mark_word_end(token, config["model"]))
            if as_bytes
            else token.encode()
        )
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    lookup_table = pa.array(
        [bytes_by_id[token_id] for token_id in range(len(bytes_by_id))]
    )

    def decode_batch(packed_ids: pa.Array):
        data, offsets = get_bytes_and_offsets(packed_ids)
        tokens = lookup_table.take(data.view(ID_TYPE))
        tokens_per_text = pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, tokens)
        joined = pc.binary_join(tokens_per_text, b"" if as_bytes else b" ")
        return ([text.decode(errors="replace") for text in to_object_array(joined)],)

    return decode_batch


class Encoder:
    """BPE encoder for single texts. Uses the tokenizers library only to split non-Latin text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        vocab = config["model"]["vocab"]
        if model["type"] != "BPE" or any(
            chr(code) not in vocab for code in BYTE_TO_CODE_POINT.values()
        ):
            raise ValueError(
                "expected a BPE whose vocabulary has a token for every byte"
            )
        self._end = WORD_END if model["end_of_word_suffix"] else ""
        self._splitter = Tokenizer.from_str(
            json.dumps(
                config
                | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
            )
        )
        self._latin_words = None
        if (config["normalizer"] or {}).get("normalizers") == LOWERCASE_NORMALIZERS:
            pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self._latin_words = regex.compile(pattern).findall
        self._added = {
            token["content"]: pack_ids([token["id"]])
            for token in config["added_tokens"]
        }

        self._rank_of = {}
        self._origin = dict.fromkeys(vocab.values(), (-1, None, None))
        unreachable = set()
        for rank, (left, right) in enumerate(model["merges"]):
            token_id = vocab[left + right]
            pair = (vocab[left], vocab[right])
            if unreachable.intersection(pair) or not self._seam_holds(*pair):
                unreachable.add(token_id)
            self._rank_of[pair], self._origin[token_id] = rank, (rank, *pair)

        self._automaton = ahocorasick.Automaton()
        for token, token_id in vocab.items():
            if token_id not in unreachable:
                marked_token = _mark_word_end(token, model)
                self._automaton.add_word(marked_token, (token_id, len(marked_token)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(CACHE_SIZE)(self._seam_holds)
        self._word_ids = lru_cache(CACHE_SIZE)(self._encode_word)

    def encode(self, text: str) -> bytes:
        """Return the packed ids of ``text``. Special token strings encode to their own ids."""
        for special_token, packed_id in self._added.items():
            if special_token in text:
                return packed_id.join(map(self.encode, text.split(special_token)))
        encode_word = (
            self._word_ids if len(text) <= LONGEST_REMEMBERED else self._encode_word
        )
        return b"".join(map(encode_word, self._words(text)))

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into words, with one character per byte."""
        if self._latin_words and text.isascii() and text.isprintable():
            return self._latin_words(text.lower())
        if self._latin_words and max(text) <= LAST_LATIN_CHAR:
            words = self._latin_words(text.lower())
            return [
                word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
                for word in words
            ]
        if self._splitter.normalizer is not None:
            text = self._splitter.normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> bytes:
        word += self._end
        last_tokens = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or is_compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return pack_ids(ids[::-1])

    def _seam_holds(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes the adjacent merges, latest first, checking for an earlier cross-boundary merge.
        """
        undone_rank = math.inf
        while self._rank_of.get((left, right), math.inf) >= undone_rank:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                undone_rank, left = left_rank, left_tail
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                undone_rank, right = right_rank + 1, right_head
            else:
                return True
        return False


def _mark_word_end(token: str, model: dict) -> str:
    suffix = model["end_of_word_suffix"]
    return (
        token.removesuffix(suffix) + WORD_END
        if suffix and token.endswith(suffix)
        else token
    )
