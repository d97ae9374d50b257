"""Encoding and decoding against the tokenizers library."""

import hashlib
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmill.llm import bpe, queries
from marketmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from marketmill.llm.tokens import (
    byte_level_encoder,
    encode_with_chunk_dedup,
    pack_ids,
    read_tokenizer,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\0",
    *[
        "  ",
        "'s",
        "'LL",
        "a",
        "aaa",
        "!",
        "!!!",
        "7",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "é",
        "e" + chr(0x301),
    ],
    *[
        "😀",
        "漢字",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "ing",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map("".join),
    min_size=1,
)


@cache
def library(name):
    return Tokenizer.from_str(read_tokenizer(name))


@cache
def encoder(name, own):
    definition = read_tokenizer(name)
    return bpe.Encoder(definition).encode if own else byte_level_encoder(definition)


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "own"),
    [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, True), (BYTE_TOKENIZER, False)],
)
@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_any_text_gets_the_library_ids(name, own, texts):
    found = encode_with_chunk_dedup(
        pa.array(["unused", *texts])[1:], encoder(name, own)
    )
    assert found.to_pylist() == [
        pack_ids(reference_token_ids(name, text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "own"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_every_character_of_the_fast_paths(name, own):
    for character in map(chr, range(0x540)):
        text = f"a{character}b 1{character}! {character * 3} {character}"
        assert encoder(name, own)(text) == pack_ids(
            reference_token_ids(name, text)
        ), hex(ord(character))


def test_the_words_of_a_batch_are_encoded_in_one_call(monkeypatch):
    calls = []

    def counted(method):
        def call(*arguments, **options):
            calls.append(method.__name__)
            return method(*arguments, **options)

        return call

    for name in ("encode", "encode_ordinary", "encode_to_numpy"):
        monkeypatch.setattr(
            tiktoken.Encoding, name, counted(getattr(tiktoken.Encoding, name))
        )
    texts = [
        f"w{number} é{number}{EDGE_CASE_FRAGMENTS[number % len(EDGE_CASE_FRAGMENTS)]} "
        for number in range(2000)
    ]
    texts += ["", "\uffff", "a \uffff b\uffff  \uffff"]
    found = encode_with_chunk_dedup(
        pa.array(texts), byte_level_encoder(read_tokenizer(BYTE_TOKENIZER))
    )
    assert found.to_pylist() == [
        pack_ids(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts
    ]
    assert len(calls) == 1


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_odd_rows(documents, prose, name):
    texts = [
        None,
        "",
        "".join(EDGE_CASE_FRAGMENTS),
        "ab" * 50_000,
        prose(50_000),
        "twice",
        "twice",
    ]
    docs = documents((None, text) for text in texts).withColumn("IDS", F.lit(0))
    definition = read_tokenizer(name)
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        ids = reference_token_ids(name, row.text)
        decoded = library(name).decode(ids, skip_special_tokens=False)
        assert (row.ids, row.n_tokens, row.decoded) == (
            pack_ids(ids),
            len(ids),
            decoded,
        )
    assert bpe.decode(bpe.encode(documents([]), definition), definition).collect() == []


def test_readable_decoding(table):
    rows = table(
        "ids binary",
        [(pack_ids(reference_token_ids(WORD_TOKENIZER, "Café  au lait!")),), (None,)],
    )
    found = bpe.decode(rows, read_tokenizer(WORD_TOKENIZER), readable=True).collect()
    assert [row.decoded for row in found] == ["café au lait ! ", ""]


def test_digests_of_the_samples(spark, samples, sample_rows):
    expected = []
    for row in sample_rows("documents"):
        ids = reference_token_ids(WORD_TOKENIZER, row["text"])
        decoded = (
            library(WORD_TOKENIZER).decode(ids, skip_special_tokens=False).encode()
        )
        digests = [
            hashlib.sha256(data).hexdigest() for data in (pack_ids(ids), decoded)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_digests(spark, samples).collect())
    ) == sorted(expected)
