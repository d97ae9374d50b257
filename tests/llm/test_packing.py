"""Tests for sequence packing: lossless round trips, padding, splitting and load balancing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmill.llm import queries
from marketmill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_steps,
    pack_into_tiers,
    pack_documents,
)
from marketmill.llm.tokens import pack_ids, read_tokenizer

TOKENIZER_JSON = read_tokenizer(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@given(st.lists(st.integers(1, 64)))
def test_packs_each_token_once_and_pads_only_last_sequence(lengths):
    sequences = pack_into_tiers(lengths, (8, 32, 64))
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    positions = sorted(
        (p.window, p.skipped + i) for p in pieces for i in range(p.length)
    )
    assert positions == [
        (window, i) for window, size in enumerate(lengths) for i in range(size)
    ]
    pad_lengths = [
        context - sum(piece.length for piece in pieces) for context, pieces in sequences
    ]
    assert not any(pad_lengths[:-1]) and all(
        pad_length >= 0 for pad_length in pad_lengths
    )


def test_splits_few_windows_and_balances_load_across_ranks():
    rng, config = random.Random(0), PackingConfig()
    lengths = [min(int(rng.lognormvariate(5, 1.1)) + 1, 2048) for _ in range(9000)]
    sequences = pack_into_tiers(lengths, config.tiers)
    assert {sequence.context for sequence in sequences} == set(config.tiers)
    assert sum(len(sequence.pieces) for sequence in sequences) < 1.05 * len(lengths)

    costs = defaultdict(lambda: np.zeros(config.ranks))
    token_counts = Counter()
    for step, rank, sequence in balance_steps(sequences, config):
        costs[step][rank] += sum(piece.length**2 for piece in sequence.pieces)
        token_counts[step, rank] += sequence.context
    assert sum(map(np.max, costs.values())) < 1.03 * sum(map(np.mean, costs.values()))
    assert len(
        {step for (step, _), count in token_counts.items() if count != 2048}
    ) <= len(config.tiers)


def test_handles_edge_case_rows(documents, prose):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(20_000)),
        (None, "a <|endoftext|> 😀"),
        (4, "other"),
    ]
    rows += [(4, prose(40))] * 200
    docs_df = documents(rows).withColumns({"key": F.lit(0), "ids": F.lit(0)})
    pieces_df = pack_documents(
        docs_df, TOKENIZER_JSON, 1, PackingConfig((16, 64), 2, 20_000)
    ).cache()
    actual = Counter(
        (row.doc_id, row.start + i, token)
        for row in pieces_df.collect()
        for i, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode_with_eos(text))
    )
    assert (
        pieces_df.filter("doc_id = 4")
        .select(F.shiftright("sequence_id", 32))
        .distinct()
        .count()
        > 9
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=0).collect()
    }
    assert all(len(row.ids) == 4 * row.context for row in sequences.values())
    for row in pieces_df.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    assert pack_documents(documents([]), TOKENIZER_JSON, 1).collect() == []


def test_packing_is_independent_of_partitioning(documents, prose):
    docs_df = documents((i, prose(i)) for i in range(80))
    config = PackingConfig((32, 128), 2, 10_000)
    single_partition_df, multi_partition_df = (
        pack_documents(docs_df.repartition(n), TOKENIZER_JSON, 1, config)
        for n in (1, 3)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


def test_sample_pieces_are_contiguous_and_match_reference(spark, samples, sample_rows):
    tokens_by_doc = {
        row["doc_id"]: encode_with_eos(row["text"]) for row in sample_rows("documents")
    }
    pieces = queries.packed_pieces(spark, samples).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in sorted(pieces):
        token_ids = tokens_by_doc[row.doc_id]
        checksum = zlib.crc32(pack_ids(token_ids[row.start : row.start + row.length]))
        assert (row.start, row.doc_tokens, row.ids_crc32) == (
            doc_offsets[row.doc_id],
            len(token_ids),
            checksum,
        )
        doc_offsets[row.doc_id] += row.length
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sum(length not in PackingConfig().tiers for length in sequence_lengths.values())
        <= 1 + len(sequence_lengths) / 500
    )
