"""Pack tokenized documents into training sequences of several context sizes.

A document longer than the largest size is split into full windows and a remainder. The windows are
hash-partitioned into shards of bounded size, which also shuffles the corpus. Within a shard, each
window is assigned to the smallest context size, or tier, that fits it. Tiers are packed longest
first. Gaps are filled with whole windows from the same or a shorter tier, and a window is split
only when none fits the gap. As a result, every sequence except a shard's last is exactly full.

Sequences with the same tier and similar attention cost are then grouped into a training step, in
which every rank gets the same number of tokens and nearly the same compute load.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.llm.batches import slice_by_bytes, to_object_array
from marketmill.llm.frames import text_or_empty
from marketmill.llm.tokens import (
    CHUNKED_BYTES,
    ID_TYPE,
    byte_level_encoder,
    encode_with_chunk_dedup,
    pack_ids,
)

WINDOWS_SCHEMA = (
    "shard long, shuffle long, doc_id long, start long, doc_tokens long, ids binary"
)
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, context long, step_id long, rank long"
)

# Per-document overhead added to the text size, which bounds the number of windows in a shard.
ROW_BYTES = 256

# Maximum number of windows to try when searching for a pair that fills a gap exactly.
MAX_PAIR_ATTEMPTS = 64


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a ``window``, starting at offset ``skipped``."""

    length: int
    window: int
    skipped: int


class PackedSequence(NamedTuple):
    """The pieces packed into one training sequence of size ``context``."""

    context: int
    pieces: list[Piece]


@dataclass(frozen=True)
class PackingConfig:
    """The context sizes, the number of data-parallel ranks, and the target shard size in bytes."""

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    ranks: int = 8
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if self.ranks < 1 or any(
            tier < 1 or max(self.tiers) % tier for tier in self.tiers
        ):
            raise ValueError(
                "there must be a rank, and every tier must divide the largest"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``), returning one row per piece.

    Each document is encoded with the byte-level tokenizer in ``tokenizer_json`` and ends with
    ``eos_id``. Null text is treated as empty, and other columns are ignored. A piece holds
    ``length`` packed ``ids``, beginning at ``start`` of its document's ``doc_tokens`` tokens. It is
    placed at ``offset`` in a sequence of size ``context``, which one ``rank`` reads in one step.
    Every row is packed, including duplicates and rows with a null ``doc_id``. If there are no
    duplicate rows, the result does not depend on how the input is partitioned.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    n_shards = total_bytes // config.shard_bytes + 1
    max_context = max(config.tiers)
    windows_schema, pieces_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (WINDOWS_SCHEMA, PIECES_SCHEMA)
    )

    def tokenize_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_json)
        key_counts = Counter()
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], CHUNKED_BYTES):
                doc_ids, texts, keys = batch[batch_slice].columns
                rows = []
                encoded = to_object_array(encode_with_chunk_dedup(texts, encode))
                for doc_id, key, ids in zip(
                    doc_ids.to_pylist(), keys.to_pylist(), encoded
                ):
                    # Salt the hash with the occurrence count to spread duplicates across shards.
                    key_counts[key] += 1
                    ids += pack_ids([eos_id])
                    doc_tokens = len(ids) // ID_TYPE.itemsize
                    for start in range(0, doc_tokens, max_context):
                        shuffle_key = (
                            xxhash.xxh3_64_intdigest(
                                b"%d %d %d" % (key, key_counts[key], start)
                            )
                            >> 1
                        )
                        window = _slice_token_ids(ids, start, max_context)
                        rows.append(
                            (
                                shuffle_key % n_shards,
                                shuffle_key,
                                doc_id,
                                start,
                                doc_tokens,
                                window,
                            )
                        )
                yield pa.record_batch(list(zip(*rows)), schema=windows_schema)

    def pack_windows(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(zip(*_pack_shard(shard.sort_by("shuffle"), config))),
            schema=pieces_schema,
        )

    windows = docs.withColumn("key", F.xxhash64("doc_id", "text")).mapInArrow(
        tokenize_into_windows, WINDOWS_SCHEMA
    )
    return windows.groupBy("shard").applyInArrow(pack_windows, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``context`` and the piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.repeat(
        F.lit(pack_ids([pad_id]).hex()), F.expr("int(context - n_tokens)")
    )
    return (
        pieces.groupBy("step_id", "rank", "sequence_id", "context")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .withColumns(
            {
                "ids": F.concat(token_ids, F.unhex(padding)),
                "offsets": F.col("pieces.offset"),
            }
        )
        .drop("pieces")
    )


def pack_into_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Bin-pack windows by length; the longest pending window determines each sequence's tier."""
    pending = sorted(
        Piece(length, window_idx, 0) for window_idx, length in enumerate(lengths)
    )
    sequences = []
    while pending:
        pieces = [pending.pop()]
        context_size = min(tier for tier in tiers if tier >= pieces[0].length)
        gap = context_size - pieces[0].length
        while gap and pending:
            pieces.append(_pop_best_fit(pending, gap))
            gap -= pieces[-1].length
        sequences.append(PackedSequence(context_size, pieces))
    return sequences


def balance_steps(
    sequences: list[PackedSequence], config: PackingConfig
) -> Iterator[tuple[int, int, PackedSequence]]:
    """Yield (step, rank, sequence), assigning ranks in snake order by descending attention cost."""
    step = 0
    rank_order = [*range(config.ranks), *reversed(range(config.ranks))]
    for tier in sorted(set(config.tiers), reverse=True):
        tier_sequences = [
            sequence for sequence in sequences if sequence.context == tier
        ]
        tier_sequences.sort(
            key=lambda sequence: -sum(piece.length**2 for piece in sequence.pieces)
        )
        batch_size = config.ranks * max(config.tiers) // tier
        for start in range(0, len(tier_sequences), batch_size):
            for idx, sequence in enumerate(tier_sequences[start : start + batch_size]):
                yield step, rank_order[idx % len(rank_order)], sequence
            step += 1


def _pop_best_fit(pending: list[Piece], gap: int) -> Piece:
    """Pop the best piece for ``gap``, preferring one that fills it exactly, alone or in a pair.

    Falls back to the longest piece that fits, or splits the shortest piece if none fits.
    """
    n_fitting = bisect_left(pending, (gap + 1,))
    if not n_fitting:
        length, window_idx, window_offset = pending.pop(0)
        insort(pending, Piece(length - gap, window_idx, window_offset + gap))
        return Piece(gap, window_idx, window_offset)
    for idx in reversed(range(max(n_fitting - MAX_PAIR_ATTEMPTS, 0), n_fitting)):
        remainder = gap - pending[idx].length
        pair_idx = bisect_left(pending, (remainder,), 0, idx)
        if not remainder or (pair_idx < idx and pending[pair_idx].length == remainder):
            return pending.pop(idx)
    return pending.pop(n_fitting - 1)


def _pack_shard(shard: pa.Table, config: PackingConfig) -> Iterator[tuple]:
    columns = shard.to_pydict()
    windows = list(
        zip(*(columns[name] for name in ("doc_id", "start", "doc_tokens", "ids")))
    )
    sequences = pack_into_tiers(
        [len(ids) // ID_TYPE.itemsize for ids in columns["ids"]], config.tiers
    )
    base_id = columns["shard"][0] << 32
    for sequence_idx, (step, rank, sequence) in enumerate(
        balance_steps(sequences, config)
    ):
        offset = 0
        for length, window_idx, window_offset in sequence.pieces:
            doc_id, start, doc_tokens, ids = windows[window_idx]
            piece = (
                doc_id,
                start + window_offset,
                length,
                doc_tokens,
                _slice_token_ids(ids, window_offset, length),
            )
            yield *piece, base_id + sequence_idx, offset, sequence.context, base_id + step, rank
            offset += length


def _slice_token_ids(ids: bytes, start: int, length: int) -> bytes:
    return ids[start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize]
