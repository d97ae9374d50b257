"""Count how many of each holder's signatures are shared with another holder.

A corpus has about one signature per two words, too many to shuffle as individual rows. Instead,
tasks hash-partition them into shards of bounded size and shuffle one packed value per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.batches import (
    get_bytes_and_offsets,
    pack_as_binary,
    release_memory,
    mix64,
    slice_by_bytes,
)

# Signature bytes per shard and per slice that a task partitions. Processing takes 10x the memory.
SHARD_BYTES = 4 << 20

# Flag bit for signatures already known to be shared. The bit below it is the even/odd parity.
KNOWN = 2


def count_shared_signatures(df: DataFrame) -> DataFrame:
    """Count ``shared_even`` and ``shared_odd`` per ``holder`` from packed 64-bit ``signatures``.

    Holders with no shared signatures are omitted. This never undercounts, and can overcount only
    for a holder with multiple input rows.
    """
    num_shards = (
        df.agg(F.sum(F.length("signatures"))).first()[0] or 0
    ) // SHARD_BYTES + 1

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            b[span]
            for b in batches
            for span in slice_by_bytes(b["signatures"], SHARD_BYTES)
        )
        for batch in slices:
            holders, first_indices = np.unique(
                batch["holder"].to_numpy(), return_index=True
            )
            data, offsets = get_bytes_and_offsets(
                batch["signatures"].take(first_indices)
            )
            signatures = data.view(np.int64) & ~KNOWN
            holders = np.repeat(holders, np.diff(offsets) // 8)
            # Two holders prove a signature is shared. Flag and salt the rest to avoid shard skew.
            order = np.argsort(signatures)
            to_salt = order[2:][signatures[order[2:]] == signatures[order[:-2]]]
            signatures[to_salt] ^= mix64(holders[to_salt]).view(np.int64) << 2 | KNOWN

            shard_ids = ((signatures >> 2) % num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            shards, sizes = np.unique(
                shard_ids[order].astype(np.int64), return_counts=True
            )
            columns = [
                shards,
                pack_as_binary(signatures[order], sizes),
                pack_as_binary(holders[order], sizes),
            ]
            yield pa.record_batch(columns, ["shard", "signatures", "holders"])
        release_memory()

    def filter_shared(shard: pa.Table) -> pa.Table:
        signatures, holders = (
            get_bytes_and_offsets(shard[name].combine_chunks())[0].view(np.int64)
            for name in ("signatures", "holders")
        )
        _, distinct_indices = np.unique(signatures + holders, return_index=True)
        signatures = signatures[distinct_indices]
        holders = holders[distinct_indices]
        _, inverse, holder_counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        is_shared = (holder_counts[inverse] > 1) | (signatures & KNOWN > 0)
        return pa.table(
            {"holder": holders[is_shared], "odd": signatures[is_shared] & 1 == 1}
        )

    is_odd = F.col("odd")
    return (
        df.mapInArrow(
            partition_signatures, "shard long, signatures binary, holders binary"
        )
        .groupBy("shard")
        .applyInArrow(filter_shared, "holder long, odd boolean")
        .groupBy("holder")
        .agg(
            F.count_if(~is_odd).alias("shared_even"),
            F.count_if(is_odd).alias("shared_odd"),
        )
    )
