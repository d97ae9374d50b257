"""An exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

Similar sets differ in few shingles. If all shingles are hashed into segments, two such sets must
be equal, or differ by one shingle, in at least one of any sufficiently many segments (Deng, Li,
Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).

1. Count all segment subsets. A text with enough subsets unique to it cannot match any other
   text and is pruned. This eliminates most of a corpus.
2. Deduplicate the remaining texts, then index their subsets and each subset's one-deletion
   neighbours. Each text probes the shortest posting lists that still guarantee completeness.
3. Verify each text against its most typical candidate, its pivot. Texts that match the pivot
   are already connected, so a large group of near duplicates costs one comparison per text.
4. Verify the remaining candidates block against block, without enumerating their pairs.

Null text is treated as empty, and a text without words matches nothing, not even its duplicates.
Rows with a duplicate or null ``doc_id`` are still compared by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.llm.batches import (
    apply_in_batches,
    pack_as_binary,
    release_memory,
    slice_by_bytes,
)
from marketmill.llm.frames import (
    document_key,
    releasing_shuffles,
    text_or_empty,
    with_struct_fields,
)
from marketmill.llm.sharing import count_shared_signatures
from marketmill.llm.shingles import IndexEntries, JaccardSimilarity
from marketmill.operators.graphs import connected_components
from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize_with_cleanup, materialize

# Target size of a verification block (the ``pack`` column), in bytes or in number of texts.
PACK_BYTES, PACK_TEXTS = 512 << 10, 512

# Shingling needs about twenty times the text size in memory, so process small slices.
SLICE_BYTES = 512 << 10


class JaccardJoinResult(NamedTuple):
    """Similar ``pairs`` of distinct texts, and ``members`` mapping each input row to its text."""

    pairs: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> JaccardJoinResult:
    """Find all similar pairs of distinct texts in ``docs`` (``doc_id``, ``text``).

    Texts are keyed by MD5: a pair is (``left``, ``right``, ``jaccard``) with left < right, and
    each input row is a member (``doc_id``, ``text_md5``, ``n_shingles``). The pair count is
    quadratic in the size of a near-duplicate group; ``find_near_duplicate_groups`` avoids that.
    """
    with releasing_shuffles(docs.sparkSession):
        members, texts = _prefilter_candidates(docs, similarity)
        pairs = _find_similar_pairs(texts, similarity, every_pair=True)
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.selectExpr(f"id AS {side}", f"text_md5 AS {side}_md5"), side
        )
    key_exprs = ["least(a_md5, b_md5) AS left", "greatest(a_md5, b_md5) AS right"]
    return JaccardJoinResult(
        pairs.selectExpr(*key_exprs, "jaccard").distinct(), members
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group, using only ``doc_id`` and ``text``.

    Returns ``doc_id``, ``text_md5``, ``n_shingles``, the minimum ``doc_id`` of the connected
    component (``component_id``; null if all are null), and whether the row is the ``first`` of
    its group, ordered by ``doc_id`` (nulls last) and then ``text_md5``.
    """
    with releasing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(
            docs.sparkSession, lambda: _assign_groups(docs, similarity)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, with all its columns.

    Rows with the same ``doc_id`` and text count as one document, even if it has no words. If
    their other columns differ, the row whose JSON representation has the lowest MD5 is kept.
    """
    representatives = find_near_duplicate_groups(docs, similarity).filter("first")
    keys = representatives.select(document_key(F.col("text_md5")).alias("key"))
    return (
        docs.select(document_key().alias("key"), F.struct("*").alias("row"))
        .withColumn("tie", F.md5(F.to_json("row")))
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("tie"))
        )
        .filter("copy = 1")
        .join(keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    members, texts = _prefilter_candidates(docs, similarity)
    components = connected_components(
        _find_similar_pairs(texts, similarity, every_pair=False)
    )
    text_components = texts.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        "text_md5", F.coalesce("component", "id").cast("string").alias("component")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_md5")
    group_key = F.when(F.col("n_shingles") > 0, F.coalesce("component", "text_md5"))
    grouped = members.join(text_components, "text_md5", "left").withColumn(
        "component", F.coalesce(group_key, document_key(F.col("text_md5")))
    )
    representatives = grouped.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return null_safe_join(grouped, representatives, ["component"]).select(
        *members.columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("first"),
    )


def _prefilter_candidates(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their shingle counts, and the distinct texts that may match another."""

    def compute_signatures(texts: pa.Array):
        shingle_sets = similarity.sets(texts)
        signatures, signature_counts, slack = similarity.subsets(shingle_sets)
        return shingle_sets.sizes, pack_as_binary(signatures, signature_counts), *slack

    docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns({"text_md5": F.md5("text"), "holder": F.xxhash64("text")})
    schema = "n_shingles long, signatures binary, slack_even long, slack_odd long"
    signature_col = apply_in_batches(
        F.col("text"), schema, lambda: compute_signatures, SLICE_BYTES
    )
    rows = materialize(with_struct_fields(docs, signature_col).drop("text"))

    # The high bits of an id sort texts with few unique subsets and many duplicates first.
    unique_subsets = F.expr("subsets - shared_even - shared_odd")
    rarity = unique_subsets + 40 - F.floor(F.log2("copies"))
    candidates = (
        rows.groupBy("text_md5", "holder", "slack_even", "slack_odd")
        .agg(
            F.count("*").alias("copies"),
            F.expr("max(length(signatures)) DIV 8 AS subsets"),
        )
        .join(
            count_shared_signatures(rows.select("holder", "signatures")),
            "holder",
            "left",
        )
        .fillna(0)
        .filter("shared_even > slack_even OR shared_odd > slack_odd")
        .select(
            "text_md5",
            F.greatest(F.least(rarity, F.lit(255)), F.lit(0)).alias("oddness"),
        )
    )
    texts = (
        docs.join(materialize(candidates).hint("shuffle_hash"), "text_md5")
        .select("text", "oddness")
        .distinct()
        .withColumn("text_md5", F.md5("text"))
        .withColumn("id", F.shiftleft("oddness", 55) + F.monotonically_increasing_id())
    )
    return rows.select("doc_id", "text_md5", "n_shingles"), materialize(texts)


def _build_postings(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return index entries that match another, with their signature's two posting list lengths."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], SLICE_BYTES):
                for text_idx, *rest in similarity.entries(
                    similarity.sets(batch["text"][chunk])
                ):
                    ids = batch["id"][chunk].take(text_idx)
                    yield pa.record_batch(
                        [ids, *rest], ["id", *IndexEntries._fields[1:]]
                    )
        release_memory()

    schema = "id long, signature long, segment long, deleted boolean, spare long"
    entries = texts.select("id", "text").mapInArrow(build_entries, schema)
    posting_stats = materialize(
        entries.groupBy("signature")
        .agg(
            F.count_if(~F.col("deleted")).alias("wholes"),
            F.count_if("deleted").alias("deletions"),
            F.min("id").alias("head"),
        )
        .filter("wholes > 0 AND wholes + deletions > 1")
    )
    return materialize(entries.join(posting_stats.hint("shuffle_hash"), "signature"))


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists (``signature``, ``deleted``) that each text must probe.

    Each step in a segment rules out one difference: first equal subsets, then subsets that are
    one shingle apart. A text may skip ``spare`` steps, and skips the most expensive ones.
    """
    lookups = F.expr("""inline(IF(
        deleted,
        array(struct(2 AS step, false AS deleted, wholes AS cost)),
        array(struct(1 AS step, false AS deleted, wholes - 1 AS cost),
              struct(2 AS step, true AS deleted, deletions AS cost))))""")
    parity = F.col("signature").bitwiseAND(1).alias("side")
    cumulative_window = Window.partitionBy("id", "side", "segment").orderBy("step")
    rank_window = Window.partitionBy("id", "side").orderBy(
        F.desc("price"), F.desc("step"), "segment"
    )
    return materialize(
        postings.repartition("id")
        .select("id", parity, "segment", "signature", "spare", "head", lookups)
        .withColumn("price", F.sum("cost").over(cumulative_window))
        .withColumn("rank", F.dense_rank().over(rank_window))
        .filter("rank > spare AND cost > 0")
        .select("id", "signature", "deleted", "head")
    )


def _find_similar_pairs(
    texts: DataFrame, similarity: JaccardSimilarity, every_pair: bool
) -> DataFrame:
    """Return verified pairs (``a``, ``b``, ``jaccard``): all, or enough to keep connectivity."""
    postings = _build_postings(texts, similarity)
    probes = _allocate_probes(postings)
    singleton = F.array(F.struct("id", "text"))
    with_pivot = texts.join(
        probes.groupBy("id").agg(F.min("head").alias("pivot")), "id"
    )
    pivots = texts.select(F.col("id").alias("pivot"), singleton.alias("right"))
    pivot_pairs = (
        with_pivot.filter("id <> pivot")
        .withColumn("left", singleton)
        .join(pivots, "pivot")
    )
    pivot_matches = _verify(pivot_pairs, similarity, every_pair=True)

    flagged = with_pivot.join(
        pivot_matches.selectExpr("a AS id", "b"), "id", "left"
    ).withColumn(
        "settled", F.lit(not every_pair) & F.expr("id = pivot OR b IS NOT NULL")
    )
    assignments = _assign_blocks(
        flagged.selectExpr("id", "pivot", "settled", "octet_length(text) AS size")
    )
    blocks = (
        assignments.join(texts, "id")
        .groupBy("pack")
        .agg(F.collect_list(F.struct("id", "text")))
    )
    pairs = _find_candidate_block_pairs(assignments, probes, postings)
    for side in ("left", "right"):
        pairs = pairs.join(blocks.toDF(f"{side}_pack", side), f"{side}_pack")
    return pivot_matches.unionByName(_verify(pairs, similarity, every_pair))


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each text a size-bounded block (``pack``) within its pivot, and a cluster (``circle``).

    Each block is its own cluster, except that all ``settled`` texts of a pivot share one cluster.
    """
    block_fraction = F.greatest(F.col("size") / PACK_BYTES, F.lit(1 / PACK_TEXTS))
    candidates = materialize(candidates)
    counts = candidates.groupBy("pivot", "settled").agg(
        F.ceil(F.sum(block_fraction)).alias("packs")
    )
    bucket = F.pmod(F.xxhash64("id"), F.col("packs"))
    cluster_bucket = F.when(F.col("settled"), 0).otherwise(bucket)
    return materialize(
        null_safe_join(candidates, counts, ["pivot", "settled"]).select(
            "id",
            F.struct("pivot", "settled", bucket.alias("part")).alias("pack"),
            F.struct("pivot", "settled", cluster_bucket.alias("part")).alias("circle"),
        )
    )


def _find_candidate_block_pairs(
    assignments: DataFrame, probes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the block pairs (``left_pack``, ``right_pack``) that may contain a required match."""

    def map_to_clusters(entries: DataFrame, alias: str) -> DataFrame:
        cluster = F.col("circle").alias(alias)
        return (
            entries.join(assignments, "id")
            .select("signature", "deleted", cluster)
            .distinct()
        )

    # Similar texts always find each other, so candidates found in only one direction are dropped.
    pairs = (
        map_to_clusters(probes, "asking")
        .join(map_to_clusters(postings, "listed"), ["signature", "deleted"])
        .groupBy(
            F.least("asking", "listed").alias("left"),
            F.greatest("asking", "listed").alias("right"),
        )
        .agg((F.min("asking") != F.max("asking")).alias("mutual"))
        .filter("mutual OR (left = right AND NOT left.settled)")
    )
    blocks = assignments.select("circle", "pack").distinct()
    for side in ("left", "right"):
        pairs = pairs.join(blocks.toDF(side, f"{side}_pack"), side)
    return pairs.select("left_pack", "right_pack")


def _verify(
    pairs: DataFrame, similarity: JaccardSimilarity, every_pair: bool
) -> DataFrame:
    """Return the similar pairs between blocks ``left`` and ``right``, both arrays of (id, text)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in zip(*batch.columns):
                left, right = (block.values.field("id").to_numpy() for block in blocks)
                is_match, jaccard = similarity.compare(
                    *(block.values.field("text") for block in blocks)
                )
                is_match &= left[:, None] != right
                rows, columns = (
                    np.nonzero(is_match)
                    if every_pair
                    else _find_spanning_forest(is_match)
                )
                if len(rows):
                    matches = [left[rows], right[columns], jaccard[rows, columns]]
                    yield pa.record_batch(matches, ["a", "b", "jaccard"])
        release_memory()

    schema = "a long, b long, jaccard double"
    return materialize(pairs.select("left", "right").mapInArrow(verify, schema))


def _find_spanning_forest(adjacency: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the edges of a bipartite graph's spanning forest, as row and column indices."""
    tree_ids = np.arange(adjacency.shape[1])
    rows = []
    columns = []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbours = np.flatnonzero(adjacency[row])
        trees, first_indices = np.unique(tree_ids[neighbours], return_index=True)
        tree_ids[np.isin(tree_ids, trees)] = trees[0]
        rows += [row] * len(trees)
        columns += neighbours[first_indices].tolist()
    return rows, columns
