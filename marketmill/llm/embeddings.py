"""Find near-duplicate embeddings with random-hyperplane LSH and sorted-neighbourhood passes.

Each pass hashes a vector to the sign bits of 64 random projections. Sorting by that key puts
similar vectors near each other, so each is compared only with a bounded window of predecessors.
The verified pairs from all passes form a graph whose connected components are the duplicate groups.

The number of passes is chosen so that a similar pair is likely to share a key prefix in at least
one, regardless of the other vectors. If a prefix bucket exceeds the window, as in a dense topic
cluster, it is split into tiles and compared exhaustively. The edges within each component are then
counted exactly, without materializing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import assign_sorted_blocks, bind_value, releasing_shuffles
from marketmill.operators.graphs import connected_components
from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize

KEY_BITS = 64

# Vectors a task holds in memory: per block of a pass, and per side of an exact comparison.
BLOCK_ROWS, TILE_ROWS = 2048, 512

# Vectors are compared only if they match on these columns.
VECTOR_SPACE_KEY = ["label", "dimension"]
BUCKET_KEY = ["pass", *VECTOR_SPACE_KEY, "prefix"]


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    window: int = 32,
    recall: float = 0.995,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``vectors_df`` (``vec_id``, ``embedding``, ``label``) a duplicate group.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows found with
    similarity of at least ``min_cosine``), ``component_id`` (the minimum ``vec_id`` in the
    connected component) and ``kept`` (true for rows with that id). Runs enough passes to find a
    pair at the threshold with probability ``recall``.

    Only vectors with the same label and dimension are compared. A row matches nothing if its label
    is null or its vector is null, zero or has a non-finite element. Duplicate rows match each
    other. A row with a null ``vec_id`` can match but is never kept. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    point_hash = F.when(
        is_valid, F.unhex(F.md5(F.to_json(F.struct("label", "embedding"))))
    )
    with releasing_shuffles(vectors_df.sparkSession):
        hashed_df = materialize(
            vectors_df.select("vec_id", "label", "embedding", point_hash.alias("point"))
        )
        points_df = _deduplicate_vectors(hashed_df.filter("point IS NOT NULL"))
        max_group_size = (
            points_df.groupBy(VECTOR_SPACE_KEY).count().agg(F.max("count")).first()[0]
            or 0
        )
        num_passes = compute_num_passes(max_group_size, window, min_cosine, recall)
        keys_df = materialize(_compute_sort_keys(points_df, num_passes, seed))
        edges_df = _find_window_edges(points_df, keys_df, window, min_cosine)
        points_df = _merge_components(
            points_df.withColumn("component", F.col("id")), edges_df
        )
        tiles_df = _tile_oversized_buckets(
            points_df, keys_df, compute_prefix_bits(max_group_size, window), window
        )
        points_df = _merge_components(
            points_df, _find_bucket_edges(tiles_df, min_cosine)
        )

    neighbour_counts_df = _count_exact_neighbours(
        points_df.filter("members > 1"), min_cosine
    )
    n_links = F.coalesce("recounted", F.lit(0)) + F.col("copies") - 1
    point_results_df = points_df.join(neighbour_counts_df, "id", "left").select(
        "point", "component_id", n_links.alias("n_links")
    )
    return (
        hashed_df.join(point_results_df, "point", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def compute_prefix_bits(count: int, window: int) -> int:
    """Return the prefix bits that split ``count`` vectors into buckets of at most half a window.

    Assumes that keys are uniformly distributed.
    """
    return math.ceil(math.log2(max(2 * count / window, 2)))


def compute_num_passes(
    count: int, window: int, min_cosine: float, recall: float
) -> int:
    """Return the number of passes needed to reach ``recall`` for pairs at ``min_cosine``.

    Two vectors collide in a pass if they share the first ``compute_prefix_bits`` bits of their key.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and window be positive"
        )
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** compute_prefix_bits(
        count, window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _deduplicate_vectors(hashed_df: DataFrame) -> DataFrame:
    """Deduplicate by label and vector, adding an ``id``, a ``unit`` vector and a ``copies`` count."""
    return materialize(
        hashed_df.groupBy("point", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "dimension": F.size("embedding"),
                "unit": _l2_normalize(F.col("embedding").cast("array<double>")),
            }
        )
        .drop("embedding")
    )


def _compute_sort_keys(points_df: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Compute each point's LSH sort ``key`` for each ``pass``."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), num_passes), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            matrix = _to_matrix(vectors.filter(dims == dim))
            for pass_index in range(num_passes):
                planes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dim, KEY_BITS)
                )
                bits = np.packbits(matrix @ planes > 0, axis=1)
                keys[dims == dim, pass_index] = bits.view(">i8").ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_passes, keys.ravel()
        )

    return points_df.select(
        "id", *VECTOR_SPACE_KEY, F.posexplode(hash_vectors("unit")).alias("pass", "key")
    )


def _find_window_edges(
    points_df: DataFrame, keys_df: DataFrame, window: int, min_cosine: float
) -> DataFrame:
    """Return id pairs (``a``, ``b``) that share a window in any pass and meet ``min_cosine``."""

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        vectors = _to_matrix(block["unit"].combine_chunks())
        ids, is_overlap = (block[name].to_numpy() for name in ("id", "borrowed"))
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, min(window + 1, len(block))):
            cosines = np.einsum("ij,ij->i", vectors[:-offset], vectors[offset:])
            left_indices = np.flatnonzero(
                (cosines >= min_cosine) & ~is_overlap[offset:]
            )
            pairs.append(np.stack([left_indices, left_indices + offset]))
        a, b = ids[np.hstack(pairs)]
        return pa.table({"a": a, "b": b})

    sort_keys = [F.col(name) for name in ("pass", *VECTOR_SPACE_KEY, "key", "id")]
    return (
        assign_sorted_blocks(keys_df, sort_keys, max(BLOCK_ROWS, window), window)
        .join(points_df.select("id", "unit"), "id")
        .groupBy("block", "pass", *VECTOR_SPACE_KEY)
        .applyInArrow(compare_block, "a long, b long")
    )


def _merge_components(points_df: DataFrame, links: DataFrame) -> DataFrame:
    """Merge linked components, adding size (``members``) and minimum id (``component_id``)."""
    mapping_df = connected_components(links).toDF("component", "merged")
    points_df = (
        null_safe_join(
            points_df.drop("members", "component_id"), mapping_df, ["component"], "left"
        )
        .withColumn("component", F.coalesce("merged", "component"))
        .drop("merged")
    )
    component_stats_df = points_df.groupBy("component").agg(
        F.min("vec_id").alias("component_id"), F.count("*").alias("members")
    )
    return materialize(null_safe_join(points_df, component_stats_df, ["component"]))


def _tile_oversized_buckets(
    points_df: DataFrame, keys_df: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Split buckets that exceed the window and span multiple components into tiles.

    A component larger than a tile gets its own ``crowd`` value and tiles; all others share -1.
    """
    large_component = (
        F.when(F.col("members") > TILE_ROWS, F.col("component"))
        .otherwise(-1)
        .alias("crowd")
    )
    bucketed_df = keys_df.withColumn(
        "prefix", F.shiftright("key", KEY_BITS - prefix_bits)
    ).join(points_df.select("id", "component", large_component), "id")
    needs_comparison = (F.count("*") > window) & (
        F.min("component") < F.max("component")
    )
    oversized_df = (
        bucketed_df.groupBy(BUCKET_KEY)
        .agg(needs_comparison.alias("is_open"))
        .filter("is_open")
    )
    sizes_df = (
        bucketed_df.groupBy(*BUCKET_KEY, "crowd")
        .count()
        .join(oversized_df, BUCKET_KEY, "semi")
    )
    tile = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / TILE_ROWS)).alias("tile")
    return materialize(
        null_safe_join(bucketed_df, sizes_df, [*BUCKET_KEY, "crowd"])
        .join(points_df.select("id", "unit"), "id")
        .groupBy(*BUCKET_KEY, "crowd", tile)
        .agg(F.collect_list(F.struct("component", "unit")).alias("own"))
    )


def _find_bucket_edges(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return component pairs (``a``, ``b``) connected by matching vectors in the same bucket.

    Tiles of the same large component (``crowd``) are already connected, so they are not compared.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.empty((2, 0), np.int64)]
            for tile_pair in zip(*batch.columns):
                (components, vectors), (other_components, other_vectors) = (
                    tile.values.flatten() for tile in tile_pair
                )
                components = components.to_numpy()
                other_components = other_components.to_numpy()
                is_match = (
                    _to_matrix(vectors) @ _to_matrix(other_vectors).T >= min_cosine
                )
                rows, columns = np.nonzero(
                    is_match & (components[:, None] != other_components)
                )
                pairs.append(
                    np.unique([components[rows], other_components[columns]], axis=1)
                )
            yield pa.record_batch(list(np.hstack(pairs)), ["a", "b"])

    tile_key = [*BUCKET_KEY, "crowd", "tile"]
    other_tile_key = [*BUCKET_KEY, "other_crowd", "other_tile"]
    return (
        tiles_df.select(tile_key)
        .join(tiles_df.select(tile_key).toDF(*other_tile_key), BUCKET_KEY)
        .filter(
            "crowd < other_crowd OR (crowd = -1 AND other_crowd = -1 AND tile <= other_tile)"
        )
        .join(tiles_df.hint("shuffle_hash"), tile_key)
        .join(
            tiles_df.toDF(*other_tile_key, "others").hint("shuffle_hash"),
            other_tile_key,
        )
        .select("own", "others")
        .mapInArrow(compare_tiles, "a long, b long")
    )


def _count_exact_neighbours(points_df: DataFrame, min_cosine: float) -> DataFrame:
    """Count exactly how many rows of other points in its component each point matches.

    Core points, those within half the threshold angle of the component's centroid, all match each
    other and are counted without comparison. Only the remaining pairs are compared, tile by tile.
    """

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_pair in zip(*batch.columns):
                (ids, _, vectors), (other_ids, copies, other_vectors) = (
                    t.values.flatten() for t in tile_pair
                )
                is_match = (
                    _to_matrix(vectors) @ _to_matrix(other_vectors).T >= min_cosine
                )
                is_match &= ids.to_numpy()[:, None] != other_ids.to_numpy()
                yield pa.record_batch(
                    {"id": ids, "partners": is_match @ copies.to_numpy()}
                )

    centroids_df = (
        points_df.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("component")
        .agg(
            _l2_normalize(
                F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
            ).alias("mean")
        )
    )
    is_core = (
        _dot(F.col("unit"), F.col("mean")) > math.cos(math.acos(min_cosine) / 2) + 1e-12
    )
    points_df = materialize(
        null_safe_join(points_df, centroids_df, ["component"]).select(
            *["component", "id", "copies", "unit"],
            F.coalesce(is_core, F.lit(False)).alias("core"),
            F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / TILE_ROWS)).alias(
                "tile"
            ),
        )
    )
    core_df = points_df.filter("core")
    core_sizes_df = core_df.groupBy("component").agg(F.sum("copies").alias("size"))
    core_counts_df = null_safe_join(core_df, core_sizes_df, ["component"]).selectExpr(
        "id", "size - copies AS partners"
    )

    tile_key = ["component", "core", "tile"]
    other_tile_key = ["component", "other_core", "other_tile"]
    tiles_df = points_df.groupBy(tile_key).agg(
        F.collect_list(F.struct("id", "copies", "unit")).alias("own")
    )
    pairwise_counts_df = (
        tiles_df.select(tile_key)
        .join(tiles_df.select(tile_key).toDF(*other_tile_key), "component")
        .filter("NOT (core AND other_core)")
        .join(tiles_df, tile_key)
        .join(tiles_df.toDF(*other_tile_key, "others"), other_tile_key)
        .select("own", "others")
        .mapInArrow(count_matches, "id long, partners long")
    )
    return (
        core_counts_df.unionByName(pairwise_counts_df)
        .groupBy("id")
        .agg(F.sum("partners").alias("recounted"))
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, scaling by the max absolute value first to keep squares in range."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind_value(
            divisor,
            lambda scale: F.transform(values, lambda value: F.try_divide(value, scale)),
        )

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return bind_value(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))),
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
