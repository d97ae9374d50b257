"""Find co-occurring or similar item pairs without a full cross join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize

# Approximate maximum number of items per join key on each side of the self-join.
TILE_SIZE = 1000
SKETCH_WORDS = 4


def count_overlaps(memberships: DataFrame, item: str, group: str) -> DataFrame:
    """Count the groups ``shared`` by each pair of co-occurring items ``a`` < ``b``.

    ``memberships`` must be distinct. Groups with identical members are expanded into pairs
    only once, and every generated pair appears in the result.
    """
    # Summed hashes fingerprint a member set without collecting it in one task.
    fingerprints = {
        f"_name_{seed}": F.sum(F.xxhash64(F.lit(seed), item).cast("decimal(20,0)"))
        for seed in (0, 1)
    }
    distinct_groups = (
        memberships.groupBy(group)
        .agg(
            F.count("*").alias("size"),
            *[hash_sum.alias(name) for name, hash_sum in fingerprints.items()],
        )
        .filter("size > 1")
        .groupBy("size", *fingerprints)
        .agg(F.min(group).alias(group), F.count("*").alias("copies"))
    )
    members = null_safe_join(memberships, distinct_groups, [group]).select(
        group, "size", item, "copies"
    )
    pairs = _generate_bucket_pairs(members.toDF("bucket", "size", "item", "load"))
    return pairs.groupBy("a", "b").agg(F.sum("load").alias("shared"))


def find_similar_pairs(
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
    miss_rate: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Find item pairs ``a`` < ``b`` with ``cosine`` similarity >= ``threshold``.

    ``vectors`` must hold unit vectors (``item``, ``vector``). Candidates come from
    random-hyperplane LSH (Charikar, 2002). The bits per band grow with the item count, and the
    number of bands is chosen so that a pair at the threshold is missed with probability
    ``miss_rate``. Reported similarities are exact.
    """
    vectors = materialize(vectors)
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    band_bits = min(math.ceil(math.log2(vectors.count() + 1)) + 4, 48)
    num_bands = math.ceil(-math.log(miss_rate) / bit_match_prob**band_bits)

    entries = materialize(
        _compute_lsh_signatures(vectors, dimensions, num_bands, band_bits, seed)
    ).select(
        "item", F.col("sketch").alias("load"), F.explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )

    # Prune chance collisions by Hamming distance on the longer sketches, with a five-sigma margin.
    sketch_bits = 64 * SKETCH_WORDS
    max_distance = sketch_bits * (1 - bit_match_prob) + 5 * math.sqrt(
        sketch_bits * bit_match_prob * (1 - bit_match_prob)
    )
    hamming_distance = sum(
        F.bit_count(F.col("load")[word].bitwiseXOR(F.col("other_load")[word]))
        for word in range(SKETCH_WORDS)
    )
    pairs = _generate_bucket_pairs(
        null_safe_join(entries, bucket_sizes, ["bucket"])
    ).filter(hamming_distance <= max_distance)
    pairs = pairs.select("a", "b").distinct()
    for side in ("a", "b"):
        side_vectors = vectors.select(
            F.col("item").alias(side), F.col("vector").alias(f"vector_{side}")
        )
        pairs = null_safe_join(pairs, side_vectors, [side])
    products = F.zip_with("vector_a", "vector_b", lambda x, y: x * y)
    cosine = F.least(
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x), F.lit(1.0)
    )
    return pairs.select("a", "b", cosine.alias("cosine")).filter(
        F.col("cosine") >= threshold
    )


def _generate_bucket_pairs(members: DataFrame) -> DataFrame:
    """Generate item pairs ``a`` < ``b`` within each ``bucket``, with both ``load`` payloads.

    Buckets with a large ``size`` are split into tiles. Each pair of tiles gets its own join key,
    which distributes the self-join across the cluster.
    """
    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    members = materialize(members).withColumn(
        "tile", F.pmod(F.xxhash64("item"), num_tiles)
    )
    left = members.withColumn(
        "other_tile", F.explode(F.sequence("tile", num_tiles - 1))
    )
    right = members.select(
        "bucket",
        *[
            F.col(column).alias(f"other_{column}")
            for column in ("tile", "item", "load")
        ],
        F.explode(F.sequence(F.lit(0), "tile")).alias("tile"),
    )
    return (
        left.join(right, ["bucket", "tile", "other_tile"])
        .filter("tile < other_tile OR item < other_item")
        .selectExpr(
            "least(item, other_item) AS a",
            "greatest(item, other_item) AS b",
            "load",
            "other_load",
        )
    )


def _compute_lsh_signatures(
    vectors: DataFrame, dimensions: int, num_bands: int, band_bits: int, seed: int
) -> DataFrame:
    """Compute each item's LSH bucket per band and a ``sketch`` of extra hyperplane sign bits."""

    def hash_vectors(matrix: np.ndarray, planes: np.ndarray) -> np.ndarray:
        bit_weights = np.uint64(1) << np.arange(planes.shape[2], dtype=np.uint64)
        return np.column_stack(
            [(matrix @ normals > 0) @ bit_weights for normals in planes]
        ).view(np.int64)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        band_planes = rng.standard_normal((num_bands, dimensions, band_bits))
        sketch_planes = rng.standard_normal((SKETCH_WORDS, dimensions, 64))
        for batch in batches:
            matrix = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), dimensions)
            )
            buckets = hash_vectors(matrix, band_planes) * num_bands + np.arange(
                num_bands
            )
            sketch = hash_vectors(matrix, sketch_planes)
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "buckets": to_list_array(buckets),
                    "sketch": to_list_array(sketch),
                }
            )

    item_type = vectors.schema["item"].dataType.simpleString()
    return vectors.mapInArrow(
        hash_batches, f"item {item_type}, buckets array<long>, sketch array<long>"
    )
