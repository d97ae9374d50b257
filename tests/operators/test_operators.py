"""Compare generic operators with brute force on skewed random data (one key has half the rows)."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmill.operators import graphs, pairs, sequences
from marketmill.operators.quantiles import quantile, rank_values
from marketmill.operators.sequences import (
    as_of_join,
    with_running_extremes,
    with_previous,
)
from marketmill.operators.smoothing import with_moving_averages
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.plain import group_by

SERIES_SCHEMA = "key string, time timestamp_ntz, value double"


def generate_time_series(count: int, seed: int = 0) -> list[tuple]:
    """Generate time-ordered rows around the Unix epoch, in bursts separated by long gaps."""
    rng = random.Random(seed)
    time = datetime(1969, 12, 1)
    rows = []
    for _ in range(count):
        time += timedelta(minutes=rng.choice([1, 1, 1, 10, 10, 60, 60, 3000]))
        value = rng.choice([0.0, 1.0, -1e-300, rng.gauss(0, 50), rng.gauss(9, 0.001)])
        rows.append((rng.choice(["hot", f"key-{rng.randrange(30)}"]), time, value))
    return rows


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Lower the block size so that only the hot key is split into blocks."""
    monkeypatch.setattr(sequences, "ROWS_PER_BLOCK", 50)


def group_by_key(rows):
    return group_by(rows, lambda row: row[0])


def test_block_size_is_bounded_for_single_day_hot_key(table):
    times = [
        datetime(2024, 2, 5) + timedelta(seconds=second)
        for second in range(0, 86400, 20)
    ]
    rows = [("hot", time, 0.0) for time in times] + [
        ("cold", time, 0.0) for time in times[::100]
    ]
    blocks_df = sequences.with_time_blocks(table(SERIES_SCHEMA, rows), ["key"], "time")
    cold, *hot = collect_sorted_rows(blocks_df.groupBy("key", "block").count())
    assert cold == ("cold", None, 44) and max(size for *_, size in hot) <= 50


def test_with_row_number_and_next_time(table):
    rows = generate_time_series(600)
    numbered_df = sequences.with_row_number_and_next_time(
        table(SERIES_SCHEMA, rows), ["key"], "time"
    )
    assert_rows(
        numbered_df.select("time", "number", "next_time"),
        "time timestamp_ntz, number bigint, next_time timestamp_ntz",
        [
            (row[1], row_number, next_row and next_row[1])
            for group in group_by_key(rows).values()
            for row_number, (row, next_row) in enumerate(
                zip(group, [*group[1:], None]), 1
            )
        ],
    )


def test_with_previous(table):
    rows = generate_time_series(600)
    assert_rows(
        with_previous(
            table(SERIES_SCHEMA, rows), ["key"], "time", ["value"]
        ).selectExpr("key", "time", "previous.value"),
        SERIES_SCHEMA,
        [
            (*row[:2], prev_row and prev_row[2])
            for group in group_by_key(rows).values()
            for prev_row, row in zip([None, *group], group)
        ],
    )


def test_with_previous_splits_tied_timestamps_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    burst_df = spark.range(20_000).selectExpr(
        "'hot' key", "TIMESTAMP_NTZ '2024-02-05' time", "id"
    )
    rows = with_previous(burst_df, ["key"], "time", ["id"], ["id"])
    rows = rows.select("id", "previous.id", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, n - 1 if n else None) for n in range(20_000)
    ]
    assert max(map(len, group_by(rows, lambda row: row[2]).values())) < 0.25 * len(rows)


def test_with_running_extremes(table):
    rows = generate_time_series(600)
    value = F.col("value")
    assert_rows(
        with_running_extremes(
            table(SERIES_SCHEMA, rows), ["key"], "time", {"high": value}, {"low": value}
        ).select("time", "high", "low"),
        "time timestamp_ntz, high double, low double",
        [
            (row[1], max(r[2] for r in group[: i + 1]), min(r[2] for r in group[i:]))
            for group in group_by_key(rows).values()
            for i, row in enumerate(group)
        ],
    )


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=1)])
def test_as_of_join(table, gap):
    events = generate_time_series(300)
    probes = [
        (key, time + shift)
        for key, time, _ in events[::3]
        for shift in (timedelta(0), gap)
    ]
    probes += [row[:2] for row in generate_time_series(400, seed=1)] + [
        ("no events", datetime(1970, 1, 1))
    ]
    expected = []
    for key, as_of in probes:
        times = [time for event_key, time, _ in events if event_key == key]
        before = max((time for time in times if time <= as_of - gap), default=None)
        expected.append(
            (as_of, before, min((t for t in times if t >= as_of), default=None))
        )
    probes_df = table("key string, asked timestamp_ntz", probes)
    joined_df = as_of_join(
        probes_df, table(SERIES_SCHEMA, events), ["key"], "asked", "time", gap
    )
    assert_rows(
        joined_df.selectExpr("asked", "before.time AS before", "after.time AS after"),
        "asked timestamp_ntz, before timestamp_ntz, after timestamp_ntz",
        expected,
    )


def test_moving_averages_across_days_and_arrow_batches(table, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = generate_time_series(600)
    assert_rows(
        with_moving_averages(
            table(SERIES_SCHEMA, rows), ["key"], "time", "value", {"average": 26}
        ),
        f"{SERIES_SCHEMA}, average double",
        [
            (*row, average)
            for group in group_by_key(rows).values()
            for row, average in zip(
                group, pd.DataFrame(group)[2].ewm(span=26, adjust=False).mean()
            )
        ],
    )


def test_exact_quantiles(table):
    rows = generate_time_series(600)
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    ranked_df = rank_values(
        table(SERIES_SCHEMA, [*rows, ("hot", None, None)]), ["key"], "value"
    )
    actual = ranked_df.groupBy("key").agg(
        *[quantile(p).alias(f"q{n}") for n, p in enumerate(probs)]
    )
    assert_rows(
        actual,
        actual.schema.toDDL(),
        [
            (key, *np.quantile([row[2] for row in group], probs))
            for key, group in group_by_key(rows).items()
        ],
    )


def test_find_roots(table):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {
        node: rng.choice([0, rng.randrange(100, 305)]) for node in range(100, 300)
    }
    parents |= {400: 400, 401: 402, 402: 403, 403: 401, 404: 401}
    expected = []
    for start in parents:
        node, depth = start, 0
        while node in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        expected += [] if node in parents else [(start, node, depth)]
    actual = graphs.find_roots(table("node int, parent int", parents.items()))
    assert_rows(actual, "node int, root int, depth bigint", expected)


def test_connected_components(table):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    assert_rows(
        graphs.connected_components(table("a int, b int", edges)),
        "node int, component int",
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_count_overlaps_with_group_spanning_multiple_tiles(table, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIZE", 7)
    rng = random.Random(0)
    groups = [
        range(40),
        range(40),
        *(rng.sample(range(60), size % 5) for size in range(100)),
    ]
    memberships = [
        (item, group_id) for group_id, items in enumerate(groups) for item in items
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    assert_rows(
        pairs.count_overlaps(
            table("company int, article int", memberships), "company", "article"
        ),
        "a int, b int, shared bigint",
        [(*pair, count) for pair, count in pair_counts.items()],
    )


def test_find_similar_pairs_near_threshold(table):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, 40))[np.maximum(rng.integers(-15, 30, 300), 0)]
    vectors = centroids + 0.33 * rng.standard_normal(centroids.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    expected = set(zip(*np.nonzero(np.triu(cosines, 1) >= 0.9)))

    items_df = table("item int, vector array<double>", enumerate(vectors.tolist()))
    actual = collect_sorted_rows(pairs.find_similar_pairs(items_df, 40, 0.9))
    assert len(expected) > 500 and len(expected) >= len(actual) >= 0.99 * len(expected)
    assert all(
        (a, b) in expected and np.isclose(value, cosines[a, b])
        for a, b, value in actual
    )
