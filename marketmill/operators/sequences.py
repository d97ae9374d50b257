"""Time-ordered window operations that avoid processing a skewed key in a single task.

Large keys are split into time blocks that are processed in parallel. Only one or two rows per
block are combined per key, so their number is bounded by the time range of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.times import period_number
from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize

ROWS_PER_BLOCK = 10_000
MAX_BLOCK_SECONDS = 86400
MIN_BLOCK_SECONDS = 60


def with_time_blocks(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add a ``block`` index that increases with ``time_col``; null for keys that fit in one block.

    Keys with more rows get shorter blocks, which keeps blocks small even if all rows fall on
    one day. The inputs to the result are materialized, so it is cheap to read repeatedly.
    """
    materialized_df = materialize(df)
    row_count = F.count("*")
    target_seconds = F.floor(MAX_BLOCK_SECONDS * ROWS_PER_BLOCK / row_count)
    block_seconds = F.when(
        row_count > ROWS_PER_BLOCK, F.greatest(target_seconds, F.lit(MIN_BLOCK_SECONDS))
    )
    large_keys = (
        materialized_df.groupBy(*keys)
        .agg(block_seconds.alias("_length"))
        .filter("_length IS NOT NULL")
    )
    return (
        null_safe_join(materialized_df, materialize(large_keys), keys, "left")
        .withColumn("block", period_number(F.col(time_col), F.col("_length")))
        .drop("_length")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` lagged per key, by ``time_col`` and then ``ties``.

    Rows are range-partitioned by key, time and tiebreakers, so even a burst within one second is
    split about evenly. The lag is first computed within each partition. A second window over each
    key's boundary rows then fills a partition's first row from the previous partition's last row.
    """
    values = F.struct(*columns)
    partitioned_df = df.repartitionByRange(*keys, time_col, *ties)
    partition_window = Window.partitionBy(*keys, "_part").orderBy(time_col, *ties)
    lagged_df = partitioned_df.withColumn("_part", F.spark_partition_id()).withColumns(
        {
            "previous": F.lag(values).over(partition_window),
            "_is_last": F.lead(time_col).over(partition_window).isNull(),
        }
    )
    is_interior = F.col("previous").isNotNull() & ~F.col("_is_last")
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_part"))
    ).orderBy(time_col, *ties)
    previous = F.coalesce("previous", F.lag(values).over(boundary_window))
    return lagged_df.withColumn("previous", previous).drop("_part", "_is_last")


def with_row_number_and_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a one-based row ``number`` and ``next_time`` per key. Times must be unique per key."""
    blocked_df = with_time_blocks(df, keys, time_col)
    key_window = Window.partitionBy(*keys).orderBy("block")
    block_window = Window.partitionBy(*keys, "block").orderBy(time_col)
    block_boundaries = (
        blocked_df.filter("block IS NOT NULL")
        .groupBy(*keys, "block")
        .agg(
            (F.sum(F.count("*")).over(key_window) - F.count("*")).alias("number"),
            F.lead(F.min(time_col)).over(key_window).alias("next_time"),
        )
    )
    return blocked_df.join(block_boundaries, [*keys, "block"], "left").withColumns(
        {
            "number": F.zeroifnull("number") + F.row_number().over(block_window),
            "next_time": F.coalesce(F.lead(time_col).over(block_window), "next_time"),
        }
    )


def with_running_extremes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    greatest_so_far: Mapping[str, Column],
    least_to_come: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``block`` and, per key, running maxima of preceding rows and minima of following rows.

    Both include all rows tied on ``time_col``. Each block is seeded with the extremes of the
    preceding or following blocks, and the result stays partitioned by key and ``block``.
    """
    scans = [
        (*named_expr, F.max, F.greatest, F.asc)
        for named_expr in greatest_so_far.items()
    ]
    scans += [
        (*named_expr, F.min, F.least, F.desc)
        for named_expr in (least_to_come or {}).items()
    ]
    initial_exprs, running_exprs = [], {}
    for name, value, agg_fn, combine_fn, sort_fn in scans:
        key_window = Window.partitionBy(*keys).orderBy(sort_fn("block"))
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        block_window = Window.partitionBy(*keys, "block").orderBy(sort_fn(time_col))
        initial_exprs.append(agg_fn(agg_fn(value)).over(preceding_window).alias(name))
        running_exprs[name] = combine_fn(name, agg_fn(value).over(block_window))
    blocked_df = with_time_blocks(df, keys, time_col)
    initial_states = (
        blocked_df.filter("block IS NOT NULL")
        .groupBy(*keys, "block")
        .agg(*initial_exprs)
    )
    return blocked_df.join(initial_states, [*keys, "block"], "left").withColumns(
        running_exprs
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    gap: timedelta = timedelta(0),
) -> DataFrame:
    """Join each probe row to the nearest earlier and later events for its key, with no time limit.

    ``before`` is the latest event at least ``gap`` before the probe time, and ``after`` is the
    earliest event at or after it. Both are structs of the event's columns, or null if unmatched.
    """
    probes = materialize(probes)
    value_cols = [
        column for column in events.columns if column not in (*keys, event_time_col)
    ]
    probe_time = F.col(probe_time_col)
    probe_points = (
        probes.select(*keys, probe_time_col)
        .distinct()
        .withColumn("_time", F.explode(F.array(probe_time - F.lit(gap), probe_time)))
    )
    event_points = events.select(
        *keys,
        F.col(event_time_col).alias("_time"),
        F.struct(event_time_col, *value_cols).alias("_event"),
    )
    timeline = with_running_extremes(
        probe_points.unionByName(event_points, allowMissingColumns=True),
        keys,
        "_time",
        greatest_so_far={"before": F.col("_event")},
        least_to_come={"after": F.col("_event")},
    )
    # Each probe has two timeline rows: take `before` from the earlier and `after` from the later.
    nearest_events = (
        timeline.filter(probe_time.isNotNull())
        .groupBy(*keys, probe_time_col)
        .agg(
            F.min_by("before", "_time").alias("before"),
            F.max_by("after", "_time").alias("after"),
        )
    )
    return null_safe_join(probes, nearest_events, [*keys, probe_time_col], "left")


def forward_fill_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    day: str,
    calendar_day: str,
    until: date | None = None,
) -> DataFrame:
    """Forward-fill each row of a daily series over every ``calendar_day`` before the next row.

    Expects at most one row per key and day. A key's last row is filled through ``until`` if
    given, and otherwise covers only its own day.
    """
    next_day = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    last_day = F.greatest(day, F.lit(until).cast("date"))
    return (
        daily_df.withColumn("_until", F.coalesce(F.date_sub(next_day, 1), last_day))
        .withColumn(calendar_day, F.explode(F.sequence(day, "_until")))
        .drop("_until")
    )
