"""Exponential moving averages (EMAs) over series of any length.

An EMA is a linear recurrence, so a long series can be split into blocks. Each block contributes
a weighted sum, and a scan over those sums gives every block's initial state. The blocks are then
smoothed in parallel, without truncating the history.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.operators.sequences import with_time_blocks


class LinearRecurrence(NamedTuple):
    """The recurrence ``y[i] = factor * y[i - 1] + term``, with initial state ``start``."""

    start: Column
    factor: Column
    term: Column


def with_moving_averages(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add one EMA of ``value_col`` per entry in ``spans``. ``time_col`` must be unique per key.

    Each EMA is seeded with the key's first value and uses the smoothing factor ``2 / (span + 1)``.
    """
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    blocked_df = with_time_blocks(df, keys, time_col)
    block_keys = [*keys, "block"]
    initial_states = _compute_block_initial_states(
        blocked_df.filter("block IS NOT NULL"), keys, time_col, value_col, decays
    )
    blocked_df = blocked_df.join(initial_states, block_keys, "left")
    recurrences = {
        name: LinearRecurrence(
            F.coalesce(name, value_col), F.lit(decay), (1 - decay) * F.col(value_col)
        )
        for name, decay in decays.items()
    }
    return _apply_recurrences(blocked_df, block_keys, time_col, recurrences).select(
        *df.columns, *spans
    )


def _compute_block_initial_states(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Compute each key's EMAs just before each block starts; null for the key's first block."""
    descending_window = Window.partitionBy(*keys, "block").orderBy(F.desc(time_col))
    weighted_sums = [
        F.sum((1 - decay) * F.pow(decay, "_age") * F.col(value_col)).alias(name)
        for name, decay in decays.items()
    ]
    block_summaries = (
        df.withColumn("_age", F.row_number().over(descending_window) - 1)
        .groupBy(*keys, "block")
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(value_col, time_col).alias("_opening"),
            *weighted_sums,
        )
    )
    recurrences = {
        name: LinearRecurrence(F.col("_opening"), F.pow(decay, "_rows"), F.col(name))
        for name, decay in decays.items()
    }
    key_window = Window.partitionBy(*keys).orderBy("block")
    return _apply_recurrences(block_summaries, keys, "block", recurrences).select(
        *keys, "block", *[F.lag(name).over(key_window).alias(name) for name in decays]
    )


def _apply_recurrences(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    recurrences: Mapping[str, LinearRecurrence],
) -> DataFrame:
    """Add a column for each recurrence, evaluated per key in ``order_col`` order."""
    # A zero factor resets the state at each key's first row, so one scan covers a whole partition.
    is_first = F.col("_is_first")
    factors = {}
    terms = {}
    for name, recurrence in recurrences.items():
        factors[f"_factor_{name}"] = F.when(is_first, 0.0).otherwise(recurrence.factor)
        terms[name] = recurrence.term + F.when(
            is_first, recurrence.factor * recurrence.start
        ).otherwise(0.0)
    column_pairs = list(zip(terms, factors))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {name: 0.0 for name, _ in column_pairs}
        for batch in batches:
            for name, factor_col in column_pairs:
                values = _solve_recurrence(
                    batch[factor_col].to_numpy(), batch[name].to_numpy(), states[name]
                )
                states[name] = values[-1]
                index = batch.schema.get_field_index(name)
                batch = batch.set_column(index, batch.field(index), pa.array(values))
            yield batch

    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    sorted_df = df.withColumn("_is_first", row_number == 1).sortWithinPartitions(
        *keys, order_col
    )
    sorted_df = sorted_df.withColumns(factors | terms).drop("_is_first")
    return sorted_df.mapInArrow(scan_partition, sorted_df.schema).drop(*factors)


def _solve_recurrence(
    factors: np.ndarray, terms: np.ndarray, state: float
) -> np.ndarray:
    """Solve the recurrence with a vectorized prefix scan, doubling the stride at each step."""
    factors = factors.copy()
    terms = terms.copy()
    stride = 1
    while stride < len(terms):
        terms[stride:] += factors[stride:] * terms[:-stride]
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return terms + factors * state
