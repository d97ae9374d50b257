"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.session import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Low bits of monotonically_increasing_id that hold the row number; the rest hold the partition id.
ROW_NUMBER_BITS = 33


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key(digest: Column | None = None) -> Column:
    """Build a non-null key from ``doc_id`` and the text's MD5, or its precomputed ``digest``."""
    return F.concat_ws(
        ":", "doc_id", F.md5(text_or_empty()) if digest is None else digest
    )


def split_on_separators(text: Column, separators: str = "\t\n\v\f\r") -> Column:
    """Split on spaces and ``separators``, dropping empty strings. A regex takes twice as long."""
    for separator in separators:
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns of the same name.

    Uses a generator expression so that predicate pushdown cannot duplicate the computation.
    """
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def assign_sorted_blocks(
    df: DataFrame,
    sort_keys: Sequence[Column],
    block_size: int,
    overlap: int,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add a 0-based global sort index (``place``) and split rows into blocks of ``block_size``.

    The last ``overlap`` rows of each ``block`` are copied into the next and flagged ``borrowed``.
    Blocks never exceed ``block_size`` plus ``overlap`` rows, regardless of key skew.
    ``tiebreakers`` order rows with equal sort keys. They are not sampled for range partitioning,
    so their values may be long.
    """
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, *tiebreakers)
        .withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", ROW_NUMBER_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = [
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    ]
    offsets = F.from_json(
        F.lit(str(list(accumulate(partition_sizes, initial=0)))), "array<long>"
    )
    primary_block = F.expr(f"place DIV {block_size}")
    last_block = F.expr(f"(place + {overlap}) DIV {block_size}")
    return (
        sorted_df.withColumn(
            "place", offsets[partition_id] + F.col("place") % (1 << ROW_NUMBER_BITS)
        )
        .withColumn("block", F.explode(F.sequence(primary_block, last_block)))
        .withColumn("borrowed", F.col("block") != primary_block)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its output is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
