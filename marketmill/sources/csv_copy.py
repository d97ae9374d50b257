"""Import and export raw tables as database dumps, in Parquet or bulk-loader CSV format.

The CSV dialect is UTF-8, with fields double-quoted where needed, embedded quotes doubled and no
backslash escapes. Empty strings are indistinguishable from null and are read as null. Spark's CSV
source cannot split files with multiline fields, and it rewrites their line breaks. This module
therefore reads files line by line and uses the parity of the preceding quote count to decide
whether a line starts or continues a record. Only records that span file splits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.functions.documents import evaluate_once
from marketmill.providers import Provider
from marketmill.session import materialize

# Maps source database column names to raw table column names, where they differ.
SOURCE_COLUMN_MAPPING = {"VALUE": "raw_value"}

# A byte order mark at the start of a file would be dropped, so it is quoted too.
_NEEDS_QUOTES_PATTERN = r'[",\r\n]|\A\x{FEFF}'
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# A task emits a batch whenever its buffered records reach this size.
_BATCH_BYTES = 4 << 20
_FRAGMENT_SCHEMA = pa.schema(
    {"part": pa.int64(), "opens": pa.bool_(), "span": pa.int64(), "text": pa.binary()}
)


def write_csv(
    raw_df: DataFrame, provider: Provider, path: str, compression: str | None = None
) -> None:
    """Write a raw table as headerless CSV files. The target folder must not exist."""
    raw_df.select(to_csv_line(*provider.raw_columns)).write.text(
        path, compression=compression
    )


def to_csv_line(*columns: str) -> Column:
    """Serialize the given string columns as one CSV record, without a line terminator."""

    def format_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(
            F.coalesce(value, F.lit(""))
        )

    return F.concat_ws(",", *(format_field(F.col(column)) for column in columns))


def read_parquet_dump(spark: SparkSession, provider: Provider, path: str) -> DataFrame:
    """Read Parquet files as a raw table, matching columns by their raw or source names."""
    dump_df = spark.read.parquet(path).withColumnsRenamed(SOURCE_COLUMN_MAPPING)
    return dump_df.select(
        [F.col(column).cast("string") for column in provider.raw_columns]
    )


def read_csv(
    spark: SparkSession, provider: Provider, path: str, header: bool = False
) -> DataFrame:
    """Read CSV files with LF or CRLF line endings as a raw table. Malformed records fail the job.

    If each file has a ``header``, columns are matched by name; otherwise by position.
    """
    columns = provider.raw_columns
    column_names = _fields(F.col("header")) if header else F.lit(list(columns))
    records_df = _read_records(spark, path).filter(~(F.lit(header) & F.col("is_first")))
    fields = F.col("fields")
    is_fully_parsed = F.octet_length(F.concat_ws(",", fields)) == F.octet_length(
        _strip_carriage_return(F.col("record"))
    )
    validated_fields = F.when(
        is_fully_parsed & (F.size(fields) == F.size("names")), fields
    ).otherwise(F.raise_error(F.concat(F.lit("malformed CSV record in "), "file")))

    def extract_column(column: str) -> Column:
        aliases = [
            column,
            *(
                source
                for source, target in SOURCE_COLUMN_MAPPING.items()
                if target == column
            ),
        ]
        normalized_names = F.transform(
            "names", lambda name: F.lower(_unquote_field(name))
        )
        positions = (
            F.array_position(normalized_names, alias.lower()) for alias in aliases
        )
        missing_error = F.raise_error(
            F.concat(F.lit(f"no column {column} in "), "file")
        )
        position = F.coalesce(*map(F.nullifzero, positions), missing_error).cast("int")
        return _unquote_field(F.element_at(fields, position)).alias(column)

    return (
        records_df.withColumns(
            {"names": column_names, "fields": _fields(F.col("record"))}
        )
        .withColumn("fields", F.expr(evaluate_once("fields")))
        .withColumn("fields", F.explode(F.array(validated_fields)))
        .select([extract_column(column) for column in columns])
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` with its ``file``, that file's first line and an ``is_first`` flag."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        line,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (quote_count % 2).cast("long").alias("flip"),
    )
    prefixes_df = lines_df.withColumn("value", F.left(line, F.lit(1000)).cast("binary"))
    summaries_df = prefixes_df.mapInArrow(_summarize_lines, prefixes_df.schema)
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = summaries_df.groupBy("file", "block").agg(
        F.sum("flip").alias("flips"),
        (F.sum(F.sum("flip")).over(file_window) - F.sum("flip")).alias("flips_before"),
        F.first(F.min_by(line.cast("string"), "line"))
        .over(file_window)
        .alias("header"),
    )
    blocks_df = materialize(
        blocks_df.withColumns(
            {
                "part": F.monotonically_increasing_id(),
                "is_cut": (F.col("flips_before") % 2 == 1) | (F.col("flips") % 2 == 1),
            }
        )
    )

    def read_fragments(selected_blocks_df: DataFrame) -> DataFrame:
        # Broadcast the metadata (one row per split) to avoid a shuffle and preserve line order.
        return (
            lines_df.join(F.broadcast(selected_blocks_df), ["file", "block"])
            .select("part", "flips_before", "flip", line.cast("binary"))
            .mapInArrow(_join_lines, "part long, opens boolean, span long, text binary")
            .join(F.broadcast(selected_blocks_df), "part")
            .withColumn("is_first", (F.col("block") == 0) & F.col("opens"))
            .withColumn("record", F.col("text").cast("string"))
        )

    columns = ["file", "header", "is_first", "record"]
    fragmented_blocks_df = blocks_df.filter("is_cut")
    complete_df = read_fragments(blocks_df).filter("span IS NULL")[columns]
    if fragmented_blocks_df.isEmpty():
        return complete_df
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "record")))[
        "record"
    ]
    reassembled_df = (
        read_fragments(fragmented_blocks_df)
        .filter("span IS NOT NULL")
        .groupBy("file", "header", "span")
        .agg(
            F.max("is_first").alias("is_first"),
            F.array_join(sorted_fragments, "\n").alias("record"),
        )
    )
    return complete_df.union(reassembled_df[columns])


def _summarize_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to the first line and the number of quote parity flips per split.

    Spark uses sort-based aggregation for strings, so it would buffer or spill every line to find
    the first.
    """
    for batch in batches:
        splits = pa.table(batch).group_by(["file", "block"], use_threads=False)
        summary = splits.aggregate(
            [("value", "first"), ("line", "min"), ("flip", "sum")]
        )
        reordered = summary.select(
            ["value_first", "file", "block", "line_min", "flip_sum"]
        )
        yield from reordered.rename_columns(batch.schema.names).to_batches()


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in _iter_record_fragments(
        line for batch in batches for line in zip(*batch.to_pydict().values())
    ):
        rows.append(row)
        buffered_bytes += len(row[-1]) + 1
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_FRAGMENT_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_FRAGMENT_SCHEMA)


def _iter_record_fragments(lines: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the record fragments in each split, flagging the split's first fragment.

    A multiline record runs from an odd-numbered quote parity flip to the next, even-numbered one.
    Fragments of a record that spans splits share the index of that flip pair as their span ID.
    Complete records have a null span.
    """
    for (split_id, flip_count), split_lines in groupby(lines, key=itemgetter(0, 1)):
        buffer = []
        is_first = True
        is_continuation = flip_count % 2 == 1
        for _, _, parity_flip, text in split_lines:
            buffer.append(text)
            flip_count += parity_flip
            if flip_count % 2 == 0:
                yield split_id, is_first, (
                    flip_count // 2 if is_continuation else None
                ), b"\n".join(buffer)
                buffer = []
                is_first = False
                is_continuation = False
        if buffer:
            yield split_id, is_first, (flip_count + 1) // 2, b"\n".join(buffer)


def _strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(_strip_carriage_return(record), F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
