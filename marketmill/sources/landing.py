"""Read and write the landing folder: one JSON file per provider, key and logical date.

LANDING/news/KEY/DATE.json
LANDING/quotes/KEY/DATE.json
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions import forms
from marketmill.providers import LANDED_PROVIDERS, Provider
from marketmill.session import configure, repartition_scan
from marketmill.sources.folders import Folder

KEY_PATTERN = r"[a-z0-9][a-z0-9.-]*"
_PROVIDER_PATTERN = "|".join(provider.name for provider in LANDED_PROVIDERS)
LAYOUT_PATTERN = (
    rf"\A({_PROVIDER_PATTERN})/({KEY_PATTERN})/({forms.DATE_PATTERN})\.json\z"
)

# For up to this many dates, look up a key's files by name instead of listing its folder.
MAX_DIRECT_LOOKUP_DATES = 7

# A task emits a batch whenever its buffered file contents reach this size.
BATCH_BYTES = 16 << 20

# Without this setting, a file stream ignores files that are much older than the newest one.
MAX_FILE_AGE = "36500d"

_DATE_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].json"
_UNSAFE_PATH_PATTERN = r"(^|/)\.{0,2}(/|$)"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_FILE_OPTIONS = {"recursiveFileLookup": True, "ignoreMissingFiles": True}


def logical_dates(start: date, end: date) -> list[date]:
    """Return the dates in ``[start, end)``, so that adjacent ranges do not overlap."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def is_valid_key(key_column: str) -> Column:
    """Check whether a ticker or company is a valid folder name in the landing layout."""
    return F.col(key_column).rlike(rf"\A{KEY_PATTERN}\z")


def landing_path(provider: Provider, key_column: str, date_column: str) -> Column:
    """Build a document's path relative to the landing folder."""
    date_string = F.col(date_column).cast("string")
    return F.concat(
        F.lit(f"{provider.name}/"), key_column, F.lit("/"), date_string, F.lit(".json")
    )


def with_layout_columns(files_df: DataFrame) -> DataFrame:
    """Parse ``provider``, ``file_key`` and ``logical_date`` from ``file_path``; null if invalid."""
    provider, key, logical_date = (
        F.regexp_extract("file_path", LAYOUT_PATTERN, group) for group in (1, 2, 3)
    )
    logical_date = logical_date.try_cast("date")
    return files_df.withColumns(
        {
            "provider": F.when(logical_date.isNotNull(), provider),
            "file_key": F.when(logical_date.isNotNull(), key),
            "logical_date": logical_date,
        }
    )


def list_landing(
    spark: SparkSession,
    landing_dir: str,
    provider: Provider,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """List a provider's non-empty files that match the layout, optionally filtered by date.

    The executors list every key's folder without opening any file. A file's ``version`` combines
    its length and modification time.
    """
    root = Folder(configure(spark), landing_dir)
    keys = [
        key for key in (root / provider.name).names() if re.fullmatch(KEY_PATTERN, key)
    ]
    keys_df = spark.createDataFrame(pa.table({"key": pa.array(keys, pa.string())}))
    return _list_files_for_keys(keys_df, root, provider, dates)


def watch_landing(
    spark: SparkSession,
    landing_dir: str,
    provider: Provider,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like ``list_landing``, but stream files as they appear, regardless of their age.

    The executors relist the folder for each micro-batch, so files repeat in later batches and the
    consumer must track which it has seen. With ``files_per_batch``, Spark's file source batches
    the files instead; it collects and tracks all file names on the driver.
    """
    root = Folder(configure(spark), landing_dir)
    folder = root / provider.name
    folder.create()
    if files_per_batch is None:
        return _list_files_for_keys(_watch_keys(spark, folder.uri), root, provider)
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE, **_FILE_OPTIONS
    )
    files_df = reader.load(folder.uri, pathGlobFilter=_DATE_FILE_GLOB).select(
        F.substr("path", F.lit(len(root.uri) + 2)).alias("file_path"),
        "length",
        F.unix_millis("modificationTime").alias("modified"),
    )
    return _filter_landing_files(files_df, root)


def _watch_keys(spark: SparkSession, uri: str) -> DataFrame:
    """Stream every ``key`` in a provider's folder per micro-batch, partitioned across all cores."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            file_system, root_path = _resolve_file_system(uri)
            entries = file_system.get_file_info(
                fs.FileSelector(root_path, allow_not_found=True)
            )
            keys = [
                entry.base_name
                for entry in entries
                if re.fullmatch(KEY_PATTERN, entry.base_name)
            ]
            yield pa.record_batch({"key": pa.array(keys, pa.string())})

    trigger_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    keys_df = trigger_df.select("value").mapInArrow(list_keys, "key string")
    return keys_df.repartition(spark.sparkContext.defaultParallelism, "key")


def _list_files_for_keys(
    keys_df: DataFrame,
    root: Folder,
    provider: Provider,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    root_uri = root.uri
    file_names = None if dates is None else {f"{day}.json" for day in dates}

    def list_folder(file_system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
        if file_names is not None and len(file_names) <= MAX_DIRECT_LOOKUP_DATES:
            return file_system.get_file_info(
                [f"{folder}/{name}" for name in file_names]
            )
        if file_system.get_file_info(folder).type != fs.FileType.Directory:
            return []
        entries = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return [
            file
            for file in entries
            if file_names is None or file.base_name in file_names
        ]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = _resolve_file_system(root_uri)
        for batch in batches:
            rows = [
                (
                    f"{provider.name}/{key}/{file.base_name}",
                    file.size,
                    file.mtime_ns // 10**6,
                )
                for key in batch["key"].to_pylist()
                for file in list_folder(
                    file_system, f"{root_path}/{provider.name}/{key}"
                )
                if file.is_file
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)

    files_df = keys_df.mapInArrow(
        list_files, "file_path string, length long, modified long"
    )
    return _filter_landing_files(files_df, root)


def with_file_text(files_df: DataFrame, must_open: bool = False) -> DataFrame:
    """Add each listed file's full contents as ``file_text``.

    The value is null if the file is missing or is not valid UTF-8. Other I/O errors also yield
    null, unless ``must_open`` is set, in which case they fail the job.
    """

    def read_file(file_system: fs.FileSystem, path: str) -> bytes | None:
        try:
            with file_system.open_input_file(path) as file:
                return file.read()
        except FileNotFoundError if must_open else OSError:
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, root_path = _resolve_file_system(batch["landing"][0].as_py())
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                contents.append(read_file(file_system, f"{root_path}/{path}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    rows = batch[end - len(contents) : end]
                    yield rows.append_column(
                        "file_text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType(list(files_df.schema)).add("file_text", "binary")
    text = F.try_validate_utf8(F.col("file_text").cast("string"))
    return files_df.mapInArrow(read_partition, schema).withColumn("file_text", text)


def _filter_landing_files(files_df: DataFrame, root: Folder) -> DataFrame:
    version = F.concat_ws("@", "length", "modified").alias("version")
    files_df = files_df.select(
        "file_path", "length", version, F.lit(root.uri).alias("landing")
    )
    return with_layout_columns(files_df).filter(
        "length > 0 AND logical_date IS NOT NULL"
    )


def write_files(files_df: DataFrame, landing_dir: str) -> None:
    """Write each row's ``file_text`` to ``file_path`` under ``landing_dir``, from the executors."""
    _write(files_df.select("file_path", "file_text"), landing_dir, "", "", "")


def restore_landing(files_df: DataFrame, landing_dir: str) -> None:
    """Restore a landing folder from a table of its files, skipping paths that could escape it."""
    write_files(
        repartition_scan(files_df).filter(
            ~F.col("file_path").rlike(_UNSAFE_PATH_PATTERN)
        ),
        landing_dir,
    )


def write_json_arrays(records_df: DataFrame, landing_dir: str) -> None:
    """Write the JSON strings in ``record`` as one array per ``file_path``.

    A file's records must be contiguous and sorted within a single partition. Writes are
    streamed, so a file never has to fit in memory.
    """
    _write(records_df.select("file_path", "record"), landing_dir, "[", ",", "]")


def _write(
    chunks_df: DataFrame, landing_dir: str, prefix: str, separator: str, suffix: str
) -> None:
    root_uri = Folder(chunks_df.sparkSession, landing_dir).uri

    def add_delimiters(chunks: Iterable[str]) -> Iterator[str]:
        for index, chunk in enumerate(chunks):
            yield (separator if index else prefix) + chunk
        yield suffix

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = _resolve_file_system(root_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, group in groupby(rows, key=itemgetter(0)):
            _write_file_atomically(
                file_system,
                root_path,
                path,
                add_delimiters(chunk for _, chunk in group),
            )
        return iter(())

    chunks_df.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file_atomically(
    file_system: fs.FileSystem, root_path: str, path: str, chunks: Iterable[str]
) -> None:
    """Write a hidden temp file and rename it, so readers and retries never see a partial file."""
    if re.search(_UNSAFE_PATH_PATTERN, path):
        raise ValueError(f"{path!r} is not a path inside the landing folder")
    folder = posixpath.dirname(f"{root_path}/{path}")
    temp_path = f"{folder}/.{uuid.uuid4().hex}.writing"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())
    file_system.move(temp_path, f"{root_path}/{path}")
