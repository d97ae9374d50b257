"""Parquet tables with atomic, idempotent writes.

    TABLE/generation=00000001/batch=00000001/part-....parquet
    TABLE/generation=00000001/batch=00000002.LABEL/part-....parquet

Spark writes each batch to a hidden directory, and a single rename commits it. Readers see the
batches of the latest generation. Its files are never modified or deleted, so an interrupted job
leaves the previous state readable. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmill.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]
Audit = Callable[[DataFrame], None]

PENDING_FOLDER = "_pending"
SCHEMA_FILE = "_schema.json"
LABELS_FILE = "_labels.json"

# zstd stores JSON documents in about half the space of Spark's default codec, Snappy.
COMPRESSION = "zstd"

# Target file size for compaction, which only runs when files average under a quarter of this.
TARGET_FILE_BYTES = 128 << 20

# For streams: the batch count that triggers compaction, and old generations retained for readers.
TIDY_BATCHES, SPARED_GENERATIONS = 64, 2

# Directories created by this process. Cleanup never deletes any others.
_made: set[str] = set()


class Batch(NamedTuple):
    """A committed write. The optional label identifies the input it came from."""

    number: int
    label: str = ""

    @property
    def folder_name(self) -> str:
        return f"batch={self.number:08d}" + (f".{self.label}" if self.label else "")

    @classmethod
    def from_folder_name(cls, name: str) -> Batch:
        number, _, label = name.removeprefix("batch=").partition(".")
        return cls(int(number), label)


class Changes(NamedTuple):
    """Rows a consumer has not read yet. ``is_whole`` means the consumer needs a full refresh."""

    rows: DataFrame
    position: int
    is_whole: bool


class StoredTable:
    """A table that supports batch appends and full overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self._partition_by = list(partition_by)

    @property
    def location(self) -> str:
        """The URI of the current generation's directory."""
        return self._current().uri

    @property
    def generation(self) -> int:
        """The current generation number, incremented on every full rewrite."""
        names = self._root.names("generation=")
        return int(names[-1].removeprefix("generation=")) if names else 0

    def batches(self) -> list[Batch]:
        """Return the current generation's batches, oldest first."""
        return [
            Batch.from_folder_name(name) for name in self._current().names("batch=")
        ]

    def labels(self) -> list[str]:
        """Return the labels of all writes in the table, including compacted or rewritten ones."""
        current_dir = self._current()
        inherited = (
            json.loads(current_dir.read_note(LABELS_FILE))
            if current_dir.names(LABELS_FILE)
            else []
        )
        labels = inherited + [batch.label for batch in self.batches()]
        return [label for label in dict.fromkeys(labels) if label]

    def changes(self, position: int) -> Changes | None:
        """Return the changes after batch number ``position``, or None if no batch is newer."""
        batches = self.batches()
        unread = [batch for batch in batches if batch.number > position]
        return (
            Changes(self.read(unread), unread[-1].number, unread == batches)
            if unread
            else None
        )

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read a snapshot of the given batches (all by default), unaffected by later writes."""
        current_dir = self._current()
        batches = self.batches() if batches is None else batches
        return self._scan(current_dir, batches, self._schema(current_dir, batches))

    def schema(self) -> StructType:
        """Return the schema of the latest batch."""
        return self._schema(self._current(), self.batches())

    def append(
        self, df: DataFrame, label: str = "", audit: Audit | None = None
    ) -> None:
        """Append ``df``, unless the table already contains a write with this label.

        ``audit`` receives the written rows before they become visible to readers, and may
        raise to abort the commit.
        """
        if not label or label not in self.labels():
            self._add(df, Batch(self._last_number() + 1, label), audit)

    def replace(
        self, df: DataFrame, label: str = "", audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may read from this table."""
        self._start_generation(df, Batch(0, label), audit)
        return self.read()

    def rewrite(
        self, df: DataFrame, label: str = "", audit: Audit | None = None
    ) -> None:
        """Overwrite an incremental table, keeping its labels. Forces a full refresh downstream."""
        self._start_generation(
            df, Batch(self._last_number() + 1, label), audit, self.labels()
        )

    def compact(self) -> None:
        """Compact batches of small files into one. Up-to-date consumers need no refresh."""
        current_dir = self._current()
        batches = self.batches()
        if (
            len(batches) > 1
            and 4 * current_dir.size() < TARGET_FILE_BYTES * current_dir.file_count()
        ):
            compacted_df = self.read().coalesce(
                current_dir.size() // TARGET_FILE_BYTES + 1
            )
            self._start_generation(compacted_df, batches[-1], labels=self.labels())

    def follow(self, upstream: StoredTable, transform: Transform) -> None:
        """Sync this table with a row-wise ``transform`` of the incremental table ``upstream``.

        Each batch takes the number of the last upstream batch it covers, so only rows
        appended since the previous call are read.
        """
        if changes := upstream.changes(self._last_number()):
            commit = self._start_generation if changes.is_whole else self._add
            commit(transform(changes.rows), Batch(changes.position))

    def superseded(self) -> list[str]:
        """Return the URIs of uncommitted writes, followed by old generations, oldest first."""
        uncommitted = [
            f"{PENDING_FOLDER}/{name}" for name in (self._root / PENDING_FOLDER).names()
        ]
        names = uncommitted + self._root.names("generation=")[:-1]
        return [f"{self._root.uri}/{name}" for name in names]

    def remove_superseded(self, keep_last: int = 0) -> None:
        """Delete superseded directories created by this process, except the last ``keep_last``.

        Directories from other runs stay listed in ``superseded`` for the store's owner to delete.
        """
        for uri in self.superseded()[: -keep_last or None]:
            if uri in _made:
                folder = Folder(self.spark, uri)
                if all(f"{uri}/{name}" in _made for name in folder.names("batch=")):
                    folder.remove()

    def tidy(self) -> None:
        """Compact and clean up as needed to limit the file count of a frequently written table."""
        if len(self.batches()) >= TIDY_BATCHES:
            self.compact()
        self.remove_superseded(SPARED_GENERATIONS)

    def _last_number(self) -> int:
        return max((batch.number for batch in self.batches()), default=0)

    def _generation(self, number: int) -> Folder:
        return self._root / f"generation={number:08d}"

    def _current(self) -> Folder:
        return self._generation(self.generation)

    def _pending(self) -> Folder:
        pending_dir = self._root / f"{PENDING_FOLDER}/{uuid.uuid4().hex}"
        _made.add(pending_dir.uri)
        return pending_dir

    def _add(self, df: DataFrame, batch: Batch, audit: Audit | None = None) -> None:
        pending_dir = self._pending()
        current_dir = self._current()
        self._write(df, pending_dir, audit)
        if not current_dir.exists():
            current_dir.create()
            _made.add(current_dir.uri)
        pending_dir.rename(current_dir / batch.folder_name)
        _made.add(f"{current_dir.uri}/{batch.folder_name}")

    def _start_generation(
        self,
        df: DataFrame,
        batch: Batch,
        audit: Audit | None = None,
        labels: Sequence[str] = (),
    ) -> None:
        pending_dir = self._pending()
        generation_dir = self._generation(self.generation + 1)
        _made.add(f"{pending_dir.uri}/{batch.folder_name}")
        self._write(df, pending_dir / batch.folder_name, audit)
        if labels:
            pending_dir.write_note(LABELS_FILE, json.dumps(labels))
        pending_dir.rename(generation_dir)
        _made.update([generation_dir.uri, f"{generation_dir.uri}/{batch.folder_name}"])

    def _write(self, df: DataFrame, output_dir: Folder, audit: Audit | None) -> None:
        partition_cols = self._partition_by or None
        df.write.parquet(
            output_dir.uri, partitionBy=partition_cols, compression=COMPRESSION
        )
        output_dir.write_note(SCHEMA_FILE, df.schema.json())
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(output_dir.uri))

    def _schema(self, generation_dir: Folder, batches: Sequence[Batch]) -> StructType:
        if not batches:
            raise FileNotFoundError(f"nothing to read from {self._root.uri}")
        schema_json = generation_dir.read_note(
            f"{batches[-1].folder_name}/{SCHEMA_FILE}"
        )
        return StructType.fromJson(json.loads(schema_json))

    def _scan(
        self, generation_dir: Folder, batches: Sequence[Batch], schema: StructType
    ) -> DataFrame:
        paths = [f"{generation_dir.uri}/{batch.folder_name}" for batch in batches]
        reader = self.spark.read.schema(schema).option("basePath", generation_dir.uri)
        return reader.parquet(*paths).select(*schema.names)


class MergedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    ``combine`` reduces rows to one per key and must be associative and commutative,
    e.g. the latest row, a sum or a maximum.

    Changes are spread across all keys, so partitioning cannot avoid a full rewrite. Instead, they
    are appended as delta batches that ``read`` applies. Once the deltas exceed a fraction of the
    base size, the next merge compacts them, so amortized merge cost is proportional to batch size.
    """

    MAX_WAITING_SHARE = 0.1
    MAX_WAITING_BATCHES = 64

    def __init__(self, spark: SparkSession, path: str, combine: Transform):
        self.stored = StoredTable(spark, path)
        self._combine = combine

    def merge(self, changes_df: DataFrame, label: str = "") -> None:
        """Upsert a batch. Replaying the most recent merge with the same label is a no-op."""
        if label and label in self.stored.labels():
            return
        if self._rewrite_is_due():
            union_df = changes_df.unionByName(
                self.stored.read(), allowMissingColumns=True
            )
            self.stored.replace(self._combine(union_df), label)
        else:
            self.stored.append(self._combine(changes_df), label)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        batches = self.stored.batches()
        df = self.stored.read(batches)
        return self._combine(df) if len(batches) > 1 else df

    def _rewrite_is_due(self) -> bool:
        current_dir = Folder(self.stored.spark, self.stored.location)
        sizes = [
            (current_dir / batch.folder_name).size() for batch in self.stored.batches()
        ]
        base_size, *delta_sizes = sizes or [0]
        exceeds_size_limit = sum(delta_sizes) > self.MAX_WAITING_SHARE * base_size
        return exceeds_size_limit or len(delta_sizes) >= self.MAX_WAITING_BATCHES


def store(df: DataFrame, path: str, audit: Audit | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path).replace(df, audit=audit)
