"""Raw tables with all-string schemas and exactly-once document ingestion."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.keys import surrogate_key, table_checksum
from marketmill.functions.times import stamp
from marketmill.providers import Provider
from marketmill.session import materialize
from marketmill.sources.catalog import TableDescription, Namespace
from marketmill.sources.landing import list_landing, with_file_text
from marketmill.sources.tables import Audit

# Row-level provenance. The load history is written together with the rows themselves,
# so the two stay consistent if a load is interrupted.
PROVENANCE_COLUMNS = ("_logical_date", "_origin", "_version", "_checksum")

# Each task reads about TASK_BYTES, with every file counted as at least FILE_COST_BYTES.
TASK_BYTES, FILE_COST_BYTES = 256 << 20, 64 << 10

COLUMN_DESCRIPTIONS = {
    "raw_value": "The document exactly as the provider sent it, whether or not it is valid JSON.",
    "_ticker": "The ticker that was asked for, which the document itself does not name.",
    "_loaded_at": "When the row was loaded, as text in UTC.",
    "_logical_date": "The day that the loading run was for; null in rows from a dump.",
    "_origin": "The landed file or the run that the row came from.",
    "_version": "The length and modification time that the landed file had.",
    "_checksum": "The MD5 of the text as it was loaded.",
}

logger = logging.getLogger(__name__)


class RawTable:
    """A provider's raw table: one row per document load, with every column stored as a string.

    ``passed`` completes the load history with inputs that have no row in the raw table:
    files rewritten with identical content, and loads superseded by a correction.
    """

    def __init__(self, namespace: Namespace, provider: Provider):
        self.provider = provider
        self.stored = namespace.table(provider.raw_table)
        self.passed = namespace.table(f"passed_{provider.name}_inputs")
        self.unread_files = namespace.table(f"unread_{provider.name}_files")
        self._namespace = namespace
        self._columns = (*provider.raw_columns, *PROVENANCE_COLUMNS)

    def read(self) -> DataFrame:
        """Return all rows with their provenance, or an empty DataFrame before the first load."""
        if self.stored.batches():
            return self.stored.read()
        return self._as_texts(self.stored.spark.range(0)).limit(0)

    def publish(self) -> None:
        """Point the catalog at the current data, creating an empty table before the first load."""
        if not self.stored.batches():
            self.stored.append(self.read())
        description = f"One row per load of one {self.provider.name} document, with every column as text."
        table_name = self.provider.raw_table
        self._namespace.publish_table(
            table_name, TableDescription(description, COLUMN_DESCRIPTIONS)
        )

    def adopt(
        self,
        dump_df: DataFrame,
        expected_rows: int | None = None,
        label: str | None = None,
    ) -> None:
        """Append an external dump, unless it has already been imported.

        A dump is identified by its ``label`` or, without one, by an order-independent checksum.
        It is not published if the written row count differs from the expected or source count.
        """
        dump_df = dump_df.select(*self.provider.raw_columns)
        if label is None:
            source_rows, checksum = dump_df.agg(
                F.count("*"), F.expr(table_checksum(*dump_df.columns))
            ).first()
            label = f"dump-{checksum}"
            expected_rows = source_rows if expected_rows is None else expected_rows

        def validate_row_count(written_df: DataFrame) -> None:
            if (
                expected_rows is not None
                and (actual_rows := written_df.count()) != expected_rows
            ):
                table_name = self.provider.raw_table
                raise ValueError(
                    f"{actual_rows} of {expected_rows} rows arrived in {table_name}"
                )

        self._append(dump_df, label, validate_row_count)

    def load_files(
        self, landing_dir: str, run_time: datetime, dates: Sequence[date] | None = None
    ) -> None:
        """Append new landed files, optionally filtered by logical date.

        A file is skipped if identical content was already loaded from its path, and is not opened
        at all if it has not been modified since. Unreadable files are recorded in
        ``unread_files`` and retried on the next load.
        """
        files_df = list_landing(self.stored.spark, landing_dir, self.provider, dates)
        self._load(files_df, run_time, dates, must_open=False)

    def load_arrivals(self, files_df: DataFrame, run_time: datetime) -> None:
        """Like ``load_files``, but for a micro-batch from ``watch_landing``.

        A stream sees each file only once, so a file that cannot be opened fails the batch.
        """
        # Without coalescing, Spark would assign only 32 file names to each task.
        files_df = files_df.coalesce(self.stored.spark.sparkContext.defaultParallelism)
        date_range = files_df.agg(F.min("logical_date"), F.max("logical_date")).first()
        if all(date_range):
            self._load(files_df, run_time, date_range, must_open=True)

    def load_responses(
        self,
        responses_df: DataFrame,
        run_time: datetime,
        dates: Sequence[date] | None = None,
    ) -> None:
        """Append response bodies (``run_date``, ``response_text``), including duplicates.

        Bodies that an earlier call appended for the same run date are skipped. If the responses'
        run ``dates`` are given, only that date range of the table is checked for them.
        """
        documents_df = responses_df.select(
            F.nullif("response_text", F.lit("")).alias("raw_value"),
            F.col("run_date").alias("_logical_date"),
            F.concat(F.lit("response/"), F.col("run_date").cast("string")).alias(
                "_origin"
            ),
        )
        history_df = self._loaded(dates)
        new_df = _with_load_metadata(documents_df, run_time).join(
            history_df, ["_origin", "_checksum"], "left_anti"
        )
        # Rebalance so that many small inputs are written as a few well-sized files.
        self._append(new_df.hint("rebalance"))

    def rewrite(
        self, df: DataFrame, label: str = "", audit: Audit | None = None
    ) -> None:
        """Overwrite the table with ``df``, which forces a full rebuild of everything downstream."""
        self.stored.rewrite(self._as_texts(df), label, audit)
        self.publish()

    def _load(
        self,
        files_df: DataFrame,
        run_time: datetime,
        dates: Sequence[date] | None,
        must_open: bool,
    ) -> None:
        history = self._loaded(dates).groupBy(F.col("_origin").alias("file_path"))
        history = history.agg(
            *(F.collect_set(name).alias(f"{name}s") for name in PROVENANCE_COLUMNS[2:])
        )
        pending_df = materialize(
            files_df.join(history, "file_path", "left").filter(
                "NOT array_contains(_versions, version) <=> true"
            )
        )
        read_cost = F.sum(F.greatest("length", F.lit(FILE_COST_BYTES)))
        file_count, cost_bytes = pending_df.agg(
            F.count("*"), F.zeroifnull(read_cost)
        ).first()
        num_cores = self.stored.spark.sparkContext.defaultParallelism
        num_partitions = max(
            cost_bytes // TASK_BYTES,
            min(num_cores, cost_bytes // (16 * FILE_COST_BYTES)),
            1,
        )

        def read_documents(listing_df: DataFrame) -> DataFrame:
            documents_df = with_file_text(
                listing_df.repartition(num_partitions, "file_path"), must_open
            ).withColumnsRenamed(
                {
                    "file_text": "raw_value",
                    "logical_date": "_logical_date",
                    "file_path": "_origin",
                    "version": "_version",
                    **{"file_key": column for column in self.provider.key_columns},
                }
            )
            is_duplicate = F.expr("array_contains(_checksums, _checksum) <=> true")
            return _with_load_metadata(documents_df, run_time).withColumn(
                "is_known", is_duplicate
            )

        self._append(
            read_documents(pending_df).filter("raw_value IS NOT NULL AND NOT is_known")
        )
        loaded_df = self.stored.read(self.stored.batches()[-1:]).selectExpr(
            "_origin AS file_path"
        )
        if loaded_df.count() < file_count:
            self._note_skipped(
                read_documents(pending_df.join(loaded_df, "file_path", "left_anti"))
            )

    def _note_skipped(self, skipped_df: DataFrame) -> None:
        """Record unchanged files and report unreadable ones."""
        skipped_df = materialize(
            skipped_df.withColumn("is_unread", F.isnull("raw_value")).drop("raw_value")
        )
        self.passed.append(
            self._as_texts(skipped_df.filter("is_known")).select(*PROVENANCE_COLUMNS)
        )
        unreadable_df = skipped_df.filter("is_unread").selectExpr(
            "_origin AS file_path", "length", "_loaded_at AS reported_at"
        )
        if not unreadable_df.isEmpty():
            self.unread_files.append(unreadable_df)
            logger.warning(
                "landed files could not be read, see %s", self.unread_files.location
            )

    def _loaded(self, dates: Sequence[date] | None) -> DataFrame:
        history_df = self.read().select(*PROVENANCE_COLUMNS)
        if self.passed.batches():
            history_df = history_df.unionByName(self.passed.read())
        if dates:
            history_df = history_df.filter(
                F.col("_logical_date").between(str(min(dates)), str(max(dates)))
            )
        return history_df.filter("_origin IS NOT NULL")

    def _append(
        self, df: DataFrame, label: str = "", audit: Audit | None = None
    ) -> None:
        self.stored.append(self._as_texts(df), label, audit)
        self.publish()

    def _as_texts(self, df: DataFrame) -> DataFrame:
        input_columns = df.columns
        cast_exprs = [
            f"string({name if name in input_columns else 'NULL'}) AS {name}"
            for name in self._columns
        ]
        return df.selectExpr(*cast_exprs)


def _with_load_metadata(documents_df: DataFrame, run_time: datetime) -> DataFrame:
    return documents_df.withColumns(
        {
            "_loaded_at": F.lit(stamp(run_time)),
            "_checksum": F.expr(surrogate_key("raw_value")),
        }
    )
