"""Stream landing files into raw tables and monitor ingestion runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.entities.loads import parse_load_time
from marketmill.functions.documents import is_valid_json
from marketmill.functions.times import period_number
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import LANDED_PROVIDERS, PROVIDERS
from marketmill.session import computed
from marketmill.sources.landing import watch_landing
from marketmill.sources.raw import RawTable
from marketmill.sources.tables import StoredTable
from marketmill.streaming.job import StreamJob


def load_landing(
    warehouse: Warehouse, landing_dir: str, interval: str | None = None
) -> None:
    """Load the files added to ``landing_dir`` since the last call.

    If ``interval`` is set, keep polling for new files until one of the loaders fails.
    """
    spark, queries = warehouse.spark, []
    try:
        for provider in LANDED_PROVIDERS:
            state_dir = f"{warehouse.root}/streams/{provider.name}_landing"
            extend_views = partial(warehouse.extend_views, provider)
            loader = LandingLoader(
                spark, state_dir, warehouse.raw(provider), extend_views
            )
            queries.append(
                loader.start(watch_landing(spark, landing_dir, provider), interval)
            )
        # Poll each query in turn so a failure is raised even while another is still running.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


class LandingLoader(StreamJob):
    """Append ``watch_landing`` files to their raw table, skipping those already loaded by any job.

    ``seen`` tracks the files this loader has processed so that it never reprocesses them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        raw: RawTable,
        after_load: Callable = lambda: None,
    ):
        super().__init__(spark, output)
        self.raw = raw
        self.seen = StoredTable(spark, f"{output}/seen")
        self._after_load = after_load

    def write(self, batch: DataFrame, label: str) -> None:
        if self.seen.batches():
            batch = batch.join(self.seen.read(), "file_path", "left_anti")
        with computed(
            batch.coalesce(self.spark.sparkContext.defaultParallelism)
        ) as new_files:
            if not new_files.isEmpty():
                # Mark files as seen only after loading them, so an interruption loses no data.
                self.seen.append(new_files, audit=self._load)
                self.seen.tidy()

    def result(self) -> DataFrame:
        return self.raw.read()

    def _load(self, new_files: DataFrame) -> None:
        self.raw.load_arrivals(new_files, datetime.now(timezone.utc))
        self._after_load()


class LoadRuns(StreamJob):
    """Sessionize raw rows into load runs per ``source`` and count null and invalid documents.

    A run continues while consecutive rows are at most ``GAP`` apart. Rows in the same ``GAP``-sized
    time bucket always share a run, so the state holds one aggregate per source and bucket. State
    size is bounded by the time range, and a high-volume source is spread across all partitions.
    """

    GAP = timedelta(minutes=30)
    COUNTS = ("documents", "null_documents", "invalid_documents")
    providers = PROVIDERS
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.runs = StoredTable(spark, f"{output}/runs")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_null = F.isnull("raw_value")
        conditions = (
            F.lit(True),
            is_null,
            ~is_null & ~F.expr(is_valid_json("raw_value")),
        )
        period = period_number(F.col("loaded_at"), int(self.GAP.total_seconds()))
        return (
            stream.withColumn("loaded_at", parse_load_time())
            .filter("loaded_at IS NOT NULL")
            .groupBy("source", period.alias("period"))
            .agg(
                F.min("loaded_at").alias("first"),
                F.max("loaded_at").alias("last"),
                *[
                    F.count_if(cond).alias(name)
                    for name, cond in zip(self.COUNTS, conditions)
                ],
            )
        )

    def write(self, batch: DataFrame, label: str) -> None:
        source_window = Window.partitionBy("source").orderBy("period")
        gap = F.col("first") - F.lag("last").over(source_window)
        runs = (
            batch.withColumn("after_pause", gap > F.lit(self.GAP))
            .withColumn("run", F.count_if("after_pause").over(source_window))
            .groupBy("source", "run")
            .agg(
                F.min("first").alias("run_start"),
                F.max("last").alias("run_end"),
                *[F.sum(name).alias(name) for name in self.COUNTS],
            )
        )
        self.runs.replace(runs.drop("run"), label)
        self.runs.tidy()

    def result(self) -> DataFrame:
        return self.runs.read()
