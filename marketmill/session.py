"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import get_ident
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketmill.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Required for correct results: a duplicate JSON key resolves to its last value.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsed documents are read in full, so shredding slows down both writes and reads.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Late rows are never dropped, so streaming state is unbounded: keep it on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20

# The (path, calling thread ID) of each folder written by `materialize` in this process.
_steps: list[tuple[str, int]] = []

# Serialize the few functions that run in Python workers with their tasks,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def build_session(
    name: str = "marketmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session in UTC. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Full plan descriptions and per-expression call site capture slow down short jobs.
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Readers and parsers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (PREFERRED_SETTINGS | _get_parallelism_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a folder that lasts as long as it.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="marketmill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = f"marketmill-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark)}/{app_folder}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so the result survives executor loss.

    This truncates the lineage and gives the planner accurate size statistics, so a later join
    broadcasts the result only if it is actually small.
    """
    path = new_run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    _steps.append((path, get_ident()))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute()``, then delete the intermediate steps it wrote."""
    existing_steps = set(_steps)
    df = compute()
    intermediate_steps = [
        step for step in set(_steps) - existing_steps if step[1] == get_ident()
    ]
    result = materialize(df)
    for step in intermediate_steps:
        _steps.remove(step)
        Folder(spark, step[0]).remove()
    return result


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``batch`` for the duration of the block, so the planner knows its size."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def remove_materialized_steps(spark: SparkSession) -> None:
    """Delete this process's ``materialize`` output. Call only when no result depends on it."""
    while _steps:
        Folder(spark, _steps.pop()[0]).remove()


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its splits would use at most half of them.

    JSON compresses so well that a few splits can take minutes to parse. Small files inflate the
    split count while adding little work, so the scan's size in bytes is checked too. A large
    table already has enough splits and is never shuffled here.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    has_few_splits = (
        2 * (size_bytes // MIN_SPLIT_BYTES) <= cores
        or 2 * scan.rdd.getNumPartitions() <= cores
    )
    return scan.repartition(cores) if has_few_splits else scan


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent jobs concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _get_parallelism_settings(spark: SparkSession) -> dict[str, int]:
    cores = spark.sparkContext.defaultParallelism
    # Spark defaults to one listing task per folder, and the landing folder has a subfolder per key.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(2 * cores, 16)
    }
    # AQE cannot coalesce a stream's 200 shuffle partitions, which is slow on a single machine.
    return settings | (
        {"spark.sql.shuffle.partitions": cores} if _is_local(spark) else {}
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
