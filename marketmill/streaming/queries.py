"""Run the streaming jobs to completion by replaying the input tables in several batches.

Each job writes its tables to ``output``, which defaults to a new path in the shared directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.times import period_number
from marketmill.operators.unions import union_by_source, union_all
from marketmill.providers import LANDED_PROVIDERS, Provider
from marketmill.session import run_concurrently, new_run_folder
from marketmill.sources.inputs import Inputs, input_path, read_input
from marketmill.sources.landing import restore_landing, with_layout_columns
from marketmill.sources.tables import StoredTable
from marketmill.streaming.loading import LoadRuns, load_landing
from marketmill.streaming.news import CoverageWindows
from marketmill.streaming.payments import RefundPairs, RunningTotals

BATCHES = 3


def _split_into_batches(files: DataFrame) -> list[DataFrame]:
    """Split the landing files into roughly equal batches by modification time."""
    files = files.withColumn("second", period_number(F.col("modified_at"), 1))
    bounds = files.approxQuantile(
        "second", [i / BATCHES for i in range(1, BATCHES)], 0.01
    )
    batch_index = sum(
        ((F.col("second") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    return [files.filter(batch_index == i) for i in range(BATCHES)]
