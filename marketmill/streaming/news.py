"""Streaming jobs over raw news searches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.entities.articles import article_entries
from marketmill.providers import NEWS
from marketmill.sources.tables import SPARED_GENERATIONS, MergedTable
from marketmill.streaming.job import StreamJob, drain_replay, first_arrivals


class CoverageWindows(StreamJob):
    """Maintain exact distinct article counts per company over sliding windows.

    The stream deduplicates articles per company and window, so counts are additive across batches.
    """

    LENGTH = timedelta(hours=24)
    SLIDE = timedelta(hours=6)
    providers = (NEWS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.counts = MergedTable(spark, f"{output}/counts", self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        length, slide = (
            f"{span.total_seconds()} seconds" for span in (self.LENGTH, self.SLIDE)
        )
        return first_arrivals(
            article_entries(stream)
            .filter("company IS NOT NULL")
            .select("company", "id", F.window("published_at", length, slide))
            .selectExpr("company", "id", "window.start AS window_start")
        )

    def write(self, batch: DataFrame, label: str) -> None:
        drain_replay(batch, self.counts.stored, label)
        self.counts.merge(batch.withColumn("articles", F.lit(1)), label)
        self.counts.stored.remove_superseded(SPARED_GENERATIONS)

    def result(self) -> DataFrame:
        window_end = (F.col("window_start") + F.lit(self.LENGTH)).alias("window_end")
        return self.counts.read().select(
            "company", "window_start", window_end, "articles"
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("company", "window_start").agg(
            F.sum("articles").alias("articles")
        )
