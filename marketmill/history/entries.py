"""The news entries model, persisted as a table and refreshed incrementally from new loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions import forms
from marketmill.operators.unions import union_all
from marketmill.sources.tables import StoredTable
from marketmill.staging import news


class EntriesTable:
    """Incremental table of ``stg_news_entries`` rows, partitioned by published date."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path, partition_by=["published_date"])

    def processed_loads(self) -> list[str]:
        """Return the names of the processed loads, in refresh order."""
        return self.stored.labels()

    def refresh(
        self, raw_news: DataFrame, load: str, run_time: datetime | None = None
    ) -> None:
        """Append the entries in ``raw_news``, unless ``load`` has already been processed."""
        published_date = F.expr(forms.parse_feed_timestamp("published")).cast("date")
        entries = news.ENTRIES.build(raw_news, run_time).withColumn(
            "published_date", published_date
        )
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        self.stored.append(entries.hint("rebalance", "published_date"), load)

    def growth(self) -> DataFrame:
        """Count cumulative entries and articles, and new entries, by refresh and published date."""
        batches = self.stored.batches()
        entries = union_all(
            self.stored.read([batch]).withColumn("added_by", F.lit(batch.number))
            for batch in batches
        )
        refresh_numbers = F.sequence("added_by", F.lit(batches[-1].number))
        is_new = F.col("added_by") == F.col("refresh")
        return (
            entries.withColumn("refresh", F.explode(refresh_numbers))
            .groupBy("refresh", "published_date")
            .agg(
                F.count("*").alias("entries"),
                F.count_if(is_new).alias("added"),
                F.count_distinct("id").alias("articles"),
            )
        )
