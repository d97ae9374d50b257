"""Upserts that maintain one current row per bar, transaction and article.

Each stored row retains its load-order columns, so a batch can be merged without rereading
earlier raw rows. Merges are idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.entities.articles import article_entries
from marketmill.entities.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    current_bars,
    quote_records,
)
from marketmill.entities.loads import LOAD_ORDER
from marketmill.entities.transactions import (
    TRANSACTION_KEY,
    current_transactions,
    transaction_records,
)
from marketmill.providers import NEWS, PAYMENTS, QUOTES, Provider
from marketmill.session import repartition_scan
from marketmill.sources.tables import MergedTable, StoredTable, Transform
from marketmill.staging.quotes import IS_PRICED


@dataclass(frozen=True)
class Upsert:
    """Upsert definition: ``candidates`` parses raw rows and ``combine`` keeps one row per key."""

    provider: Provider
    candidates: Transform
    combine: Transform
    columns: Sequence[str]

    def merge(self, raw: DataFrame, path: str, label: str = "") -> None:
        """Merge a batch of raw rows into the table at ``path``."""
        MergedTable(raw.sparkSession, path, self.combine).merge(
            self._changes(raw), label
        )

    def catch_up(self, raw: StoredTable, path: str) -> None:
        """Merge rows added to ``raw`` since the last call, or fully refresh if it was rewritten."""
        target = StoredTable(raw.spark, path)
        if changes := raw.changes(max(map(int, target.labels()), default=0)):
            rows = repartition_scan(changes.rows)
            label = str(changes.position)
            if changes.is_whole:
                target.replace(self.combine(self._changes(rows)), label)
            else:
                self.merge(rows, path, label)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current rows of the table at ``path``."""
        return MergedTable(spark, path, self.combine).read().select(*self.columns)

    def path_in(self, warehouse_root: str) -> str:
        """Return the table's path under ``warehouse_root``."""
        return f"{warehouse_root}/current/{self.provider.name}"

    def _changes(self, raw: DataFrame) -> DataFrame:
        return self.candidates(raw).select(*dict.fromkeys([*self.columns, *LOAD_ORDER]))


_ARTICLE_VALUE_COLUMNS = ("title", "link", "publisher", "published_at")


def _build_article_candidates(raw: DataFrame) -> DataFrame:
    loaded_at = F.col("loaded_at")
    return article_entries(raw).withColumns(
        {"first_loaded": loaded_at, "last_loaded": loaded_at}
    )


def _merge_articles(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("id")
        .agg(
            F.max(F.struct(*LOAD_ORDER, *_ARTICLE_VALUE_COLUMNS)).alias("winner"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .select("id", "winner.*", "first_loaded", "last_loaded")
    )


BARS_UPSERT = Upsert(
    QUOTES,
    candidates=lambda raw: quote_records(raw).filter(IS_PRICED),
    combine=current_bars,
    columns=(*BAR_KEY, *BAR_VALUE_COLUMNS, "loaded_at"),
)

TRANSACTIONS_UPSERT = Upsert(
    PAYMENTS,
    candidates=transaction_records,
    combine=current_transactions,
    columns=(
        *TRANSACTION_KEY,
        "payer",
        "reference_id",
        "event_code",
        "status",
        "invoice_id",
        "initiated_at",
        "updated_at",
        "currency",
        "amount",
        "loaded_at",
    ),
)

ARTICLES_UPSERT = Upsert(
    NEWS,
    candidates=_build_article_candidates,
    combine=_merge_articles,
    columns=("id", *_ARTICLE_VALUE_COLUMNS, "first_loaded", "last_loaded"),
)
