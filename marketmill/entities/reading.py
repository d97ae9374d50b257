"""Read entities from the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketmill.entities import articles, bars, transactions
from marketmill.providers import NEWS, PAYMENTS, QUOTES, Provider
from marketmill.sources.inputs import Inputs, read_input, read_raw


@dataclass(frozen=True)
class EntityReader:
    """Builds lazy DataFrames over the raw tables in ``data`` as input for marts and models."""

    spark: SparkSession
    data: Inputs

    def quote_records(self, *values: str) -> DataFrame:
        """Return quote records across all loads, with the given value columns (default: all)."""
        return bars.quote_records(self._raw(QUOTES), values or bars.BAR_VALUE_COLUMNS)

    def bars(self, *values: str) -> DataFrame:
        """Return current bars with a valid close, plus any extra columns in ``values``."""
        return bars.closed_bars(self.quote_records("close", *values))

    def closes(self) -> DataFrame:
        """Return the close and daily return per ticker and day."""
        return bars.compute_daily_closes(self.quote_records("close"))

    def transaction_records(self) -> DataFrame:
        """Return transaction records across all loads."""
        return transactions.transaction_records(self._raw(PAYMENTS))

    def transactions(self) -> DataFrame:
        """Return the current version of each transaction."""
        return transactions.current_transactions(self.transaction_records())

    def article_entries(self) -> DataFrame:
        """Return news entries across all loads."""
        return articles.article_entries(self._raw(NEWS))

    def articles(self) -> DataFrame:
        """Return the current version of each article."""
        return articles.get_latest_articles(self.article_entries())

    def mentions(self) -> DataFrame:
        """Return the current entry for each (company, article) pair."""
        return articles.current_mentions(self.article_entries())

    def watchlist(self) -> DataFrame:
        """Return the tracked tickers and their companies."""
        return read_input(self.spark, self.data, "watchlist")

    def _raw(self, provider: Provider) -> DataFrame:
        return read_raw(self.spark, self.data, provider)
