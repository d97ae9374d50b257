"""Publish the daily marts as tables, from records that are parsed only once.

ROOT/PROVIDER/records_PROVIDER     typed bars, transactions or news entries from every load
ROOT/marts/NAME                    the marts, published as ``marts.NAME``
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.articles import article_entries, current_mentions
from marketmill.entities.bars import closed_bars, compute_daily_closes, quote_records
from marketmill.entities.transactions import current_transactions, transaction_records
from marketmill.marts import accounts, companies, coverage, indicators, market, prices
from marketmill.operators.unions import union_all
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import NEWS, PAYMENTS, QUOTES, Provider
from marketmill.session import run_concurrently, materialize, repartition_scan
from marketmill.sources.catalog import Namespace
from marketmill.sources.tables import StoredTable

NAMESPACE = "marts"

# Per provider: a function that parses raw rows into records, and one that selects current records.
_ENTITY_BUILDERS = {
    QUOTES: (quote_records, closed_bars),
    PAYMENTS: (transaction_records, current_transactions),
    NEWS: (article_entries, current_mentions),
}


def build_marts(warehouse: Warehouse, watchlist_df: DataFrame) -> DataFrame:
    """Rebuild the marts, replacing each once it is fully written, and return their row counts.

    Only raw rows loaded since the last build are parsed. Current records are selected once and
    shared by all marts.
    """
    spark = warehouse.spark
    namespace = Namespace(spark, NAMESPACE, warehouse.root)
    bars_df, transactions_df, mentions_df = run_concurrently(
        spark, lambda provider: _current(warehouse, provider), _ENTITY_BUILDERS
    )
    closes_df = materialize(compute_daily_closes(bars_df))
    marts = {
        "daily_candles": prices.build_daily_candles(bars_df),
        "rolling_indicators": indicators.compute_rolling_indicators(closes_df),
        "top_movers": market.find_top_movers(closes_df),
        "cash_flow": accounts.compute_cash_flow(transactions_df),
        "daily_balances": accounts.compute_daily_balances(transactions_df),
        "daily_coverage": coverage.compute_daily_coverage(mentions_df),
        "company_daily": companies.build_daily_mart(
            closes_df, mentions_df, watchlist_df
        ),
    }
    audits = {"company_daily": companies.check_daily_mart}

    def publish_mart(name: str) -> DataFrame:
        stored_df = namespace.table(name).replace(marts[name], audit=audits.get(name))
        namespace.publish_table(name)
        return stored_df.agg(F.lit(name).alias("mart"), F.count("*").alias("row_count"))

    return union_all(run_concurrently(spark, publish_mart, marts))


def get_records_table(warehouse: Warehouse, provider: Provider) -> StoredTable:
    """Return the table of a provider's typed records."""
    return warehouse.namespace(provider).table(f"records_{provider.name}")


def sync_records_table(warehouse: Warehouse, provider: Provider) -> None:
    """Incrementally sync a provider's records table with its raw table."""
    raw_table = warehouse.raw(provider)
    to_records = _ENTITY_BUILDERS[provider][0]
    raw_table.publish()
    get_records_table(warehouse, provider).follow(
        raw_table.stored, lambda df: to_records(repartition_scan(df))
    )


def _current(warehouse: Warehouse, provider: Provider) -> DataFrame:
    sync_records_table(warehouse, provider)
    return materialize(
        _ENTITY_BUILDERS[provider][1](get_records_table(warehouse, provider).read())
    )
