"""Entry points that build the data marts from the input tables.

Persisted marts are written to ``output``, which defaults to a new directory in the shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketmill.defaults import RUN_TIME
from marketmill.entities.reading import EntityReader
from marketmill.functions.times import to_naive_utc
from marketmill.marts import (
    accounts,
    companies,
    coverage,
    indicators,
    market,
    portfolios,
    prices,
    reconciliation,
    stories,
)
from marketmill.session import materialize, new_run_folder
from marketmill.sources.inputs import Inputs, read_input
from marketmill.sources.tables import store


def quotes_daily_candles(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write and return OHLCV candles and the average price per ticker and day."""
    candles = prices.build_daily_candles(
        EntityReader(spark, data).bars("open", "high", "low", "volume")
    )
    return store(candles, output or new_run_folder(spark, "daily_candles"))


def quotes_corporate_actions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return dividends and splits, including those on unpriced records that staging drops."""
    return prices.extract_corporate_actions(EntityReader(spark, data).quote_records())


def quotes_adjusted_closes(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return daily closes back-adjusted for splits and dividends."""
    records = EntityReader(spark, data).quote_records(
        "close", "dividends", "stock_splits"
    )
    return prices.compute_adjusted_closes(records)


def quotes_momentum_backtest(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write the weekly momentum holdings and backtest them against holding all tickers."""
    positions = materialize(
        portfolios.compute_momentum_positions(quotes_adjusted_closes(spark, data))
    )
    store(
        positions.filter("held").drop("held"),
        output or new_run_folder(spark, "holdings"),
    )
    return portfolios.backtest(positions)


def quotes_unexplained_jumps(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return jumps in adjusted prices, which suggest a missing or misreported split."""
    return prices.find_unexplained_jumps(quotes_adjusted_closes(spark, data))


def quotes_filled_calendar(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return a close for every ticker and weekday, forward-filling any gaps."""
    return prices.forward_fill_closes(EntityReader(spark, data).closes())


def quotes_rolling_indicators(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute daily returns with the 20-day moving average price and volatility."""
    return indicators.compute_rolling_indicators(EntityReader(spark, data).closes())


def quotes_macd(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute exponential moving averages and the MACD signal for every bar."""
    return indicators.compute_macd(EntityReader(spark, data).bars())


def quotes_max_drawdown(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery."""
    return indicators.compute_max_drawdown(EntityReader(spark, data).bars())


def quotes_top_movers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the top ten gainers and losers per day."""
    return market.find_top_movers(EntityReader(spark, data).closes())


def quotes_market_beta(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each ticker's beta and correlation against the median of all tickers."""
    return market.compute_market_beta(EntityReader(spark, data).closes())


def quotes_correlated_pairs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return ticker pairs with highly correlated daily returns."""
    return market.find_correlated_pairs(EntityReader(spark, data).closes())


def payments_cash_flow(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write and return inflows and outflows per account, month and currency, with subtotals."""
    totals = accounts.compute_cash_flow(EntityReader(spark, data).transactions())
    return store(totals, output or new_run_folder(spark, "cash_flow"))


def payments_cash_flow_converted(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write and return inflows and outflows per account and month, in dollars at daily rates."""
    rates = read_input(spark, data, "exchange_rates")
    totals = accounts.compute_converted_cash_flow(
        EntityReader(spark, data).transactions(), rates
    )
    return store(totals, output or new_run_folder(spark, "converted_cash_flow"))


def payments_daily_balances(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the daily closing balance per account and currency."""
    return accounts.compute_daily_balances(EntityReader(spark, data).transactions())


def payments_pending_aging(
    spark: SparkSession, data: Inputs, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each account's pending amount and the age of its oldest pending transaction."""
    return accounts.compute_pending_aging(
        EntityReader(spark, data).transactions(), to_naive_utc(run_time).date()
    )


def payments_settlement_times(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the outcomes and settlement times of each account's pending transactions."""
    return accounts.compute_settlement_times(
        EntityReader(spark, data).transaction_records()
    )


def payments_amount_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per currency and month."""
    return accounts.compute_amount_quantiles(EntityReader(spark, data).transactions())


def payments_payer_cohorts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute retention for each monthly cohort of new payers."""
    return accounts.compute_payer_cohorts(EntityReader(spark, data).transactions())


def payments_distinct_payers(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write payer sketches per account and day, and use them to estimate distinct payer counts."""
    sketches = accounts.build_daily_payer_sketches(
        EntityReader(spark, data).transaction_records()
    )
    return accounts.estimate_distinct_payers(
        store(sketches, output or new_run_folder(spark, "payer_sketches"))
    )


def payments_balance_breaks(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return transactions whose reported balance does not reconcile with the previous balance."""
    return reconciliation.find_balance_breaks(EntityReader(spark, data).transactions())


def payments_refund_matching(spark: SparkSession, data: Inputs) -> DataFrame:
    """Match refunds to payments and classify them as partial, full, excess or orphan."""
    return reconciliation.match_refunds(EntityReader(spark, data).transactions())


def payments_duplicate_charges(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return duplicate charges for invoices that the payer had already paid."""
    return reconciliation.find_duplicate_charges(
        EntityReader(spark, data).transactions()
    )


def payments_amount_outliers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return payments that are unusually large for their account."""
    return reconciliation.find_amount_outliers(EntityReader(spark, data).transactions())


def payments_reference_chains(spark: SparkSession, data: Inputs) -> DataFrame:
    """Resolve each transaction to the root of its chain of refunds or renewals."""
    return reconciliation.resolve_reference_chains(
        EntityReader(spark, data).transactions()
    )


def news_daily_coverage(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count articles and publishers per company and day, with the surge over the prior week."""
    return coverage.compute_daily_coverage(EntityReader(spark, data).mentions())


def news_publisher_share(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the top five publishers per company by article count."""
    return coverage.compute_publisher_share(EntityReader(spark, data).mentions())


def news_co_mentions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return pairs of companies whose search results share articles."""
    return coverage.compute_co_mentions(EntityReader(spark, data).article_entries())


def news_company_keywords(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the ten most distinctive title keywords per company."""
    return coverage.extract_company_keywords(EntityReader(spark, data).mentions())


def news_frequent_terms(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the terms that appear in at least 2% of each week's titles."""
    return coverage.find_frequent_terms(EntityReader(spark, data).articles())


def news_sub_articles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each article's related coverage, joined to the loaded articles."""
    return stories.extract_related_coverage(EntityReader(spark, data).articles())


def news_syndicated_headlines(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return headlines shared by multiple publishers, with the first publisher of each."""
    return stories.find_syndicated_headlines(EntityReader(spark, data).articles())


def news_story_clusters(spark: SparkSession, data: Inputs) -> DataFrame:
    """Cluster articles into stories based on their related coverage."""
    return stories.cluster_stories(EntityReader(spark, data).articles())


def news_publisher_rank(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rank publishers by PageRank over their related-coverage links."""
    return stories.rank_publishers(EntityReader(spark, data).articles())


def company_daily_mart(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write, validate and return closes, returns and article counts per listed ticker and day."""
    reader = EntityReader(spark, data)
    mart = companies.build_daily_mart(
        reader.closes(), reader.mentions(), reader.watchlist()
    )
    return store(
        mart,
        output or new_run_folder(spark, "company_daily"),
        companies.check_daily_mart,
    )


def news_price_reaction(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the price change of a company's tickers around each article that mentions it."""
    reader = EntityReader(spark, data)
    return companies.compute_price_reaction(
        reader.bars(), reader.mentions(), reader.watchlist()
    )
