"""Cash flow, balance and payer metrics per account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.entities.transactions import (
    STATUS_PENDING,
    STATUS_REVERSED,
    STATUS_SETTLED,
    TRANSACTION_KEY,
    is_payment,
    is_settled,
    local_transaction_month,
)
from marketmill.functions.forms import MONEY_TOTAL_TYPE
from marketmill.functions.sketches import distinct_sketch
from marketmill.operators.ranking import get_latest_per_key
from marketmill.operators.sequences import forward_fill_days
from marketmill.session import materialize

ACCOUNT_CURRENCY = ("account_number", "currency")
REPORTING_CURRENCY = "USD"

# Approximate quantiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_cash_flow(transactions: DataFrame) -> DataFrame:
    """Aggregate cash flow per currency, account and month, with account and currency subtotals."""
    amount = F.col("amount").cast(MONEY_TOTAL_TYPE)
    grouping_sets = [
        ["currency", "account_number", "month"],
        ["currency", "account_number"],
        ["currency"],
    ]
    totals = (
        _filter_cash_movements(transactions)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("transactions"),
            F.sum(F.greatest(amount, F.lit(0))).alias("inflow"),
            F.sum(F.least(amount, F.lit(0))).alias("outflow"),
            F.sum(amount).alias("net"),
        )
    )
    return totals.select(_grouping_level(without_either="currency"), "*")


def compute_converted_cash_flow(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate cash flow in USD per account and month, with account subtotals and a grand total.

    Each amount is converted at the last published positive rate for its day and rounded to cents.
    Days without a rate fall back to the latest earlier one (``carried``). Amounts with no such
    rate are counted as ``unconverted``.
    """
    valid_rates = rates.filter(
        (F.col("usd_rate") > 0) & (F.col("currency") != REPORTING_CURRENCY)
    )
    daily_rates = get_latest_per_key(
        valid_rates, ["currency", "rate_date"], ["published_at", "usd_rate"]
    )
    filled_rates = materialize(
        forward_fill_days(daily_rates, ["currency"], "rate_date", "day")
    )
    last_rate_dates = filled_rates.groupBy("currency").agg(
        F.max("day").alias("last_day")
    )

    converted = F.round(F.col("amount") * F.col("usd_rate"), 2)
    usd_amount = F.when(
        F.col("currency") == REPORTING_CURRENCY, F.col("amount")
    ).otherwise(converted)
    inflow, outflow = (
        F.sum(clamp(usd_amount.cast(MONEY_TOTAL_TYPE), F.lit(0)))
        for clamp in (F.greatest, F.least)
    )
    totals = (
        _filter_cash_movements(transactions)
        .join(last_rate_dates, "currency", "left")
        .withColumn("day", F.least("initiated_on", "last_day"))
        .join(filled_rates, ["currency", "day"], "left")
        .rollup("account_number", "month")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(usd_amount.isNull()).alias("unconverted"),
            F.count_if(F.col("rate_date") < F.col("initiated_on")).alias("carried"),
            inflow.alias("inflow"),
            outflow.alias("outflow"),
            F.sum(F.zeroifnull(usd_amount).cast(MONEY_TOTAL_TYPE)).alias("net"),
        )
    )
    return totals.select(_grouping_level(without_either="all"), "*")


def compute_daily_balances(transactions: DataFrame) -> DataFrame:
    """Return closing balances per account, currency and UTC day, forward-filling inactive days."""
    with_balance = transactions.dropna(
        subset=["initiated_at", "balance_currency", "ending_balance"]
    )
    sort_key = F.struct("initiated_at", "transaction_id")
    active_days = with_balance.groupBy(
        "account_number",
        F.col("balance_currency").alias("currency"),
        F.col("initiated_at").cast("date").alias("day"),
    ).agg(
        F.max_by("ending_balance", sort_key).alias("closing_balance"),
        F.count("*").alias("transactions"),
    )
    return forward_fill_days(
        active_days, ACCOUNT_CURRENCY, "day", "balance_date"
    ).selectExpr(
        *ACCOUNT_CURRENCY,
        "balance_date",
        "closing_balance",
        "IF(day = balance_date, transactions, 0) AS transactions",
    )


def compute_pending_aging(transactions: DataFrame, run_date: date) -> DataFrame:
    """Summarize pending transactions per account and currency, including the age of the oldest."""
    initiated_at = F.col("initiated_at")
    return (
        transactions.filter(F.col("status") == STATUS_PENDING)
        .groupBy(*ACCOUNT_CURRENCY)
        .agg(
            F.count("*").alias("pending"),
            F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("pending_amount"),
            F.min_by(
                "transaction_id",
                F.struct(initiated_at.isNull(), initiated_at, "transaction_id"),
            ).alias("oldest_id"),
            F.datediff(F.lit(run_date), F.min(initiated_at).cast("date")).alias(
                "oldest_age_days"
            ),
        )
    )


def compute_settlement_times(records: DataFrame) -> DataFrame:
    """Aggregate the seconds that transactions spent pending, per account and ``outcome``.

    Only transactions first reported as pending are included. The duration runs from that record
    to the first one with another status, using the provider's timestamps.
    """
    is_pending = F.col("status") == STATUS_PENDING
    updated_at = F.col("updated_at")
    pending_seconds = (F.col("decided.updated_at") - F.col("pending_since")).cast(
        "long"
    )
    return (
        records.dropna(subset=["transaction_id", "updated_at"])
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min(F.when(is_pending, updated_at)).alias("pending_since"),
            F.min(F.when(~is_pending, F.struct(updated_at, "status"))).alias("decided"),
        )
        .filter(pending_seconds >= 0)
        .groupBy("account_number", F.col("decided.status").alias("outcome"))
        .agg(
            F.count("*").alias("transactions"),
            F.avg(pending_seconds).alias("mean_seconds"),
            F.max(pending_seconds).alias("max_seconds"),
        )
    )


def compute_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of settled payments per currency and month, using a mergeable sketch."""
    payments = transactions.filter(is_payment() & is_settled() & (F.col("amount") > 0))
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        payments.dropna(subset=["currency", "initiated_on"])
        .groupBy("currency", local_transaction_month().alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.min("amount").alias("min_amount"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
            F.max("amount").alias("max_amount"),
        )
    )


def compute_payer_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute monthly payer retention per account, with cohorts defined by first payment month."""
    cohort_window = Window.partitionBy("account_number", "cohort_month").orderBy(
        "months_since"
    )
    return (
        transactions.filter(is_payment() & is_settled())
        .dropna(subset=["payer", "initiated_on"])
        .groupBy("account_number", "payer")
        # The set size is bounded by the number of months, regardless of payment volume.
        .agg(F.collect_set(local_transaction_month()).alias("months"))
        .selectExpr(
            "*", "array_min(months) AS cohort_month", "explode(months) AS month"
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("account_number", "cohort_month", "months_since")
        .agg(F.count("*").alias("payers"))
        .withColumn("cohort_size", F.first("payers").over(cohort_window))
        .withColumn("retention", F.col("payers") / F.col("cohort_size"))
    )


def build_daily_payer_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of distinct payers per account and local ``day``."""
    return (
        records.dropna(subset=["payer", "initiated_on"])
        .groupBy("account_number", F.col("initiated_on").alias("day"))
        .agg(distinct_sketch("payer").alias("payers"))
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Return estimated payers and exact active days per account, month, account-month and overall."""
    # Store each month's active days as a bitmask, so they can be merged like the sketches.
    monthly_sketches = (
        sketches.withColumn("month", F.trunc("day", "month"))
        .groupingSets(
            [["account_number", "month"], ["month"]], "account_number", "month"
        )
        .agg(
            F.bit_or(F.expr("shiftleft(1L, dayofmonth(day))")).alias("days"),
            F.hll_union_agg("payers").alias("payers"),
        )
    )
    totals = monthly_sketches.groupingSets(
        [["account_number", "month"], ["account_number"]], "account_number", "month"
    ).agg(
        F.sum(F.bit_count("days")).alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers_estimate"),
    )
    return totals.select(_grouping_level(without_either="all"), "*")


def _filter_cash_movements(transactions: DataFrame) -> DataFrame:
    """Keep settled or reversed transactions with a date, currency and amount, and add ``month``."""
    return (
        transactions.filter(F.col("status").isin(STATUS_SETTLED, STATUS_REVERSED))
        .dropna(subset=["initiated_on", "currency", "amount"])
        .withColumn("month", local_transaction_month())
    )


def _grouping_level(without_either: str) -> Column:
    has_account = F.isnotnull("account_number")
    has_month = F.isnotnull("month")
    return (
        F.when(has_account & has_month, "account_month")
        .when(has_account, "account")
        .when(has_month, "month")
        .otherwise(without_either)
        .alias("level")
    )
