"""Transaction reconciliation, anomaly detection and reference resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.transactions import (
    REFUND_EVENT_CODE,
    TRANSACTION_KEY,
    is_payment,
    is_settled,
    referenced_transaction_id,
)
from marketmill.functions.forms import MONEY_TOTAL_TYPE
from marketmill.marts.accounts import ACCOUNT_CURRENCY
from marketmill.operators.graphs import find_roots
from marketmill.operators.joins import null_safe_join
from marketmill.operators.quantiles import rank_values, value_at
from marketmill.operators.sequences import with_previous
from marketmill.session import materialize

MIN_PAYMENTS = 20


def find_balance_breaks(transactions: DataFrame) -> DataFrame:
    """Return transactions whose balance differs from the previous balance plus their amount.

    A break indicates a missing page of transactions or a data error.
    """
    ledger = transactions.filter("currency = balance_currency").dropna(
        subset=["initiated_at", "amount", "ending_balance"]
    )
    return (
        with_previous(
            ledger,
            ACCOUNT_CURRENCY,
            "initiated_at",
            columns=["transaction_id", "ending_balance"],
            ties=["transaction_id"],
        )
        .withColumn("expected", F.col("previous.ending_balance") + F.col("amount"))
        .filter("ending_balance <> expected")
        .selectExpr(
            *TRANSACTION_KEY,
            "currency",
            "initiated_at",
            "previous.transaction_id AS previous_id",
            "ending_balance",
            f"CAST(expected AS {MONEY_TOTAL_TYPE}) AS expected_balance",
            f"CAST(ending_balance - expected AS {MONEY_TOTAL_TYPE}) AS difference",
        )
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Compare the total refunded with the amount paid for each refunded payment.

    Every transaction is keyed by its own ID, and refunds also by the ID they reference,
    so matching takes a single aggregation.
    """
    is_refund = (F.col("event_code") == REFUND_EVENT_CODE) & is_settled()
    ids_by_role = {
        "itself": F.col("transaction_id"),
        "refund": F.when(is_refund, referenced_transaction_id()),
    }
    unpivoted = (
        transactions.dropna(subset=["currency", "amount"])
        .withColumns(ids_by_role)
        .unpivot([*ACCOUNT_CURRENCY, "amount"], list(ids_by_role), "role", "payment_id")
        .filter("payment_id IS NOT NULL")
    )
    has_refund_role = F.col("role") == "refund"
    amount = F.col("amount")
    refunded, paid = F.col("refunded"), F.col("paid")
    outcome = (
        F.when(paid.isNull(), "orphan")
        .when(refunded < paid, "partial")
        .when(refunded == paid, "full")
        .otherwise("excess")
    )
    return (
        unpivoted.groupBy("account_number", "payment_id", "currency")
        .agg(
            F.count_if(has_refund_role).alias("refunds"),
            F.sum(F.when(has_refund_role, -amount).cast(MONEY_TOTAL_TYPE)).alias(
                "refunded"
            ),
            F.max(F.when(~has_refund_role, amount)).alias("paid"),
        )
        .filter("refunds > 0")
        .withColumn("outcome", outcome)
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Return settled payments with a new ID but an earlier payment's payer, invoice and amount."""
    match_keys = ["account_number", "payer", "invoice_id", "currency", "amount"]
    charges = materialize(
        transactions.filter(is_payment() & is_settled() & (F.col("amount") > 0))
        .select(*match_keys, "initiated_at", "transaction_id")
        .dropna()
    )
    first_charge = F.min(F.struct("initiated_at", "transaction_id")).alias("first")
    duplicate_groups = (
        charges.groupBy(*match_keys)
        .agg(first_charge, F.count("*").alias("charges"))
        .filter("charges > 1")
    )
    return (
        null_safe_join(charges, duplicate_groups, match_keys)
        .filter("transaction_id <> first.transaction_id")
        .selectExpr(
            *TRANSACTION_KEY,
            "first.transaction_id AS first_id",
            *match_keys[1:],
            "bigint(initiated_at - first.initiated_at) AS seconds_after",
        )
    )


def find_amount_outliers(transactions: DataFrame) -> DataFrame:
    """Return payments above Q3 + 3 * IQR, using exact quartiles per account and currency."""
    payments = materialize(
        transactions.filter(
            is_payment() & F.isnotnull("currency") & (F.col("amount") > 0)
        ).select(*TRANSACTION_KEY, "currency", "amount")
    )
    thresholds = (
        rank_values(payments, ACCOUNT_CURRENCY, "amount")
        .filter(F.col("total") >= MIN_PAYMENTS)
        .groupBy(*ACCOUNT_CURRENCY)
        .agg(
            value_at(F.expr("(total - 1) DIV 4")).alias("q1"),
            value_at(F.expr("(3 * total - 1) DIV 4")).alias("q3"),
        )
        .withColumn("threshold", F.expr("q3 + 3 * (q3 - q1)").cast(MONEY_TOTAL_TYPE))
    )
    return null_safe_join(payments, thresholds, ACCOUNT_CURRENCY).filter(
        "amount > threshold"
    )


def resolve_reference_chains(transactions: DataFrame) -> DataFrame:
    """Resolve each transaction's reference chain to its ``root_id``, at any ``depth``.

    ``state`` is 'dangling' if the root references a transaction that was never loaded, and
    'cyclic' if there is no root.
    """
    account_col = "account_number"
    nodes = materialize(
        transactions.select(
            account_col,
            F.col("transaction_id").alias("node"),
            referenced_transaction_id().alias("parent"),
        )
    )
    loaded_ids = nodes.select(account_col, F.col("node").alias("parent"))
    edges = materialize(
        null_safe_join(
            nodes.filter("parent IS NOT NULL"), loaded_ids, [account_col, "parent"]
        )
    )
    roots = nodes.join(edges, [account_col, "node"], "left_anti")
    resolved_nodes = find_roots(edges, [account_col])

    descendant_counts = resolved_nodes.groupBy(account_col, "root").count()
    chains = (
        roots.withColumnRenamed("node", "root")
        .join(descendant_counts, [account_col, "root"], "left")
        .selectExpr(
            account_col,
            "root",
            "1 + coalesce(count, 0) AS chain_size",
            "IF(parent IS NULL, 'rooted', 'dangling') AS state",
        )
    )
    cyclic_nodes = edges.join(resolved_nodes, [account_col, "node"], "left_anti").drop(
        "parent"
    )
    return (
        chains.withColumns({"node": F.col("root"), "depth": F.lit(0).cast("long")})
        .unionByName(null_safe_join(resolved_nodes, chains, [account_col, "root"]))
        .unionByName(
            cyclic_nodes.withColumn("state", F.lit("cyclic")), allowMissingColumns=True
        )
        .withColumnsRenamed({"node": "transaction_id", "root": "root_id"})
        .select(*TRANSACTION_KEY, "root_id", "depth", "chain_size", "state")
    )
