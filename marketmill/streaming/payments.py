"""Streaming jobs over raw payment reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.entities.transactions import (
    REFUND_EVENT_CODE,
    TRANSACTION_KEY,
    VERSION_ORDER,
    is_payment,
    referenced_transaction_id,
    get_transaction_versions,
)
from marketmill.functions.forms import MONEY_TOTAL_TYPE
from marketmill.operators.unions import union_all
from marketmill.providers import PAYMENTS
from marketmill.session import computed
from marketmill.sources.tables import StoredTable
from marketmill.streaming.job import StreamJob, first_arrivals


class RunningTotals(StreamJob):
    """Maintain the count and sum of transactions per account, currency and status.

    Keyed state holds each transaction's latest version and first-seen time, and the stream emits
    a version only when it becomes the latest. Emitted versions go to a changelog labeled by batch
    timestamp. The totals add these versions and retract the ones they supersede, scanning the
    changelog only as far back as the earliest first-seen time among the changed transactions.
    """

    GROUP = ("account_number", "currency", "status")
    providers = (PAYMENTS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.winners = StoredTable(spark, f"{output}/winners")
        self.totals = StoredTable(spark, f"{output}/totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        version = F.struct(*VERSION_ORDER, "currency", "status", "amount").alias(
            "version"
        )
        return (
            get_transaction_versions(stream)
            .withColumn("arrival", F.unix_millis(F.current_timestamp()))
            .groupBy(*TRANSACTION_KEY)
            .agg(
                F.max(F.struct(version, (-F.col("arrival")).alias("seniority"))).alias(
                    "winner"
                ),
                F.min("arrival").alias("first_seen"),
                F.max("arrival").alias("won_at"),
            )
            .filter("winner.seniority = -won_at")
            .select(*TRANSACTION_KEY, "winner.version", "first_seen", "won_at")
        )

    def write(self, batch: DataFrame, label: str) -> None:
        with computed(batch):
            if label not in self.totals.labels():
                self.totals.replace(self._totals_after(self._moves(batch)), label)
        self.winners.tidy()
        self.totals.tidy()

    def result(self) -> DataFrame:
        total_expr = "IF(amounts > 0, total, NULL) AS total"
        return self.totals.read().selectExpr(*self.GROUP, "transactions", total_expr)

    def _moves(self, batch: DataFrame) -> DataFrame:
        """Log the batch and return deltas: ``sign`` 1 for new versions, -1 for superseded ones."""
        key_cols = list(TRANSACTION_KEY)
        start_ms, batch_ms = batch.agg(F.min("first_seen"), F.max("won_at")).first()
        additions = batch.select(*key_cols, "version", F.lit(1).alias("sign"))
        if batch_ms:
            self.winners.append(batch, str(batch_ms))
        if start_ms == batch_ms:
            return additions
        recent_batches = [
            entry for entry in self.winners.batches() if int(entry.label) >= start_ms
        ]
        retractions = (
            self.winners.read(recent_batches)
            .filter(F.col("won_at").between(start_ms, batch_ms - 1))
            .join(batch.filter("first_seen < won_at"), key_cols, "left_semi")
            .groupBy(key_cols)
            .agg(F.max("version").alias("version"), F.lit(-1).alias("sign"))
        )
        return additions.unionByName(retractions)

    def _totals_after(self, deltas: DataFrame) -> DataFrame:
        deltas = deltas.selectExpr(
            "account_number",
            "version.currency",
            "version.status",
            "sign AS transactions",
            "IF(version.amount IS NULL, 0, sign) AS amounts",
            f"CAST(sign * coalesce(version.amount, 0) AS {MONEY_TOTAL_TYPE}) AS total",
        )
        if self.totals.batches():
            deltas = deltas.unionByName(self.totals.read())
        sums = [
            F.sum(column).alias(column)
            for column in ("transactions", "amounts", "total")
        ]
        return deltas.groupBy(*self.GROUP).agg(*sums).filter("transactions > 0")


class RefundPairs(StreamJob):
    """Match refunds to their payments and append each pair once both sides have arrived.

    Either side can arrive arbitrarily late, so all records must be retained. They are buffered in
    a table because a stream-stream join cannot split the state of a skewed key (a payment with
    many refunds). The table is partitioned by month, and each batch reads only the partitions
    that could contain a match.
    """

    MAX_DELAY = timedelta(days=180)
    providers = (PAYMENTS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sides = StoredTable(spark, f"{output}/sides", partition_by=["month"])
        self.pairs = StoredTable(spark, f"{output}/pairs")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_refund = F.col("event_code") == REFUND_EVENT_CODE
        txn_id = F.col("transaction_id")
        return first_arrivals(
            get_transaction_versions(stream)
            .select(
                "account_number",
                F.when(is_refund, referenced_transaction_id())
                .when(is_payment(), txn_id)
                .alias("payment_id"),
                F.when(is_refund, txn_id).alias("refund_id"),
                "initiated_at",
            )
            .dropna(subset=["payment_id", "initiated_at"])
        )

    def write(self, batch: DataFrame, label: str) -> None:
        day = F.col("initiated_at").cast("date")
        with computed(batch):
            if label not in self.pairs.labels():
                labeled = batch.withColumns(
                    {"month": F.trunc(day, "month"), "load": F.lit(label)}
                )
                self.sides.append(labeled.hint("rebalance", "month"), label)
                # Safe to collect: one row per distinct day, so the date range bounds the size.
                days = [
                    row[0]
                    for row in batch.select(F.unix_date(day)).distinct().collect()
                ]
                candidates = self.sides.read().filter(self._is_near(days))
                prior_rows = candidates.filter(F.col("load") != label)
                matches = [
                    self._match(batch, payments=candidates),
                    self._match(prior_rows, payments=batch),
                ]
                self.pairs.append(union_all(matches), label)
        self.sides.tidy()
        self.pairs.tidy()

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _is_near(self, epoch_days: list[int]) -> Column:
        """Build a partition filter for months that may be within ``MAX_DELAY`` of any given day."""
        radius = self.MAX_DELAY.days // 30 + 2
        periods = {
            day // 30 + offset
            for day in epoch_days
            for offset in range(-radius, radius)
        }
        return F.floor(F.unix_date("month") / 30).isin(list(periods))

    def _match(self, refunds: DataFrame, payments: DataFrame) -> DataFrame:
        join_keys = ["account_number", "payment_id"]
        refunds = refunds.filter("refund_id IS NOT NULL")
        refunds = refunds.withColumnRenamed("initiated_at", "refunded_at")
        payments = payments.filter("refund_id IS NULL").selectExpr(
            *join_keys, "initiated_at AS paid_at"
        )
        delay = F.col("refunded_at") - F.col("paid_at")
        return (
            refunds.join(payments, join_keys)
            .filter(delay.between(F.lit(timedelta(0)), F.lit(self.MAX_DELAY)))
            .select(
                "account_number", "refund_id", "payment_id", "refunded_at", "paid_at"
            )
            .withColumn("delay_seconds", delay.cast("long"))
        )
