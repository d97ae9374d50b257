"""Predict, at payment time, the probability that a payment will be refunded or disputed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.transactions import (
    HOLD_EVENT_CODE,
    REFUND_EVENT_CODE,
    TRANSACTION_KEY,
    is_payment,
    referenced_transaction_id,
)
from marketmill.functions.times import timestamp_literal
from marketmill.learning.priors import with_prior
from marketmill.session import materialize

# Features available when a payment is initiated, mapped to their neutral values.
FEATURES = {"log_amount": 0.0, "currency": None, "event_code": None, "protection": None}


def examples(transactions: DataFrame) -> DataFrame:
    """Return payments with features, a label and the time of the first refund or hold, if any."""
    features_df = materialize(
        transactions.withColumn("log_amount", F.log("amount")).select(
            *TRANSACTION_KEY,
            "initiated_at",
            *FEATURES,
            referenced_transaction_id().alias("referred_id"),
        )
    )
    refunds_and_holds = (
        features_df.filter(F.col("event_code").isin(REFUND_EVENT_CODE, HOLD_EVENT_CODE))
        .groupBy("account_number", F.col("referred_id").alias("transaction_id"))
        .agg(F.min("initiated_at").alias("complained_at"), F.lit(1).alias("label"))
    )
    payments = features_df.filter(is_payment()).dropna(
        subset=["log_amount", "initiated_at"]
    )
    labelled = payments.join(refunds_and_holds, list(TRANSACTION_KEY), "left").fillna(
        0, "label"
    )
    return labelled.drop("referred_id")


def get_examples_as_of(payments: DataFrame, cutoff: datetime) -> DataFrame:
    """Return examples as of ``cutoff``, ignoring later refunds and holds to avoid label leakage."""
    label_at_cutoff = F.when(
        F.col("complained_at") < timestamp_literal(cutoff), 1
    ).otherwise(0)
    payments_before_cutoff = payments.filter(
        F.col("initiated_at") < timestamp_literal(cutoff)
    )
    return payments_before_cutoff.withColumn("label", label_at_cutoff)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Feature hashing handles high cardinality and unseen categories."""
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 12
        ),
        LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(with_prior(train_df, [0, 1], FEATURES))


def score(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """Return each payment's predicted ``risk`` and the ``label`` observed so far."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(payments).select(
        *TRANSACTION_KEY, "label", risk.alias("risk")
    )
