"""Queries that fit a model on the input tables, save it and return its predictions.

The model is saved to ``output``, which defaults to a new path in the shared folder.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.defaults import MARKET_CUTOFF, PAYMENTS_CUTOFF
from marketmill.entities.reading import EntityReader
from marketmill.functions.times import timestamp_literal
from marketmill.learning import clusters, refunds, tone, topics, volume
from marketmill.learning.store import ModelStore
from marketmill.session import materialize, new_run_folder, repartition_scan
from marketmill.sources.inputs import Inputs


def quotes_volume_forecast(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    cutoff: date = MARKET_CUTOFF,
) -> DataFrame:
    """Train on dates before ``cutoff`` and forecast log volume for dates on or after it."""
    examples = materialize(volume.examples(EntityReader(spark, data).bars("volume")))
    is_train = F.col("trade_date") < cutoff
    model = _persist_model(spark, volume.fit(examples.filter(is_train)), output)
    return volume.score(model, examples.filter(~is_train))


def payments_refund_risk(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    cutoff: datetime = PAYMENTS_CUTOFF,
) -> DataFrame:
    """Train on payments and labels as of ``cutoff`` and score payments made at or after it."""
    payments = materialize(refunds.examples(EntityReader(spark, data).transactions()))
    model = _persist_model(
        spark, refunds.fit(refunds.get_examples_as_of(payments, cutoff)), output
    )
    return refunds.score(
        model, payments.filter(F.col("initiated_at") >= timestamp_literal(cutoff))
    )


def news_headline_tone(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    cutoff: date = MARKET_CUTOFF,
) -> DataFrame:
    """Train on dates before ``cutoff`` and score each ticker's headline sentiment from then on."""
    reader = EntityReader(spark, data)
    examples = tone.examples(reader.closes(), reader.mentions(), reader.watchlist())
    headlines = materialize(examples)
    is_train = F.col("day") < cutoff
    model = _persist_model(spark, tone.fit(headlines.filter(is_train)), output)
    return tone.score(model, headlines.filter(~is_train))


def quotes_ticker_clusters(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Group tickers into four clusters; the saved model contains the scaler and the centroids."""
    tickers = materialize(
        clusters.build_examples(EntityReader(spark, data).bars("volume"))
    )
    if tickers.isEmpty():
        return tickers.withColumn("cluster", F.lit(0))
    return clusters.score(_persist_model(spark, clusters.fit(tickers), output), tickers)


def news_topics(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Fit a topic model on all titles and return each company's weekly topic distribution."""
    titles = materialize(topics.examples(EntityReader(spark, data).mentions()))
    if titles.isEmpty():
        return spark.createDataFrame([], topics.TOPIC_MIX_SCHEMA)
    return topics.score(
        _persist_model(spark, topics.fit(repartition_scan(titles)), output), titles
    )


def _persist_model(
    spark: SparkSession, model: PipelineModel, output: str | None
) -> PipelineModel:
    ModelStore(spark, output or new_run_folder(spark, "model")).save(model)
    return model
