"""Model headline sentiment, using the same-day direction of the share price as the label."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.text import extract_distinct_words, normalize_headline
from marketmill.learning.priors import with_prior


def examples(closes: DataFrame, mentions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``words`` and ``label`` (1 if the close rose) per ticker, ``day`` and headline."""
    labelled_closes = (
        closes.filter("previous_close IS NOT NULL")
        .join(watchlist, "ticker")
        .selectExpr("*", "trade_date AS day", "int(close > previous_close) AS label")
    )
    headlines = mentions.filter("title IS NOT NULL").select(
        "company",
        F.col("published_at").cast("date").alias("day"),
        extract_distinct_words(normalize_headline("title", "publisher")).alias("words"),
    )
    return headlines.join(labelled_closes, ["company", "day"]).select(
        "ticker", "day", "label", "words"
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed words.

    Standardization is disabled so that rare words, mostly names, get small weights.
    """
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16),
        LogisticRegression(regParam=0.02, standardization=False, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(with_prior(train_df, [0, 1], {"words": []}))


def score(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """Score ``tone`` per ticker and day: the probability of a price rise given only headlines."""
    # Same-day headlines are correlated, so divide their summed log-odds by sqrt(count).
    log_odds = F.sum(vector_to_array(F.col("rawPrediction"))[1]) / F.sqrt(F.count("*"))
    return (
        model.transform(headlines)
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("headlines"),
            F.max("label").alias("label"),
            (1 / (1 + F.exp(-log_odds))).alias("tone"),
        )
    )
