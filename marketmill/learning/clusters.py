"""Cluster tickers by volatility, price and trading volume."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.bars import compute_daily_activity, with_returns
from marketmill.session import run_concurrently

MIN_RETURNS = 10
FEATURES = ["move", "log_price", "log_volume"]


def build_examples(bars: DataFrame) -> DataFrame:
    """Build per-ticker features from exact medians; one row per day keeps group sizes bounded."""
    return (
        with_returns(compute_daily_activity(bars))
        .groupBy("ticker")
        .agg(
            F.count("daily_return").alias("returns"),
            F.median(F.abs("daily_return")).alias("move"),
            F.log(F.median("close")).alias("log_price"),
            F.log1p(F.median(F.coalesce("volume", F.lit(0.0)))).alias("log_volume"),
        )
        .filter(F.col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def fit(tickers: DataFrame, num_clusters: int = 4, num_inits: int = 4) -> PipelineModel:
    """Fit a scaler and k-means, taking the best of ``num_inits`` runs to avoid bad local optima."""
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(tickers)
    scaled = scaler_model.transform(tickers)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        return kmeans.fit(scaled)

    models = run_concurrently(tickers.sparkSession, fit_kmeans, range(num_inits))
    return PipelineModel(
        [
            *scaler_model.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def score(model: PipelineModel, tickers: DataFrame) -> DataFrame:
    """Return each ticker's features and assigned ``cluster``."""
    return model.transform(tickers).select("ticker", *FEATURES, "cluster")
