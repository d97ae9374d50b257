"""Forecast a ticker's next-day log trading volume from its volume history."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.entities.bars import trade_date_window, compute_daily_activity
from marketmill.learning.priors import with_prior

MIN_HISTORY = 5

# Each feature is a trailing mean over its lookback window, minus the previous day's value. The
# model therefore learns mean reversion in volume, which is similar for tickers of any size.
LOOKBACKS = {
    "two_days": -2,
    "week": -5,
    "month": -20,
    "ever": Window.unboundedPreceding,
}


def examples(bars: DataFrame) -> DataFrame:
    """Build features for each ticker and day with enough history.

    ``actual`` is the day's log volume and ``baseline`` is the previous day's.
    """
    daily_volumes = (
        compute_daily_activity(bars)
        .filter("volume IS NOT NULL")
        .withColumn("actual", F.log("volume"))
    )
    windows = {
        name: trade_date_window().rowsBetween(start, -1)
        for name, start in LOOKBACKS.items()
    }
    baseline = F.lag("actual").over(trade_date_window())
    return daily_volumes.select(
        "ticker",
        "trade_date",
        "actual",
        baseline.alias("baseline"),
        F.count("*").over(windows["ever"]).alias("history"),
        *[
            (F.avg("actual").over(window) - baseline).alias(name)
            for name, window in windows.items()
        ],
    ).filter(F.col("history") >= MIN_HISTORY)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression that predicts the change from the baseline."""
    labelled = train_df.withColumn("label", F.col("actual") - F.col("baseline"))
    stages = [
        VectorAssembler(inputCols=list(LOOKBACKS), outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(
        with_prior(labelled, [0], dict.fromkeys(LOOKBACKS, 0.0))
    )


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return each example's ``forecast`` with its actual value and baseline."""
    return model.transform(features_df).selectExpr(
        "ticker",
        "trade_date",
        "actual",
        "baseline",
        "baseline + prediction AS forecast",
    )
