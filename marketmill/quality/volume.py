"""Detect anomalies in each source's daily load volume."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.entities.loads import parse_load_time
from marketmill.functions.times import to_naive_utc
from marketmill.operators.sequences import forward_fill_days


def detect_load_anomalies(
    loads: DataFrame, run_time: datetime, lookback_weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare the raw row count per ``source`` and calendar day with that weekday's baseline.

    The baseline is the median for the same weekday over the previous ``lookback_weeks``, and is
    null until that much history exists. A day is 'low' or 'high' if it deviates by more than
    ``factor``. The freshness check cannot detect this, since a single load keeps a table fresh.
    Results extend through the last complete day at ``run_time``, so a source that has stopped
    loading is 'low' until it resumes.
    """
    last_day = to_naive_utc(run_time).date() - timedelta(days=1)
    day = parse_load_time().cast("date")
    daily_counts = (
        loads.filter(day <= last_day).groupBy("source", day.alias("day")).count()
    )
    filled_counts = forward_fill_days(
        daily_counts, ["source"], "day", "load_date", until=last_day
    )
    lookback_window = (
        Window.partitionBy("source", F.weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    document_count = F.col("documents")
    baseline = F.col("usual_documents")
    median = F.percentile(document_count, 0.5).over(lookback_window)
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(document_count * factor < baseline, "low")
        .when(document_count > F.greatest(baseline, F.lit(1)) * factor, "high")
        .otherwise("usual")
    )
    return (
        filled_counts.selectExpr(
            "source", "load_date", "IF(day = load_date, count, 0) AS documents"
        )
        .withColumn(
            "usual_documents",
            F.when(F.count("*").over(lookback_window) == lookback_weeks, median),
        )
        .withColumn("status", status)
    )
