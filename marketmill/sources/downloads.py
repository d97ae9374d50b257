"""Land downloaded bars as one JSON document per ticker and logical date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.functions.times import next_weekday
from marketmill.providers import QUOTES
from marketmill.sources import landing as landed
from marketmill.staging import quotes

# Maps download column names to bar column names, where they differ.
_DOWNLOAD_COLUMNS = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
}


def land_downloads(fetched_bars_df: DataFrame, landing_dir: str) -> None:
    """For each ticker and run, write the latest download that has bars in the run's window.

    The window runs from the run date to the next weekday, exclusive. A download with no bars in it
    produces no file. The output bytes do not depend on row order, so reruns are idempotent.
    """
    bar_time = F.col("bar_time")
    bar_date = bar_time.cast("date")
    in_run_window = (bar_date >= F.col("run_date")) & (
        bar_date < next_weekday("run_date")
    )
    recency_window = Window.partitionBy("file_path").orderBy(F.desc("fetched_at"))
    records_df = (
        fetched_bars_df.filter(
            landed.is_valid_key("ticker") & (bar_time.isNull() | in_run_window)
        )
        .withColumn("file_path", landed.landing_path(QUOTES, "ticker", "run_date"))
        .withColumn("recency", F.rank().over(recency_window))
        .filter("recency = 1")
        .withColumnsRenamed(_DOWNLOAD_COLUMNS)
        .withColumn("record", _record_to_json())
        .sortWithinPartitions("file_path", bar_time.asc_nulls_last(), "record")
    )
    landed.write_json_arrays(records_df, landing_dir)


def _record_to_json() -> Column:
    time_column = F.translate(F.col("bar_time").cast("string"), " ", "T").alias(
        quotes.TIME_FIELD.member
    )
    # JSON has no NaN or infinity. Spark sorts NaN above infinity, so one comparison nulls both.
    numeric_columns = [
        F.when(
            F.abs(F.col(field.column).cast("double")) < float("inf"),
            F.col(field.column),
        ).alias(field.member)
        for field in quotes.NUMBER_FIELDS
    ]
    return F.to_json(
        F.struct(time_column, *numeric_columns), {"ignoreNullFields": "false"}
    )


def describe_landed_quotes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each landed quote file: record count, null closes, time range and total volume."""
    return (
        landed.with_file_text(landed.list_landing(spark, landing_dir, QUOTES))
        .selectExpr("*", f"explode({quotes.parse_records('file_text')}) AS bar")
        .groupBy(
            "file_path",
            F.col("file_key").alias("ticker"),
            F.col("logical_date").alias("run_date"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("bar.close")).alias("null_closes"),
            F.min("bar.datetime").alias("first_bar"),
            F.max("bar.datetime").alias("last_bar"),
            F.sum("bar.volume").alias("total_volume"),
        )
    )
