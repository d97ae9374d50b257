"""Tests for the physical plan properties that limit job cost and skew on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from marketmill.marts import queries as marts
from marketmill.operators.joins import null_safe_join
from marketmill.providers import NEWS, PAYMENTS
from marketmill.quality import queries as quality
from marketmill.session import repartition_scan
from marketmill.sources.inputs import read_input
from marketmill.staging import MODELS, SOURCES, quotes


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.debug.maxToStringFields": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.name)
def test_only_bars_model_requires_shuffle(spark, samples, plan, model):
    plan_text = plan(model.build(read_input(spark, samples, model.provider.raw_table)))
    assert plan_text.count("Exchange") == (model is quotes.BARS)
    assert plan_text.count("from_json") <= 1
    assert "Python" not in plan_text


def test_chained_models_parse_json_once(spark, samples, plan):
    final_model = next(
        model for model in MODELS if model.name == "stg_payment_transactions"
    )
    staged_df = final_model.build(read_input(spark, samples, PAYMENTS.raw_table))
    assert plan(staged_df.filter("transaction_status = 'S'")).count("parseJson") == 1


@pytest.mark.parametrize(
    "provider", [NEWS, PAYMENTS], ids=lambda provider: provider.name
)
def test_models_and_quarantine_parse_json_once(spark, samples, plan, provider):
    validated_df = SOURCES[provider].examine(
        read_input(spark, samples, provider.raw_table)
    )
    assert plan(validated_df).count("parseJson") == 1


def test_schema_drift_uses_no_python_udfs(spark, samples, plan):
    assert not re.search(
        "Python|Arrow", plan(quality.document_schema_drift(spark, samples))
    )


def test_load_monitoring_reads_only_loaded_at_column(spark, samples, plan):
    plan_text = plan(quality.raw_load_anomalies(spark, samples))
    assert (
        re.findall(r"ReadSchema: (\S+)", plan_text) == ["struct<_loaded_at:string>"] * 3
    )


def test_duplicates_are_dropped_before_shuffle(spark, samples, plan):
    plan_text = plan(marts.payments_daily_balances(spark, samples))
    limit_below_shuffle = (
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 1, Partial"
    )
    assert re.search(limit_below_shuffle, plan_text)


def test_repartition_scan_balances_skew_despite_small_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000 * cores, 1, 1).write.parquet(f"{tmp_path}/history")
    spark.range(0, cores, 1, cores).write.parquet(f"{tmp_path}/today")
    scan_df = spark.read.parquet(f"{tmp_path}/history", f"{tmp_path}/today")
    assert 2 * scan_df.rdd.getNumPartitions() > cores
    partition_sizes_df = (
        repartition_scan(scan_df).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1100


def test_large_input_is_not_repartitioned(spark):
    large_df = spark.range(0, 10**9, 1, 64)
    assert repartition_scan(large_df) is large_df


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, settings, plan):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    joined_df = null_safe_join(df, df.groupBy("key").agg(F.count("*")), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan(joined_df)
