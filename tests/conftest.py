"""Shared fixtures, including the session-scoped SparkSession and test data directory."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.session import build_session
from tests.support.odd_rows import copy_with_edge_cases
from tests.support.plain import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test with"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset with DST to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples(request):
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("tables"))


@pytest.fixture(scope="session")
def data(samples, tmp_path_factory):
    """Return a copy of the sample tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("data")
    copy_with_edge_cases(samples, data_dir)
    return Tables(data_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def make_df(schema, rows):
        schema = StructType.fromDDL(schema)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return make_df


@pytest.fixture
def raw(table):
    """Return a factory that builds a provider's raw DataFrame from rows."""
    return lambda provider, *rows: table(provider.raw_schema, rows)


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, which are unset after the test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
