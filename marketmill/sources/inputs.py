"""Schemas and readers for the input tables of the built-in queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.providers import PROVIDERS, Provider
from marketmill.session import configure, repartition_scan
from marketmill.sources.tables import StoredTable

# Either a data folder with one NAME.parquet per table, or a mapping of names to tables.
Inputs = str | Mapping[str, DataFrame | StoredTable]

SCHEMAS = {
    **{provider.raw_table: provider.raw_schema for provider in PROVIDERS},
    "landed_files": "file_path string, file_text string, modified_at timestamp_ntz",
    "fetched_bars": (
        "ticker string, run_date date, fetched_at timestamp_ntz, bar_time timestamp_ntz, "
        "open_price double, high_price double, low_price double, close_price double, "
        "adj_close double, volume bigint, dividends double, stock_splits double"
    ),
    "payment_responses": "run_date date, response_text string",
    "watchlist": "ticker string, company string",
    "corrections": (
        "source string, slot_key string, logical_date date, issued_at timestamp_ntz, "
        "raw_value string"
    ),
    "erasure_requests": "request_id bigint, payer string, requested_at timestamp_ntz",
    "exchange_rates": (
        "currency string, rate_date date, usd_rate decimal(18,8), published_at timestamp_ntz"
    ),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read external Parquet files as the table ``name``. A missing column raises an error."""
    return read_input(spark, {name: spark.read.parquet(path)}, name)


def read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    configure(spark)
    if isinstance(inputs, Mapping):
        if name not in inputs:
            raise ValueError(
                f"the table {name} is needed, but only these are given: {list(inputs)}"
            )
        schema = StructType.fromDDL(SCHEMAS[name])
        df = (
            inputs[name].read()
            if isinstance(inputs[name], StoredTable)
            else inputs[name]
        )
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(inputs, name))


def read_raw(spark: SparkSession, inputs: Inputs, provider: Provider) -> DataFrame:
    """Read a provider's raw table, partitioned so that parsing uses all cores."""
    return repartition_scan(read_input(spark, inputs, provider.raw_table))


def read_raw_tables(spark: SparkSession, inputs: Inputs) -> dict[Provider, DataFrame]:
    """Read the raw tables of all providers."""
    return {provider: read_raw(spark, inputs, provider) for provider in PROVIDERS}
