"""Ad hoc maintenance jobs that read the raw tables without modifying them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.entities.loads import parse_load_time
from marketmill.functions import documents as doc
from marketmill.functions import forms
from marketmill.operators.unions import union_by_source
from marketmill.providers import Provider
from marketmill.sources.csv_copy import read_csv, write_csv
from marketmill.sources.raw import RawTable
from marketmill.sources.tables import StoredTable
from marketmill.staging import quotes
from marketmill.staging.parsing import with_document


def bulk_copy(
    raw: DataFrame, target: RawTable, csv_dir: str, compression: str | None = "gzip"
) -> DataFrame:
    """Bulk copy a raw table into ``target`` via CSV files, and return the copied rows.

    The copy is published only if the row counts match. Without ``compression``, the files are
    many times larger than the table.
    """
    write_csv(raw, target.provider, csv_dir, compression)
    target.adopt(
        read_csv(raw.sparkSession, target.provider, csv_dir), expected_rows=raw.count()
    )
    return target.read()


def compact(
    spark: SparkSession, raw_tables: Mapping[Provider, DataFrame], output: str
) -> DataFrame:
    """Store and return deduplicated documents with their load count and first and last load times.

    The output is partitioned by source, and all partitions are published atomically.
    """
    table = StoredTable(spark, output, partition_by=["source"])
    return table.replace(union_by_source(raw_tables, _deduplicate_raw))


def _deduplicate_raw(raw: DataFrame, provider: Provider) -> DataFrame:
    return (
        raw.withColumn("loaded_at", parse_load_time())
        .groupBy("raw_value", *provider.key_columns)
        .agg(
            F.count("*").alias("loads"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )


def recover_epoch_bars(raw_quotes_df: DataFrame) -> DataFrame:
    """Return the distinct bars that staging rejects only for their epoch-millisecond timestamps."""
    time_field = quotes.TIME_FIELD._replace(read=forms.epoch_time, kind=doc.JSON)
    fields = (time_field, *quotes.NUMBER_FIELDS)
    records = doc.extract_struct_array(
        "document", members=quotes.get_member_types(fields)
    )
    return (
        with_document(raw_quotes_df.filter(quotes.SOURCE.suspect))
        .selectExpr("_ticker", f"explode({records}) AS given")
        .filter(f"{time_field.read(f'given.{time_field.member}')} IS NOT NULL")
        .selectExpr("_ticker", f"inline(array({quotes.parse_record('given', fields)}))")
        .filter(quotes.IS_PRICED)
        .distinct()
    )
