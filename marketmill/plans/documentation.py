"""Generate column-level documentation for the published raw tables and staging models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.unions import union_all
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import PROVIDERS
from marketmill.sources.catalog import Namespace
from marketmill.sources.raw import PROVENANCE_COLUMNS
from marketmill.staging import MODELS


def document(warehouse: Warehouse) -> DataFrame:
    """Store and return each column's type, comments, declared tests, parent and null count."""
    table_docs = [
        _columns(
            warehouse.namespace(provider),
            provider.raw_table,
            None,
            provider.raw_columns,
            (),
        )
        for provider in PROVIDERS
    ]
    for model in MODELS:
        parent = model.parent.name if model.parent else model.provider.raw_table
        namespace = warehouse.namespace(model.provider)
        table_docs.append(
            _columns(namespace, model.name, parent, model.not_null, model.unique)
        )
    return warehouse.report("documentation").replace(union_all(table_docs))


def _columns(
    namespace: Namespace,
    table_name: str,
    parent: str | None,
    not_null: Sequence[str],
    unique: Sequence[str],
) -> DataFrame:
    """Return one metadata row per non-provenance column, counting all nulls in a single scan."""
    spark = namespace.spark
    qualified_name = namespace.qualified(table_name)
    columns = [
        column
        for column in namespace.columns(table_name)
        if column[0] not in PROVENANCE_COLUMNS
    ]
    names, types, comments = (
        F.lit(list(values))[F.col("pos")] for values in zip(*columns)
    )
    null_counts = F.array([F.count_if(F.isnull(column)) for column, _, _ in columns])
    return (
        spark.table(qualified_name)
        .agg(F.count("*").alias("row_count"), null_counts.alias("nulls"))
        .select("row_count", F.posexplode("nulls").alias("pos", "null_count"))
        .select(
            F.lit(table_name).alias("model"),
            names.alias("column_name"),
            F.lit(parent).cast("string").alias("parent"),
            types.alias("data_type"),
            names.isin(*not_null).alias("not_null_test"),
            names.isin(list(unique)).alias("unique_test"),
            "row_count",
            "null_count",
            F.lit(spark.catalog.getTable(qualified_name).description).alias(
                "model_description"
            ),
            comments.alias("column_description"),
        )
    )
