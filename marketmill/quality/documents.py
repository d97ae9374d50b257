"""Trace data quality issues back to their raw documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.keys import content_key, raw_text_key
from marketmill.operators.joins import null_safe_join
from marketmill.operators.unions import union_by_source, union_all
from marketmill.providers import Provider
from marketmill.quality.assertions import find_duplicate_values
from marketmill.session import materialize
from marketmill.sources.tables import store
from marketmill.staging import SOURCES, get_provider_models
from marketmill.staging.parsing import with_document


def quarantine_raw_tables(
    raw_tables: Mapping[Provider, DataFrame], output: str
) -> DataFrame:
    """Store and return the raw rows that would make a model fail or produce blank output.

    The rows and their rejection reasons are written to ``OUTPUT/quarantine``, and the valid and
    invalid row counts per source to ``OUTPUT/quarantine_counts``.
    """
    invalid_rows = union_by_source(
        raw_tables, lambda raw, provider: SOURCES[provider].faulty_rows(raw)
    )
    quarantined = store(invalid_rows, f"{output}/quarantine")
    input_counts = union_by_source(
        raw_tables, lambda raw, _: raw.agg(F.count("*").alias("input_rows"))
    )
    invalid_count = F.coalesce("count", F.lit(0))
    counts = input_counts.join(
        quarantined.groupBy("source").count(), "source", "left"
    ).select(
        "source",
        "input_rows",
        (F.col("input_rows") - invalid_count).alias("passed_rows"),
        invalid_count.alias("faulty_rows"),
    )
    store(counts, f"{output}/quarantine_counts")
    return quarantined


def uniqueness_failures(raw: DataFrame, provider: Provider) -> DataFrame:
    """Find duplicate ``uid`` values in each of the provider's models and trace them to raw rows.

    If ``occurrences`` exceeds ``loads``, the excess comes from a document with multiple records
    rather than from a duplicate load.
    """
    documents = materialize(SOURCES[provider].parse(raw))
    load_counts = documents.groupBy("uid").agg(
        F.min("raw_uid").alias("raw_uid"), F.count("*").alias("loads")
    )
    duplicates = union_all(
        find_duplicate_values(model.select(documents), "uid").withColumn(
            "model", F.lit(model.name)
        )
        for model in get_provider_models(provider)
    )
    return duplicates.join(load_counts, "uid").select(
        "model", "raw_uid", "uid", "occurrences", "loads"
    )


def key_map(raw: DataFrame, provider: Provider) -> DataFrame:
    """Map the snapshots' raw text keys to the models' content keys.

    Different serializations of the same document share one content key.
    """
    key_pairs = materialize(
        with_document(raw)
        .filter("document IS NOT NULL")
        .groupBy(
            F.expr(raw_text_key(provider)).alias("raw_uid"),
            F.expr(content_key(provider, "document")).alias("uid"),
        )
        .agg(F.count("*").alias("loads"))
    )
    canonical_keys = key_pairs.groupBy("uid").agg(
        F.min("raw_uid").alias("canonical_raw_uid"), F.count("*").alias("spellings")
    )
    return null_safe_join(key_pairs, canonical_keys, ["uid"]).select(
        "raw_uid", "uid", "canonical_raw_uid", "loads", "spellings"
    )
