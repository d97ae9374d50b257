"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full
output of the previous one and is materialized to shared storage, so losing an executor never
recomputes an earlier stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill.llm import queries
from marketmill.llm.jaccard import drop_near_duplicates
from marketmill.llm.packing import pack_documents
from marketmill.llm.quality import drop_low_quality
from marketmill.llm.secrets import redact_secrets
from marketmill.llm.tokens import read_tokenizer
from marketmill.llm.toxicity import drop_toxic
from marketmill.session import (
    build_session,
    materialize_with_cleanup,
    configure,
    remove_materialized_steps,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and per-group outliers. Null text counts as short."""
    configure(spark)
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is kept."""
    return drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest ``doc_id`` in each near-duplicate cluster."""
    configure(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document. No rows are dropped, and null text stays null."""
    configure(spark)
    return redact_secrets(docs, queries.build_secret_model(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per packed segment. Null text yields only the end token."""
    return pack_documents(
        docs, read_tokenizer(queries.BYTE_TOKENIZER), queries.DOCUMENT_END_ID
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, deleting each stage's intermediates once it is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean, de-duplicate and pack a corpus.")
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus")
    run(spark, args.data).write.parquet(args.output)
    remove_materialized_steps(spark)


if __name__ == "__main__":
    main()
