"""Predefined queries that apply each corpus operator to a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm import bpe, quality, secrets, toxicity
from marketmill.llm.embeddings import find_near_duplicate_vectors
from marketmill.llm.jaccard import find_near_duplicate_groups
from marketmill.llm.language_model import score_documents, train_language_model
from marketmill.llm.license_notices import BASE_NOTICES
from marketmill.llm.licenses import scan_licenses
from marketmill.llm.packing import pack_documents
from marketmill.llm.secret_examples import generate_example_findings
from marketmill.llm.tokens import read_tokenizer
from marketmill.session import MIN_SPLIT_BYTES, configure
from marketmill.sources.folders import Folder
from marketmill.sources.inputs import input_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# The EOS token id appended to every packed document.
DOCUMENT_END_ID = 1

# One in N documents is held out from training, selected by the checksum of its id.
LANGUAGE_MODEL_FOLDS, TOXICITY_FOLDS = 10, 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder, repartitioning it if it is too small for one split per core."""
    path = input_path(folder, name)
    parallelism = configure(spark).sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = Folder(spark, path).size() < parallelism * MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def held_out(n_folds: int) -> Column:
    """Return whether a row is held out from training. Rows with a null ``doc_id`` always are."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labeled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out(TOXICITY_FOLDS))
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def build_secret_model(docs: DataFrame) -> secrets.SecretModel:
    """Train a secret detection model on synthetic findings using the vocabulary of ``docs``."""
    vocabulary = secrets.count_words(docs)
    dictionary = secrets.build_trigram_dictionary(vocabulary)
    return secrets.train_secret_model(generate_example_findings(vocabulary), dictionary)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics and whether it passes its language and source's rules."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", *quality.GROUP
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.apply_quality_rules(
        quality.compute_quality_metrics(docs).drop("text")
    )
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_signals"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, with match positions for the three most common notices."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_spans = F.filter("spans", lambda span: span["notice"] < len(BASE_NOTICES))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans["label"]).alias("base_labels"),
        format_labels(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-level token count, with digests of its ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(docs, read_tokenizer(WORD_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group same-label embeddings with a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a language model fit on the training split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, read_tokenizer(BYTE_TOKENIZER), DOCUMENT_END_ID).select(
        *["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"],
        *["sequence_id", "offset", "context", "step_id", "rank"],
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, build_toxicity_model(spark, folder)).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate and detected secrets, with a digest of its redacted text."""
    docs = read_table(spark, folder, "documents")
    detected_secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return secrets.scan_secrets(docs, build_secret_model(docs)).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(detected_secrets).cast("long").alias("n_secrets"),
        F.to_json("findings").alias("findings"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )
