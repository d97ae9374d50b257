"""Detect license notices in documents by n-gram matching and diagonal voting.

Each word trigram is hashed and joined to the positions of the same trigram in the notices. A hit
votes for its diagonal: its document position minus its notice position. An exact copy of a notice
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to
an adjacent one. Hits on nearby diagonals are merged into the diagonal with the most votes. The
span they cover is extended at both ends to minimize its word-level edit distance to the notice,
then verified against that notice's edit distance threshold.

Only A-Z are lowercased. Words are runs of ASCII letters, digits and any non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.llm.frames import (
    document_key,
    bind_value,
    text_or_empty,
    with_struct_fields,
)
from marketmill.llm.license_notices import NOTICES, LicenseNotice
from marketmill.operators.joins import null_safe_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3

# Maximum offset, in words, between a hit's diagonal and the best diagonal of its match.
MAX_DRIFT = 16

# The notices are broadcast, so their total length is capped.
MAX_NOTICE_WORDS = 20_000

# For word-level edit distance, each distinct notice word maps to one character starting here.
BASE_CODE_POINT = 0x4E00


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Find the license notices in ``docs`` (``doc_id``, ``text``), ignoring other columns.

    Returns one row per input row with ``doc_id``, ``n_words`` and the sorted ``spans``. A span has
    ``first_word`` (zero-based), ``n_words``, the ``notice`` index, that notice's ``label``, and a
    ``similarity`` of 1 - word edit distance / notice word count. Null text is treated as empty and
    has no spans. Rows with a duplicate or null ``doc_id`` each get the spans of their own text.
    """
    notice_ngrams, templates = _build_notice_index(docs.sparkSession, notices)
    keyed_docs = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    spans = _verify(
        _merge_adjacent_diagonals(_collect_diagonal_hits(keyed_docs, notice_ngrams)),
        templates,
    )
    spans_by_key = spans.groupBy("key").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words")
    return null_safe_join(
        keyed_docs.select("doc_id", "key", n_words), spans_by_key, ["key"], "left"
    ).select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))


def _build_notice_index(
    spark: SparkSession, notices: Sequence[LicenseNotice]
) -> tuple[DataFrame, DataFrame]:
    """Return the notices' hashed n-grams with their positions, and one template row per notice."""
    rows = []
    for notice_idx, notice in enumerate(notices):
        words = re.findall(WORD_PATTERN, notice.wording.encode().lower().decode())
        if len(words) < NGRAM_SIZE:
            raise ValueError(
                f"a notice needs at least {NGRAM_SIZE} words: {notice.wording!r}"
            )
        max_edits = len(words) * (100 - notice.percent) // 100
        encoded_words = [chr(BASE_CODE_POINT + words.index(word)) for word in words]
        rows.append((notice_idx, notice.label, words, encoded_words, max_edits))
    if not 0 < sum(len(row[2]) for row in rows) <= MAX_NOTICE_WORDS:
        raise ValueError(
            f"the notices must have between {NGRAM_SIZE} and {MAX_NOTICE_WORDS} words"
        )
    column_names = ["notice", "label", "words", "letters", "edits"]
    templates = spark.createDataFrame(pa.table(list(zip(*rows)), column_names))
    notice_ngrams = _explode_ngrams(templates).select(
        *["gram", "notice", "edits"],
        F.col("at").alias("at_in_notice"),
        F.size("words").alias("size"),
        F.get("words", F.col("at") - 1).alias("previous"),
        F.get("words", F.col("at") + NGRAM_SIZE).alias("next"),
    )
    return notice_ngrams, templates


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Return one row per n-gram of ``words``, with its position ``at`` and its hash ``gram``."""
    last_start = F.size("words") - NGRAM_SIZE
    exploded = df.withColumn(
        "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    ngram_words = [F.col("words")[F.col("at") + offset] for offset in range(NGRAM_SIZE)]
    return exploded.withColumn("gram", F.xxhash64(*ngram_words))


def _collect_diagonal_hits(docs: DataFrame, notice_ngrams: DataFrame) -> DataFrame:
    """Collect the n-gram ``hits`` per document, notice and ``diagonal``.

    To avoid shuffling the full text, the first hit of a contiguous run carries the words
    ``before`` it and the last carries those after it, as far as a match can extend without a hit.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
    pos = F.col("at")
    max_context = F.col("edits").cast("int") * NGRAM_SIZE
    n_before = F.when(F.get("words", pos - 1) == F.col("previous"), 0).otherwise(
        F.least(pos, max_context)
    )
    n_after = F.when(F.get("words", pos + NGRAM_SIZE) == F.col("next"), 0).otherwise(
        max_context
    )
    hit = F.struct(
        "at",
        F.slice("words", pos + 1, NGRAM_SIZE + n_after).alias("words"),
        F.slice("words", pos + 1 - n_before, n_before).alias("before"),
    )
    diagonal = (pos - F.col("at_in_notice")).alias("diagonal")
    return (
        _explode_ngrams(docs.select("key", words))
        .join(F.broadcast(notice_ngrams), "gram")
        .groupBy("key", "notice", "edits", "size", diagonal)
        .agg(F.collect_set(hit).alias("hits"))
    )


def _merge_adjacent_diagonals(diagonal_hits: DataFrame) -> DataFrame:
    """Merge and sort nearby hits into each locally best diagonal; ties go to the lowest one."""
    diagonal = F.col("diagonal")
    window_spec = Window.partitionBy("key", "notice").orderBy(diagonal)
    scored_diagonal = F.struct((-F.size("hits")).alias("weakness"), "diagonal", "hits")
    neighbors = F.filter(
        "near", lambda other: F.abs(other["diagonal"] - diagonal) <= F.col("edits")
    )
    return (
        diagonal_hits.withColumn(
            "near",
            F.collect_list(scored_diagonal).over(
                window_spec.rangeBetween(-MAX_DRIFT, MAX_DRIFT)
            ),
        )
        .withColumn("near", neighbors)
        .filter(F.array_min("near")["diagonal"] == diagonal)
        .select(
            "key", "notice", "size", F.sort_array(F.flatten("near.hits")).alias("hits")
        )
    )


def _verify(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each candidate's best ``span`` if it is within the notice's maximum edit distance."""
    encoded_notice = F.array_join("letters", "")
    first_hit = F.col("hits")[0]
    last_hit = F.element_at("hits", -1)

    def get_words_until_next_hit(hit: Column, idx: Column) -> Column:
        count = F.coalesce(F.get("hits", idx + 1)["at"] - hit["at"], F.lit(NGRAM_SIZE))
        padding = F.array_repeat(F.lit(""), count - F.size(hit["words"]))
        return F.concat(F.slice(hit["words"], 1, count), padding)

    def encode_word(word: Column) -> Column:
        pos = F.array_position("words", word).cast("int")
        return F.coalesce(F.get("letters", pos - 1), F.lit("?"))

    def encode_words(words: Column) -> Column:
        return F.array_join(F.transform(words, encode_word), "")

    def find_best_extension(
        encoded_span: Column, context_col: str, extend: Callable[[Column], Column]
    ) -> Column:
        """Return the smallest number of ``context_col`` words that minimizes the edit distance."""

        def score_extension(count: Column) -> Column:
            return F.struct(
                F.levenshtein(extend(count), encoded_notice), count.alias("count")
            )

        # Beyond this bound, the excess length alone costs more edits than not extending at all.
        max_extension = (
            F.col("size")
            + F.levenshtein(encoded_span, encoded_notice)
            - F.length(encoded_span)
        )
        counts = F.sequence(F.lit(0), F.least(F.length(context_col), max_extension))
        return F.array_min(F.transform(counts, score_extension))["count"]

    def extend_left(count: Column) -> Column:
        return F.concat(F.right("before", count), "covered")

    def extend_right(count: Column) -> Column:
        return F.concat(extend_left(F.col("lead")), F.left("after", count))

    def build_span(encoded_span: Column) -> Column:
        distance = F.levenshtein(encoded_span, encoded_notice)
        span = F.struct(
            (first_hit["at"] - F.col("lead")).cast("long").alias("first_word"),
            F.length(encoded_span).cast("long").alias("n_words"),
            "notice",
            "label",
            (1 - distance / F.col("size")).alias("similarity"),
        )
        return F.when(distance <= F.col("edits"), F.array(span))

    df = candidates.join(F.broadcast(templates), "notice")
    for column in (
        encode_words(F.flatten(F.transform("hits", get_words_until_next_hit))).alias(
            "covered"
        ),
        encode_words(first_hit["before"]).alias("before"),
        F.substr(encode_words(last_hit["words"]), F.lit(NGRAM_SIZE + 1)).alias("after"),
        find_best_extension(F.col("covered"), "before", extend_left).alias("lead"),
        find_best_extension(extend_left(F.col("lead")), "after", extend_right).alias(
            "trail"
        ),
    ):
        df = with_struct_fields(df, F.struct(column))
    return df.select(
        "key",
        F.explode(bind_value(extend_right(F.col("trail")), build_span)).alias("span"),
    )
