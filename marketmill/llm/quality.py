"""Quality rules with thresholds derived from the corpus, using only DataFrame functions.

Typical values vary by language and source, so each signal's distribution is summarized per language
and source in a mergeable KLL sketch. A document fails only if it is an outlier far outside its own
group's interquartile range (IQR). Unlike a percentile cutoff, this rejects nothing in a clean
group. Sketches can be persisted, and sketches from several runs can be combined with a plain union.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import (
    bind_value,
    split_on_separators,
    text_or_empty,
    with_struct_fields,
)
from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Base rules for all groups: minimum word count, n-gram size, and maximum share in repeated n-grams.
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# A sketch retains about three times this many values; its rank error is at most 0.3%.
SKETCH_SIZE = 1024

GROUP = ["lang", "source"]


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that indicates poor quality when high, or also low if ``two_sided``.

    ``resolution`` is a lower bound on the IQR, which would otherwise collapse for a signal that is
    zero in most documents.
    """

    count: str
    per: str
    resolution: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.25, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.015),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.03),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.03),
    "stutter": QualitySignal("n_stutters", "n_words", 0.025),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
}


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``, replacing columns of the same names.

    Words are delimited by ASCII whitespace; null text has no words. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_non_letters``, ``n_stutters`` (words equal to
    the previous word), ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier
    line) and ``n_repeat_words`` (words covered by an 8-gram that occurs more than once).
    """
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                text, F.lit(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]")
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, idx: word == F.get(words, idx - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    metrics = bind_value(
        split_on_separators(text),
        lambda words: bind_value(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )
    return with_struct_fields(docs, metrics)


def sketch(measured: DataFrame) -> DataFrame:
    """Build one row of sketches per ``lang`` and ``source`` from rows that pass the base rules."""
    metrics = {"n_words": F.col("n_words").cast("double")}
    metrics |= {name: signal.value() for name, signal in SIGNALS.items()}
    sketches = [
        F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(name)
        for name, v in metrics.items()
    ]
    return measured.filter(~_fails_base_rules()).groupBy(GROUP).agg(*sketches)


def apply_quality_rules(
    measured: DataFrame,
    sketches: DataFrame | None = None,
    iqr_multiplier: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` (names) and ``kept`` to each row of ``measured``.

    A signal fails if it is more than ``iqr_multiplier`` IQRs beyond the quartiles; a value exactly
    on the threshold passes. Ratios are noisier for short texts, so below the group's median length
    the multiplier is scaled by sqrt(median words / document words). A group with fewer than
    ``min_documents`` falls back to the merged sketches of its language, then of the whole corpus.
    If the corpus is also too small, only the base rules apply. A null language or source is
    grouped like any other value, and duplicate rows each count.
    """
    if sketches is None:
        measured = materialize(measured)
        sketches = materialize(sketch(measured))
    df = measured.select(F.struct("*").alias("row"), *_get_input_columns())
    for name, keys in (("of_group", GROUP), ("of_language", ["lang"])):
        quartiles = _compute_quartiles(sketches, keys, min_documents).withColumnRenamed(
            "quartiles", name
        )
        df = null_safe_join(df, materialize(quartiles), keys, "left")
    corpus_quartiles = materialize(
        _compute_quartiles(sketches, [], min_documents).toDF("of_corpus")
    )
    df = df.join(F.broadcast(corpus_quartiles), F.lit(True), "left")

    baseline = F.coalesce("of_group", "of_language", "of_corpus")
    length_ratio = baseline["n_words"][1] / F.greatest("n_words", F.lit(1))
    scaled_multiplier = iqr_multiplier * F.sqrt(F.greatest(length_ratio, F.lit(1.0)))
    signal_checks = [
        F.when(_is_outlier(signal, baseline[name], scaled_multiplier), name)
        for name, signal in SIGNALS.items()
    ]
    failed_signals = F.array_compact(F.array(*signal_checks))
    result_columns = {
        "base_failed": _fails_base_rules(),
        "failed_signals": failed_signals,
        "kept": ~_fails_base_rules() & (F.size(failed_signals) == 0),
    }
    row = reduce(
        lambda acc, field: acc.withField(*field), result_columns.items(), F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_rules``, with the original schema."""
    measured = compute_quality_metrics(
        docs.select("text", *GROUP, F.struct("*").alias("document"))
    ).drop("text")
    return apply_quality_rules(measured, **options).filter("kept").select("document.*")


def _get_input_columns() -> list[str]:
    count_columns = {
        name for signal in SIGNALS.values() for name in (signal.count, signal.per)
    }
    return [*GROUP, "n_repeat_words", *sorted(count_columns)]


def _fails_base_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _compute_quartiles(
    sketches: DataFrame, keys: list[str], min_documents: int
) -> DataFrame:
    metric_names = ["n_words", *SIGNALS]
    ranks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quartiles = [
        F.kll_sketch_get_quantile_double(name, ranks).alias(name)
        for name in metric_names
    ]
    return (
        sketches.groupBy(keys)
        .agg(
            *(
                F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name)
                for name in metric_names
            )
        )
        .filter(F.kll_sketch_get_n_double("n_words") >= min_documents)
        .select(*keys, F.struct(*quartiles).alias("quartiles"))
    )


def _is_outlier(
    signal: QualitySignal, quartiles: Column, iqr_multiplier: Column
) -> Column:
    q1, q3 = quartiles[0], quartiles[2]
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.resolution))
    is_high = signal.value() > q3 + margin
    return is_high | (signal.value() < q1 - margin) if signal.two_sided else is_high


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by hash and then verified by text."""

    def combine_hashes(hashes: Column, offset: Column) -> Column:
        return F.transform(
            hashes, lambda h, idx: F.hash(h, F.get(hashes, idx + offset))
        )

    def extract_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        text = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        increments = F.transform(
            starts,
            lambda start, idx: F.least(start - F.get(starts, idx - 1), ngram_size),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # Combine word hashes into 2-, 4- and 8-gram hashes. Truncated trailing n-grams never match.
    hashes = F.aggregate(
        F.lit([1, 2, 4]), F.transform(words, lambda word: F.hash(word)), combine_hashes
    )
    packed_keys = F.transform(
        hashes, lambda h, idx: F.shiftleft(h.cast("long"), 32) + idx
    )
    candidates = F.transform(
        _filter_to_duplicates(packed_keys, lambda key: F.shiftright(key, 32)),
        extract_ngram,
    )
    return bind_value(
        F.sort_array(
            _filter_to_duplicates(candidates, lambda ngram: ngram["text"])["start"]
        ),
        count_covered_words,
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate ``key``, which must be their leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, idx: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, idx - 1)), key(F.get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_value(F.sort_array(values), filter_sorted)
