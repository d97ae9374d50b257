"""Tests for quality metrics against a pure-Python reference, and for per-group thresholds."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketmill.llm import quality, queries

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(documents, prose):
    rng, passage = random.Random(3), prose(30)
    texts = [None, "", " \n\n \n", "a\r\na\na\r\n", "😀 é\xa0b <#>", "a " * 8, "a " * 9]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(5, 90, 3)]
    texts += [f"{passage}\n{prose(100_000)}\n{passage}", "same " * 100_000]
    docs_df = documents(enumerate(texts)).withColumn("N_WORDS", F.lit("clash"))
    actual = (
        quality.compute_quality_metrics(docs_df)
        .orderBy("doc_id")
        .select(COUNTS)
        .collect()
    )
    assert list(map(tuple, actual)) == [
        expected_quality_counts(text or "") for text in texts
    ]


def test_thresholds_are_computed_per_group(documents, prose):
    def make_symbol_text():
        return prose(200).replace(" ", "# ")

    rows = [(0, prose(200), "en", "web") for _ in range(300)]
    rows += [(1, make_symbol_text(), "en", "code") for _ in range(60)]
    rows += [(2, prose(200), None, None)] * 60
    rows += [
        (3, make_symbol_text(), "en", "web"),
        (4, make_symbol_text(), "en", "rare"),
        (5, make_symbol_text(), None, None),
    ]
    rows += [
        (6, make_symbol_text(), "rare", "web"),
        (7, prose(19)),
        (None, prose(20)),
        (8, None),
    ]
    docs_df = documents(rows).withColumns(
        {"kept": F.lit("own"), "row": F.lit(1), "n_words": F.lit(0)}
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        0: 300,
        1: 60,
        2: 60,
        None: 1,
    }


def test_rare_language_falls_back_to_global_thresholds(documents, prose):
    doubled_words = " ".join(f"{word} {word}" for word in prose(100).split())
    low_quality_texts = {
        "symbols": prose(200).replace(" ", "# "),
        "capitals": prose(200).upper(),
    }
    low_quality_texts["stutter"] = doubled_words
    rows = [(0, prose(200), f"language {i % 10}", "web") for i in range(100)]
    rows += [(1, text, signal, "web") for signal, text in low_quality_texts.items()]
    actual = quality.apply_quality_rules(
        quality.compute_quality_metrics(documents(rows))
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in actual) == {
        (0, True): 100,
        (1, False): 3,
    }
    assert all(row.lang in row.failed_signals for row in actual if row.doc_id)
    assert quality.drop_low_quality(documents([])).collect() == []


def test_merges_sketches_from_multiple_runs(documents, prose):
    run_metrics = [
        quality.compute_quality_metrics(documents((0, prose(100)) for _ in range(30)))
        for _ in range(2)
    ]
    first_sketch, second_sketch = map(quality.sketch, run_metrics)
    uppercase_df = quality.compute_quality_metrics(documents([(1, prose(100).upper())]))
    assert quality.apply_quality_rules(uppercase_df, first_sketch).first().kept
    assert quality.apply_quality_rules(
        uppercase_df, first_sketch.union(second_sketch)
    ).first().failed_signals == ["capitals"]


def test_verdicts_match_sample_labels(spark, samples, sample_rows):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, samples).collect()
    }
    labeled = [
        (verdicts[label["doc_id"]], label["quality"]) for label in sample_rows("labels")
    ]
    high_quality_kept = [
        row.kept
        for row, is_high_quality in labeled
        if is_high_quality and not row.base_failed
    ]
    low_quality_kept = [
        row.kept for row, is_high_quality in labeled if not is_high_quality
    ]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
