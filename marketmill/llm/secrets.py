"""Detect and redact credentials using only DataFrame functions.

A broad regex extracts candidates: assigned values, long tokens and private keys. Most of those
are hashes, identifiers or placeholders. A random forest trained on labelled findings filters out
these false positives by length, character transitions, dictionary coverage, path and context.
Its trees are embedded as array literals and evaluated in SQL, so a scan needs no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import (
    bind_value,
    split_on_separators,
    text_or_empty,
    with_struct_fields,
)
from marketmill.llm.secret_examples import CODE_WORDS
from marketmill.session import materialize, new_run_folder
from marketmill.sources.folders import Folder

_PEM_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"
_PEM_HEADER_PATTERN = f"-----BEGIN {_PEM_LABEL_PATTERN}-----"

# An ASCII-armoured private key, including keys with header lines or escaped line breaks.
_PRIVATE_KEY_PATTERN = rf"{_PEM_HEADER_PATTERN}(?:[\w+/=\s\\:,.()]++|-(?!----))++-----END {_PEM_LABEL_PATTERN}-----"

# Matches never start after a lowercase letter. Values and tokens stop at a private key header.
_SECRET_VALUE_PATTERN = "|".join(
    [
        # The password in a URL.
        r"(?<=:)(?<=://[\w.-]{1,32}:)[^\s:/@]{4,}+(?=@)",
        # A value after "=" or ":", excluding URLs and any trailing full stop.
        r"""(?<=[=: "'])(?<=[=:] ?["']?)[\w!#$%&*+?@^~-]"""
        rf"(?:(?!{_PEM_HEADER_PATTERN})[\w!#$%&*+./=?@^~-]){{5,}}(?<!\.)",
        # A long token that is not a plain word.
        r"(?<![\w+/-])(?=[\w+/-]{16})"
        rf"(?![\w+/-]{{0,15}}{_PEM_HEADER_PATTERN})(?![A-Z]?[a-z]++(?:{_PEM_HEADER_PATTERN}|(?![\w+/-])))"
        rf"(?:(?!{_PEM_HEADER_PATTERN})[\w+/-])++(?:\.(?:(?!{_PEM_HEADER_PATTERN})[\w-]){{8,}}+){{0,2}}"
        r"(?:={1,2}(?![\w\"']))?",
    ]
)
CANDIDATE_PATTERN = f"{_PRIVATE_KEY_PATTERN}|(?<![a-z])(?:{_SECRET_VALUE_PATTERN})"

# Publicly documented prefixes of access keys, tokens and key files.
KNOWN_PREFIX_PATTERN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-"
    r"|AIza|eyJ|npm_|hf_|-----BEGIN)"
)
PLACEHOLDER_PATTERN = r"(?i)example|your[_-]|changeme|placeholder|^\$[A-Z_]+$|(.)\1{5}"
SECRET_KEYWORD_PATTERN = (
    r"(?:passw(?:or)?d|pwd|secret|token|key|credentials?|bearer|://[\w.-]+(?=:))"
)
BENIGN_KEYWORD_PATTERN = (
    r"(?<![a-z])(?:commit|sha\d*|md5|checksum|hash|digest|etag|(?:uu)?id|version|ref)"
)
SAMPLE_PATH_PATTERN = r"(?i)test|example|sample|fixture|docs?/|\.md$|\.lock$"
CONFIG_PATH_PATTERN = (
    r"(?i)\.env|config|settings|credential|secret|\.ya?ml$|\.ini$|\.properties$"
)

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 48

# The dictionary keeps the most frequent trigrams that together cover this fraction of occurrences.
DICTIONARY_COVERAGE = 0.99

TREE_NODES_SCHEMA = "array<struct<feature: int, threshold: double, left: int, right: int, share: double>>"


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the trigram ``dictionary`` used to compute its features.

    A node routes a candidate ``left`` if its ``feature`` is at most the ``threshold``. A leaf
    points to itself and stores the fraction of real secrets among its training rows in ``share``.
    """

    dictionary: frozenset[str]
    nodes: list[dict]
    roots: list[int]
    depth: int

    def probability(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the predicted probability that a candidate is a real secret."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), TREE_NODES_SCHEMA)
        levels = F.sequence(F.lit(1), F.lit(self.depth))

        def predict(features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = features[node["feature"]] <= node["threshold"]
                return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                return acc + F.aggregate(levels, nodes[root], descend)["share"]

            return F.aggregate(F.lit(self.roots), F.lit(0.0), add_tree_score) / len(
                self.roots
            )

        return bind_value(
            describe(value, before, after, path, self.dictionary), predict
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``word`` of 3 to 20 lowercase ASCII letters."""
    word = F.col("word")
    words = docs.select(
        F.explode(split_on_separators(text_or_empty(), "\n.,")).alias("word")
    )
    is_ascii = F.octet_length(word).between(3, 20) & (
        F.length(word) == F.octet_length(word)
    )
    word_counts = materialize(words.filter(is_ascii).groupBy(word).count())
    return word_counts.filter(word.rlike(r"^[a-z]+\z"))


def build_trigram_dictionary(vocabulary: DataFrame) -> frozenset[str]:
    """Return the vocabulary's common trigrams plus those of ``CODE_WORDS`` (at most 26 ** 3)."""
    trigrams = F.explode(
        F.regexp_extract_all("word", F.lit("(?=([a-z]{3}))"), 1)
    ).alias("triple")
    counts = (
        vocabulary.select(trigrams, "count")
        .groupBy("triple")
        .agg(F.sum("count"))
        .collect()
    )
    dictionary = {word[i : i + 3] for word in CODE_WORDS for i in range(len(word) - 2)}
    remaining = DICTIONARY_COVERAGE * sum(count for _, count in counts)
    for trigram, count in sorted(counts, key=lambda row: (-row[1], row[0])):
        if remaining > 0:
            dictionary.add(trigram)
        remaining -= count
    return frozenset(dictionary)


def train_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    num_trees: int = 32,
    max_depth: int = 10,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretModel:
    """Train the forest on findings (``before``, ``value``, ``after``, ``path``, ``is_secret``).

    At most ``max_findings`` rows are sampled by hash. Rows without a value or a label are dropped,
    and other nulls become empty strings. Raises ``ValueError`` if no rows remain.
    """
    spark = findings.sparkSession
    cols = [F.col(name) for name in ("value", "before", "after", "path")]
    sample = (
        findings.select(*cols, F.col("is_secret").cast("double").alias("label"))
        .filter("value <> '' AND label IS NOT NULL")
        .fillna("")
        .orderBy(F.xxhash64(*cols), "label")
        .limit(max_findings)
    )
    examples = materialize(
        sample.select(describe(*cols, dictionary).alias("features"), "label")
    )
    if examples.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    ).fit(examples.withColumn("features", array_to_vector("features")))

    folder = new_run_folder(spark, "forest")
    forest.save(folder)
    node_rows = sorted(
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    )
    Folder(spark, folder).remove()
    node_index = {(node.treeID, node.id): i for i, node in enumerate(node_rows)}
    nodes = [
        {
            "feature": max(node.split.featureIndex, 0),
            "threshold": sum(node.split.leftCategoriesOrThreshold),
            "left": node_index.get((node.treeID, node.leftChild), i),
            "right": node_index.get((node.treeID, node.rightChild), i),
            "share": sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1),
        }
        for i, node in enumerate(node_rows)
    ]
    return SecretModel(
        dictionary, nodes, [node_index[tree, 0] for tree in range(num_trees)], max_depth
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Scan each full ``text`` and add or overwrite the ``findings`` and ``redacted`` columns.

    A finding has a ``start`` (0-based, in code points), ``length``, ``probability`` and an
    ``is_secret`` flag, set if the probability reaches ``threshold``. Only flagged findings are
    redacted. A null text has no findings and stays null; a null in ``path_col`` is treated as an
    empty path. Rows are scanned independently.
    """
    text, values, gaps, scores = map(F.col, ("text", "values", "gaps", "chances"))

    def score_candidate(value: Column, i: Column) -> Column:
        # Include the previous candidate: a long variable name is one, but is also its value's context.
        before = F.concat_ws("", F.get(values, i - 1), gaps[i])
        context = F.array(
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
        )
        return bind_value(
            context, lambda ctx: model.probability(value, ctx[0], ctx[1], F.col("path"))
        )

    def build_finding(end: Column, i: Column) -> Column:
        return F.struct(
            (end - F.length(values[i])).cast("long").alias("start"),
            F.length(values[i]).cast("long").alias("length"),
            scores[i].alias("probability"),
            (scores[i] >= threshold).alias("is_secret"),
        )

    def redact(value: Column, i: Column) -> Column:
        output_value = F.when(scores[i] >= threshold, replacement).otherwise(value)
        return F.concat(output_value, gaps[i + 1])

    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")
    rows = docs.select("text", path, F.struct("*").alias("row"))
    for column in (
        F.regexp_extract_all(text_or_empty(), F.lit(CANDIDATE_PATTERN), 0).alias(
            "values"
        ),
        F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN))
        .otherwise(F.array(text))
        .alias("gaps"),
        F.transform(values, score_candidate).alias("chances"),
    ):
        rows = with_struct_fields(rows, F.struct(column))

    end_offsets = _prefix_sums(
        F.transform(values, lambda v, i: F.length(gaps[i]) + F.length(v))
    )
    row = (
        F.col("row")
        .withField("findings", F.transform(end_offsets, build_finding))
        .withField(
            "redacted", F.concat(gaps[0], F.array_join(F.transform(values, redact), ""))
        )
    )
    return rows.select(row.alias("row")).select("row.*")


def redact_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Redact secrets in ``text``, keeping all rows of ``docs`` and adding no columns.

    If an ``n_chars`` column exists, it is updated for rows whose text changed.
    """
    rows = docs.select(
        "text", F.col(path_col).alias("path"), F.struct("*").alias("row")
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("redacted") != F.col("text"), F.length("redacted"))
        length = length.cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return scan_secrets(rows, model, "path").select(row.alias("row")).select("row.*")


def describe(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: frozenset[str],
) -> Column:
    """Compute the features of a non-empty candidate as an array of doubles."""

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    def in_dictionary(trigram: Column) -> Column:
        return (
            F.substr(F.lit(flags), F.conv(trigram, 36, 10).cast("int") + 1, F.lit(1))
            == b"\1"
        )

    # Lookup table with one byte per trigram, indexed by the trigram parsed as a base-36 number.
    flags = bytearray(36**3)
    for known_trigram in dictionary:
        flags[int(known_trigram, 36)] = 1
    trigrams = F.regexp_extract_all(F.lower(value), F.lit("(?=([a-z]{3}))"), 1)
    features = {
        "length": F.length(value),
        "transitions": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "digits": match_ratio(r"\d"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio(r"[\W_]"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "dictionary_coverage": F.size(F.filter(trigrams, in_dictionary))
        / F.length(value),
        "known_prefix": value.rlike(KNOWN_PREFIX_PATTERN),
        "placeholder": value.rlike(PLACEHOLDER_PATTERN),
        "sample_path": path.rlike(SAMPLE_PATH_PATTERN),
        "config_path": path.rlike(CONFIG_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "after_secret_word": before.rlike(rf"(?i){SECRET_KEYWORD_PATTERN}\W{{1,5}}\z"),
        "after_harmless_word": before.rlike(
            rf"(?i){BENIGN_KEYWORD_PATTERN}\W{{1,5}}\z"
        ),
        "near_secret_word": F.concat_ws(" ", before, after).rlike(
            f"(?i){SECRET_KEYWORD_PATTERN}"
        ),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array takes quadratic time."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def compute_sums(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, add_shifted)

    return bind_value(values, compute_sums)
