"""Synthetic labeled findings to bootstrap training until real findings have been reviewed.

The credentials follow publicly documented formats but are derived from hashes, so none is real.
Benign lookalikes, and the context around both classes, use the corpus's own vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefixes that directly precede credentials, benign values, or either.
SECRET_PREFIXES = (
    "password=",
    "password: ",
    "passwd = '",
    "DB_PASSWORD=",
    'token = "',
    "token=",
    "auth_token: ",
    '"api_key": "',
    "API_KEY=",
    "apikey=",
    "secret = ",
    "client_secret=",
    "access_key: ",
    "pwd=",
    "Authorization: Bearer ",
    "postgres://admin:",
)
BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    "md5 ",
    'id = "',
    "request_id=",
    "etag: ",
    "version=",
    "name: ",
    "class=",
    "revision ",
    "order ",
    "Note: ",
    "color: ",
    "https://example.org/item?ref=",
)
NEUTRAL_PREFIXES = ("", "", "\n", '"', "(")

# Production config and neutral paths; ALL_PATHS adds those that typically hold sample values.
PRODUCTION_PATHS = (
    "",
    "web",
    "forum",
    ".env",
    "config/settings.yaml",
    "deploy/credentials",
    "app.py",
)
ALL_PATHS = (
    *PRODUCTION_PATHS,
    "docs/guide.md",
    "tests/fixtures.json",
    "examples/demo.py",
    "yarn.lock",
)

# Words commonly used in code identifiers.
CODE_WORDS = (
    "account application buffer client config connection controller default environment example "
    "factory handler manager message number options password provider request required response "
    "secret service session settings string token update user value"
).split()


class ExampleSpec(NamedTuple):
    """An example template: a prefix in ``leads``, then one of ``values`` (SQL on random columns)."""

    is_secret: bool
    leads: Sequence[str]
    values: Sequence[str]


RANDOM_VALUE_EXPRS = (
    "left(hex, 12 + size)",
    "left(hex, 12 + size % 10)",
    "left(mixed, 12 + size)",
)
WORD_VALUE_EXPRS = (
    "concat(w1, initcap(w2), initcap(w3))",
    "concat_ws('_', w1, w2, w3)",
    "concat_ws('-', w1, w2, w3, left(digits, 2))",
    "concat_ws('/', w1, w2, w3)",
    "upper(concat_ws('_', w1, w2, w3))",
    "upper(concat(w1, w2))",
    "left(upper(concat(w1, w2, w3)), 16 + size % 8)",
)
EXAMPLE_SPECS = (
    ExampleSpec(
        True,
        NEUTRAL_PREFIXES * 6 + SECRET_PREFIXES + BENIGN_PREFIXES,
        (
            "concat('AKIA', upper(left(mixed, 16)))",
            "concat('ASIA', upper(left(regexp_replace(mixed, '[0-9]', ''), 16)))",
            "concat('ghp_', left(mixed, 36))",
            "concat('ghp_', left(hex, 36))",
            "concat('glpat-', left(mixed, 20))",
            "concat('xoxb-', left(digits, 12), '-', left(mixed, 24))",
            "concat('sk_live_', left(mixed, 24))",
            "concat('AIza', left(mixed, 35))",
            "concat('eyJ', left(mixed, 30), '.eyJ', right(mixed, 40), '.', reverse(mixed))",
            "concat('-----BEGIN PRIVATE KEY-----', repeat(mixed, 9), '-----END PRIVATE KEY-----')",
        ),
    ),
    ExampleSpec(
        True,
        SECRET_PREFIXES,
        (
            *RANDOM_VALUE_EXPRS,
            "concat(left(mixed, 20), '/', right(mixed, 18), '+=')",
            "concat(initcap(w1), left(digits, 1 + size % 4), substr('!#*', 1 + size % 4, 1))",
            "concat(left(mixed, 4 + size % 5), '!', right(mixed, 4))",
        ),
    ),
    ExampleSpec(False, BENIGN_PREFIXES, RANDOM_VALUE_EXPRS),
    ExampleSpec(
        False,
        NEUTRAL_PREFIXES * 3 + BENIGN_PREFIXES,
        (
            "left(hex, 32 + 8 * (size % 5))",
            "left(digits, 16 + size % 2 * size % 7)",
            "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
        ),
    ),
    ExampleSpec(False, NEUTRAL_PREFIXES * 6 + BENIGN_PREFIXES, WORD_VALUE_EXPRS),
    ExampleSpec(
        False,
        SECRET_PREFIXES,
        (
            "w1",
            "concat(w1, '.', w2)",
            "upper(concat('your_', w1, '_here'))",
            "concat('$', upper(w1), '_', upper(w2))",
            "repeat(substr('x*0X', 1 + size % 4, 1), 6 + size)",
            "concat('AKIA', upper(left(mixed, 9)), 'EXAMPLE')",
            "concat('ghp_', repeat('x', 36))",
        ),
    ),
)


def generate_example_findings(
    vocabulary: DataFrame, n_rows: int = 6000, max_words: int = 500
) -> DataFrame:
    """Generate ``n_rows`` rows of (``before``, ``value``, ``after``, ``path``, ``is_secret``).

    Uses at most ``max_words`` values from the ``word`` column of ``vocabulary``, sampled by hash.
    """
    sampled_rows = vocabulary.orderBy(F.xxhash64("word")).take(max_words)
    filler_words = [*CODE_WORDS, *(row.word for row in sampled_rows)]
    digest = F.sha2(F.col("id").cast("string"), 512)
    random_columns = {
        "hex": digest,
        "digits": F.regexp_replace(digest, "[a-f]", ""),
        "mixed": F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", ""),
        "size": _random_index("size", 53),
        "kind": _random_index("kind", len(EXAMPLE_SPECS)) + 1,
        **{f"w{idx}": _random_choice(f"w{idx}", filler_words) for idx in range(1, 8)},
    }

    def select_by_kind(options: list[Column]) -> Column:
        return F.element_at(F.array(*options), F.col("kind"))

    prefix = select_by_kind(
        [_random_choice("lead", spec.leads) for spec in EXAMPLE_SPECS]
    )
    value = select_by_kind(
        [
            F.elt(
                _random_index("value", len(spec.values)) + 1, *map(F.expr, spec.values)
            )
            for spec in EXAMPLE_SPECS
        ]
    )
    is_secret = select_by_kind([F.lit(spec.is_secret) for spec in EXAMPLE_SPECS])
    use_production_path = is_secret & (_random_index("live", 4) > 0)
    path = F.when(
        use_production_path, _random_choice("path", PRODUCTION_PATHS)
    ).otherwise(_random_choice("path", ALL_PATHS))
    return (
        vocabulary.sparkSession.range(0, n_rows, numPartitions=4)
        .withColumns(random_columns)
        .select(
            F.concat_ws(" ", "w4", "w5", prefix).alias("before"),
            value.alias("value"),
            F.concat_ws(" ", F.lit(""), "w6", "w7").alias("after"),
            path.alias("path"),
            is_secret.alias("is_secret"),
        )
    )


def _random_index(salt: str, n_choices: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "id"), n_choices).cast("int")


def _random_choice(salt: str, options: Sequence[str]) -> Column:
    return F.from_json(F.lit(json.dumps(options)), "array<string>")[
        _random_index(salt, len(options))
    ]
