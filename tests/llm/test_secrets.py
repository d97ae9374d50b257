"""Tests for secret scanning on unseen text. All credentials here are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from marketmill.llm import queries, secrets

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)
PLANTED_SECRET_PATTERN = (
    r'AKIA[A-Z0-9]{16}|(?<=password=)[0-9a-f]{12,}|(?<=token = ")[0-9a-f]{12,}'
)


@pytest.fixture(scope="module")
def model(spark, samples):
    return queries.build_secret_model(queries.read_table(spark, samples, "documents"))


def found_in(row):
    return [row.text[f.start : f.start + f.length] for f in row.findings if f.is_secret]


def test_distinguishes_secrets_from_similar_strings(documents, model):
    rng = random.Random(4)

    def random_string(size, alphabet=string.ascii_letters + string.digits):
        return "".join(rng.choices(alphabet, k=size))

    hex_digits, cases = "0123456789abcdef", []
    for _ in range(10):
        cases += [
            ("use {} here", "AKIA" + random_string(16, string.ascii_uppercase), True),
            ("{}", "ghp_" + random_string(36), True),
            ("my password={}. Next", random_string(18, hex_digits), True),
            ('token = "{}"', random_string(40, hex_digits), True),
            ("export STRIPE_SECRET_KEY='{}'", random_string(32), True),
            ("mysql://root:{}@db.example/shop", random_string(14), True),
            ("fixed in commit {}", random_string(40, hex_digits), False),
            ("sha256: {}", random_string(64, hex_digits), False),
            ("card {} expires", random_string(16, string.digits), False),
        ]
    harmless = [
        "AbstractConnectionFactoryBuilder",
        "password: required",
        "token=YOUR_TOKEN_HERE",
    ]
    cases += [("{}", text, False) for text in harmless]
    docs = documents((0, template.format(value)) for template, value, _ in cases)
    for row, (template, value, is_secret) in zip(
        secrets.scan_secrets(docs, model).collect(), cases
    ):
        assert found_in(row) == [value] * is_secret, row
        assert row.redacted == template.format("[SECRET]" if is_secret else value)


@pytest.mark.parametrize(
    ("label", "headers", "line_break"),
    [
        ("OPENSSH PRIVATE KEY", [], "\n"),
        ("PRIVATE KEY", [], r"\n"),
        (
            "RSA PRIVATE KEY",
            ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""],
            "\r\n",
        ),
        ("PGP PRIVATE KEY BLOCK", ["Version: Tool 2.1 (Linux)", ""], "\n"),
    ],
)
def test_redacts_entire_private_key(documents, model, label, headers, line_break):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits + "+/"
    body = ["".join(rng.choices(alphabet, k=64)) for _ in range(25)]
    key = line_break.join(
        [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"]
    )
    unterminated = f"-----BEGIN {label}-----" + " a -" * 50_000
    docs = documents([(1, f'{{"first": "{key}"}} and {key} too'), (2, unterminated)])
    actual = [row.text for row in secrets.redact_secrets(docs, model).collect()]
    assert actual == ['{"first": "[SECRET]"} and [SECRET] too', unterminated]


def test_detects_private_key_after_any_prefix(documents, model):
    rng = random.Random(6)
    alphabet = string.ascii_letters + string.digits + "+/"
    # Synthetic test data: random characters, not a real key.
    body = ["".join(rng.choices(alphabet, k=64)) for _ in range(25)]
    key = r"\n".join(
        ["-----BEGIN PRIVATE KEY-----", *body, "-----END PRIVATE KEY-----"]
    )
    prefixes = [
        r'{"pem": "-----END CERTIFICATE-----\n',
        r"\r\n",
        "-----END CERTIFICATE-----",
    ]
    prefixes += ["x", "attached", "name=bundle", "blob=" + "a1" * 100_000]
    docs = documents((0, rf"{prefix}{key}\n") for prefix in prefixes)
    for row in secrets.scan_secrets(docs, model).collect():
        assert key in found_in(row) and row.redacted.endswith(r"[SECRET]\n"), row.text[
            :50
        ]


def test_redaction_handles_edge_cases(documents, model, prose):
    leak = "😀 password=9f3c1e7ab2d84c05 "
    long_text = prose(50_000)
    redacted = "😀 password=[SECRET] "
    cases = {
        None: None,
        "": "",
        leak * 3000: redacted * 3000,
        long_text + leak: long_text + redacted,
    }
    cases |= {blob: blob for blob in ("a1" * 100_000, "=" * 10_000)}
    rows = [(None, text, None, None) for text in [*cases, *cases]]
    docs = documents(rows).withColumns(
        {name: F.lit(1) for name in ("path", "redacted", "values")}
    )
    redacted_df = secrets.redact_secrets(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(text, text and len(text) or None) for text in cases.values()]
    assert [(row.text, row.n_chars) for row in redacted_df.collect()] == expected * 2
    assert secrets.redact_secrets(documents([]), model).collect() == []


def test_model_learns_from_reviewed_findings(documents, table):
    reviewed = [
        ("key=", f"{7919 * i:016x}", None, path, path == ".env")
        for i in range(40)
        for path in (".env", "tests/keys.py")
    ]
    reviewed += [(None, None, None, None, True), ("key=", "unreviewed", "", "", None)]
    model = secrets.train_secret_model(table(FINDINGS_SCHEMA, reviewed), frozenset())
    docs = documents(
        (1, "key=00000000000a1b2c", "en", path) for path in (".env", "tests/a.py")
    )
    assert [
        len(found_in(row)) for row in secrets.scan_secrets(docs, model).collect()
    ] == [1, 0]
    with pytest.raises(ValueError):
        secrets.train_secret_model(table(FINDINGS_SCHEMA, []), frozenset())


def test_scans_samples_without_python_udfs_or_shuffle(spark, samples, model, capsys):
    scanned_df = secrets.scan_secrets(
        spark.read.parquet(f"{samples}/documents.parquet"), model
    )
    rows = scanned_df.collect()
    assert [found_in(row) for row in rows] == [
        re.findall(PLANTED_SECRET_PATTERN, row.text) for row in rows
    ]
    assert any(map(found_in, rows))
    scanned_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
