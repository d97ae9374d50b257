"""Fixtures for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba be bo da di ka ko la li lu ma me na no ra ri sa so ta tu".split()


@pytest.fixture
def prose():
    """Return a factory that generates random text with a given number of words."""
    rng = random.Random(7)

    def generate_text(num_words):
        words = (
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        return " ".join(word + "." * (rng.random() < 0.1) for word in words)

    return generate_text


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text[, lang, source]) rows."""

    def create_documents(rows):
        padded_rows = [(*row, "en", "web")[:4] for row in rows]
        return table(
            DOCUMENT_SCHEMA,
            [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        )

    return create_documents


@pytest.fixture(scope="session")
def sample_rows(samples):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{samples}/{name}.parquet").to_pylist()
