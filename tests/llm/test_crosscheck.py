"""Cross-check corpus queries against equivalent SQL run in DuckDB."""

from collections import Counter

import duckdb
import pytest

from marketmill.llm import crosscheck, queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicates,
            crosscheck.NEAR_DUPLICATES_SQL,
            id="near_duplicates",
        ),
        pytest.param(
            queries.license_labels, crosscheck.BASE_LICENSE_MENTIONS_SQL, id="licenses"
        ),
    ],
)
def test_query_matches_reference_sql(spark, samples, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{samples}/documents.parquet").create_view("documents")
        expected = connection.sql(statement)
        actual = query(spark, samples).select(expected.columns).collect()
        assert Counter(map(tuple, actual)) == Counter(expected.fetchall())
