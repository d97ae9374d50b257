"""Compare queries with their reference SQL in DuckDB on the unmodified sample tables."""

import duckdb
import pytest

from marketmill.cli import QUERIES
from marketmill.crosscheck import get_reference_sql
from marketmill.sources.inputs import SCHEMAS, input_path
from tests.support.compare import assert_rows
from tests.support.together import run_queries_concurrently

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def database(samples):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(samples, name)}'"
            )
        yield connection


@pytest.fixture(scope="module")
def results(spark, samples):
    return run_queries_concurrently(spark, samples, QUERIES_WITH_SQL)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(database, results, name):
    expected = database.sql(get_reference_sql(QUERIES[name]))
    actual = results[name].result()
    assert actual.columns == expected.columns
    assert_rows(actual, actual.schema.toDDL(), expected.fetchall())
