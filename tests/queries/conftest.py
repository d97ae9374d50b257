"""The queries' results over the sample tables with the odd rows added."""

from unittest.mock import patch

import pytest

from marketmill.cli import QUERIES
from marketmill.operators import sequences
from tests.support.together import run_queries_concurrently


@pytest.fixture(scope="session")
def run(request, spark, data):
    """Run a query, with blocks so small that the samples' busiest keys are cut.

    If most queries are to be tested, all of them are computed up front, side by side.
    """
    small_blocks = patch.object(sequences, "ROWS_PER_BLOCK", 500)
    wanted = sum("run" in test.fixturenames for test in request.session.items)
    with small_blocks:
        ready = run_queries_concurrently(
            spark, data.folder, QUERIES if 2 * wanted > len(QUERIES) else []
        )

    def result(query, **options):
        if ready and not options:
            return ready[query.__name__].result()
        with small_blocks:
            return query(spark, data.folder, **options)

    return result
