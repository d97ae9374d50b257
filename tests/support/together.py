"""Run queries concurrently, since a small query spends most of its time on a single core."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

from marketmill.cli import QUERIES


def run_queries_concurrently(spark, data_dir, query_names) -> dict[str, Future]:
    """Return a future of each materialized result. Queries sharing output names run serially."""

    def materialize_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    def select_pool(name):
        shares_outputs = re.search(
            r"\.plans\.|landing_stream|snapshot|article_history",
            get_qualified_name(name),
        )
        return serial_pool if shares_outputs else parallel_pool

    def get_qualified_name(name):
        return f"{QUERIES[name].__module__}.{name}"

    with ThreadPoolExecutor(1) as serial_pool, ThreadPoolExecutor(3) as parallel_pool:
        return {
            name: select_pool(name).submit(materialize_query, name)
            for name in query_names
        }
