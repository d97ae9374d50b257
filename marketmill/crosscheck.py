"""DuckDB reference SQL for every query with an exactly specified result.

The SQL files live in the ``sql`` folder next to each query's module and share no code with it. They
favour obvious correctness over performance, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(query: Callable) -> str | None:
    """Return a SQL statement that reproduces ``query`` from the input tables, if one exists."""
    package = query.__module__.rpartition(".")[0]
    query_file = files(package) / "sql" / f"{query.__name__}.sql"
    if not query_file.is_file():
        return None
    cte_files = sorted(
        (files("marketmill.entities") / "sql").iterdir(), key=lambda file: file.name
    )
    entity_ctes = ",\n".join(cte_file.read_text().strip() for cte_file in cte_files)
    return f"WITH RECURSIVE\n{entity_ctes}\nSELECT * FROM (\n{query_file.read_text()})"
