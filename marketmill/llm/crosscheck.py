"""DuckDB SQL reference implementations of corpus queries, used by tests to cross-check results."""

from __future__ import annotations

from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

_TEXTS_CTE = f"""WITH texts AS (
    SELECT doc_id,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered
    FROM documents
)"""


def _load_sql(filename: str) -> str:
    return f"{_TEXTS_CTE}\nSELECT * FROM (\n{(files(__package__) / 'sql' / filename).read_text()})"


NEAR_DUPLICATES_SQL = _load_sql("near_duplicates.sql")
BASE_LICENSE_MENTIONS_SQL = _load_sql("base_license_mentions.sql")
