"""SQL expressions for content-hash keys."""

from __future__ import annotations

from marketmill.functions.documents import to_canonical_json
from marketmill.providers import Provider


def surrogate_key(*values: str) -> str:
    """Compute the MD5 of the values cast to strings and joined by '-', treating null as empty."""
    string_exprs = ", ".join(
        f"coalesce(CAST({value} AS string), '')" for value in values
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def raw_text_key(provider: Provider) -> str:
    """Build a key from a raw row's exact text, so a reformatted copy gets a different key."""
    return surrogate_key("raw_value", *provider.key_columns)


def content_key(provider: Provider, document: str, known_text: str = "NULL") -> str:
    """Build a key from a parsed document, ignoring JSON key order, whitespace and escaping.

    When ``known_text`` is non-null, it is used as the canonical JSON and the document is not read.
    """
    canonical_json = f"coalesce({known_text}, {to_canonical_json(document)})"
    return surrogate_key(canonical_json, *provider.key_columns)


def row_hash(*values: str) -> str:
    """Hash values for change detection. Unlike in a surrogate key, null and '' are distinct."""
    return surrogate_key(*(f"md5(CAST({value} AS string))" for value in values))


def table_checksum(*values: str) -> str:
    """Aggregate all rows, including duplicates, into an order-independent checksum."""
    numeric_hash = (
        f"CAST(conv(left({row_hash(*values)}, 16), 16, 10) AS decimal(38, 0))"
    )
    return surrogate_key("count(*)", f"sum({numeric_hash})")
