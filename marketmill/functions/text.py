"""Expressions for tokenizing and normalizing article titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_distinct_words(title: Column | str) -> Column:
    """Extract distinct lowercase tokens made of Unicode letters and decimal digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def normalize_headline(title: Column | str, publisher: Column | str) -> Column:
    """Lowercase a title, normalize its whitespace and strip its ' - Publisher' suffix."""
    normalized = F.trim(F.regexp_replace(title, r"[ \t\r\n]+", " "))
    suffix = F.concat(F.lit(" - "), publisher)
    without_suffix = F.left(normalized, F.length(normalized) - F.length(suffix))
    return F.lower(
        F.when(normalized.endswith(suffix), without_suffix).otherwise(normalized)
    )
