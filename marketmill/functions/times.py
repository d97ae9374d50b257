"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def stamp(timestamp: datetime) -> str:
    """Format ``timestamp`` as a load timestamp string."""
    return to_naive_utc(timestamp).isoformat(sep=" ", timespec="microseconds")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(stamp(timestamp)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def period_number(timestamp: Column, period_seconds: Column | int) -> Column:
    """Return the index, from the Unix epoch, of the fixed-length period holding ``timestamp``."""
    epoch_seconds = seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
    return F.floor(F.floor(epoch_seconds).cast("long") / period_seconds)


def is_weekday(day: Column | str) -> Column:
    """Check whether ``day`` falls on Monday to Friday."""
    return F.weekday(day) < 5


def next_weekday(day: Column | str) -> Column:
    """Return the first weekday (Monday to Friday) after ``day``."""
    next_date = F.date_add(day, 1)
    return F.when(is_weekday(next_date), next_date).otherwise(F.next_day(day, "Monday"))
