"""Run-time parameters as columns.

A run time may be a Column (for instance a scalar subquery derived from the
data), an aware or naive ``datetime`` (naive means UTC), or ISO-8601 text.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = Column | datetime | str


def instant(value: Instant) -> Column:
    """A timestamp column for a run time, independent of the session time zone."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def day(value: Column | date | str) -> Column:
    """A date column for a run date."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)
