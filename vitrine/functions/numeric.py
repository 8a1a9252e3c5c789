"""Safe arithmetic and rounding with the semantics the marts need.

ANSI mode raises on division by zero, so ratios divide by ``nullif(b, 0)``.
Rounding is half away from zero on the scaled value, which keeps results equal
to other SQL engines on values that sit on a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def round_half_away(c: Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals."""
    scale = float(10**digits)
    return F.round(c.cast("double") * F.lit(scale)) / F.lit(scale)


def rate(flag: Column) -> Column:
    """Aggregate: share of rows whose flag is true; a NULL flag counts as false."""
    return F.avg(F.when(flag, F.lit(1.0)).otherwise(F.lit(0.0)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_time_on(date: Column, hour: int = 0) -> Column:
    """The instant ``hour``:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(86400) + F.lit(hour * 3600))
