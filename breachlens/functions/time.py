"""Calendar buckets of timestamps in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def utc_year(c) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_day(c))


def utc_month(c) -> Column:
    """First day of the UTC month holding a timestamp."""
    return F.trunc(utc_day(c), "month")
