"""Column functions on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def review_time(ts: Column) -> Column:
    """The instant ``ts`` seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of epoch seconds, computed from the day number so
    that the session time zone plays no part."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int"))


def review_year(ts: Column) -> Column:
    """Calendar year of the rating in UTC."""
    return F.year(utc_date(ts))


def review_month(ts: Column) -> Column:
    """Calendar month (1 to 12) of the rating in UTC."""
    return F.month(utc_date(ts))
