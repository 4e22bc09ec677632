"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(utc_day_number(timestamp))
