"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: str) -> Column:
    """Return the first day (Monday) of the UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(timestamp), "month")
