"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(c: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def utc_hour(c: str) -> Column:
    """The start of the hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(c)) / 3600) * 3600)
