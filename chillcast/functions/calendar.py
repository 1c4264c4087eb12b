"""Calendar features of a day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(day: Column) -> Column:
    """Monday 0 .. Sunday 6 (Spark's ``weekday``; ``dayofweek`` starts on Sunday)."""
    return F.weekday(day).cast("int")


def is_weekend(day: Column) -> Column:
    return day_of_week(day).isin(5, 6).cast("int")


def month_start(day: Column) -> Column:
    """First day of the day's month, as a date."""
    return F.trunc(day, "month")


def utc_midnight(day: Column) -> Column:
    """The start of a date in UTC as a timestamp (the session runs in UTC)."""
    return F.to_timestamp(day)
