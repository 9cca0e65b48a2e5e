"""Calendar column functions and the date dimension's day generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_day(col: Column | str) -> Column:
    """Calendar date of a zone-less timestamp (independent of the session zone)."""
    return _c(col).cast("date")


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(col), "month")


def week_start(col: Column | str) -> Column:
    """Monday on or before the date, as a date."""
    return F.trunc(_c(col), "week")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end`` (midnights crossed), as bigint."""
    return F.datediff(_c(end), _c(start)).cast("bigint")


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Hours from ``start`` to ``end``, to the second, whatever the session zone."""
    def seconds(at: Column) -> Column:
        return F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)

    end, start = _c(end), _c(start)
    return days_between(to_day(end), to_day(start)) * 24 + (seconds(end) - seconds(start)) / 3600


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in ``date_day``."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day")))
