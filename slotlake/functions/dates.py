"""Calendar arithmetic with Monday-based weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

# Longest spine accepted for broadcasting date tables (about 300 years).
MAX_SPINE_DAYS = 110_000


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day with start <= date_day < end; empty when end <= start.

    Built from ``spark.range`` so no list of dates passes through Python.
    """
    days = (end - start).days
    if days <= 0:
        return spark.createDataFrame([], StructType([StructField("date_day", DateType())]))
    if days > MAX_SPINE_DAYS:
        raise ValueError(f"date spine of {days} days exceeds {MAX_SPINE_DAYS}")
    return (spark.range(0, days, 1, numPartitions=1)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp (as a date)."""
    return F.trunc(F.to_date(c) if isinstance(c, str) else c.cast("date"), "month")


def week_start(c: Column | str) -> Column:
    """Monday on or before the day."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "week")


def day_of_week(c: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(F.col(c) if isinstance(c, str) else c) + 1


def days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (NULL if either is NULL)."""
    return F.datediff(later, earlier)


def month_gap(earlier: Column | str, later: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``.

    January 31 to February 1 is 1; January 1 to January 31 is 0.
    """
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l_ = F.col(later) if isinstance(later, str) else later
    return F.months_between(F.trunc(l_, "month"), F.trunc(e, "month")).cast("int")
