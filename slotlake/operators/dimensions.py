"""Dimensions: patients, doctors, clinics, calendars, bookings and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.config import OPEN_END
from slotlake.functions.dates import date_spine, day_of_week, week_start
from slotlake.sources.schemas import DECLARED_COLUMNS


def dim_patients(stg: DataFrame) -> DataFrame:
    return stg.select(*DECLARED_COLUMNS["patients"])


def dim_doctors(stg: DataFrame) -> DataFrame:
    return stg.select(*DECLARED_COLUMNS["doctors"])


def dim_clinics(stg: DataFrame) -> DataFrame:
    return stg.select(*DECLARED_COLUMNS["clinics"])


def dim_calendars(stg: DataFrame, open_end: dt.datetime = OPEN_END) -> DataFrame:
    """Calendars with NULL removed_at replaced by the open-end sentinel."""
    cols = DECLARED_COLUMNS["calendars"]
    return stg.select(*[
        F.coalesce(F.col(c), F.lit(open_end).cast("timestamp_ntz")).alias(c) if c == "removed_at"
        else F.col(c) for c in cols])


BOOKING_DIM_COLUMNS = ["booking_id", "patient_id", "booking_type", "booked_by",
                       "booked_calendar_id", "doctor_id", "booking_date_time"]


def _booking_dim_cols(df: DataFrame) -> DataFrame:
    return df.select("booking_id", "patient_id", "booking_type", "booked_by",
                     F.col("calendar_id").alias("booked_calendar_id"), "doctor_id",
                     "booking_date_time")


def dim_bookings(patient: DataFrame, external: DataFrame, with_feed: bool = False) -> DataFrame:
    """Both booking feeds stacked, all rows kept, calendar renamed.

    ``with_feed`` adds the source feed ('patient' or 'external').
    """
    p, e = _booking_dim_cols(patient), _booking_dim_cols(external)
    if with_feed:
        p = p.withColumn("feed", F.lit("patient"))
        e = e.withColumn("feed", F.lit("external"))
    return p.unionByName(e)


def dim_dates(spark: SparkSession, start: dt.date, end: dt.date,
              as_written: bool = False) -> DataFrame:
    """Date dimension for the spine [start, end).

    A week (Monday to Sunday) is full when all seven days fall inside one
    month and inside the spine.  ``as_written`` leaves end_of_week NULL
    for days whose Monday precedes the spine (the literal rule takes the
    end of a week from its Monday's row).
    Everything is per-row arithmetic plus one aggregate over the spine.
    """
    spine = date_spine(spark, start, end)
    monday = week_start("date_day")
    sunday = F.date_add(monday, 6)
    first, last = F.lit(start), F.date_sub(F.lit(end), 1)
    days = spine.select(
        "date_day",
        F.trunc("date_day", "month").alias("year_month"),
        ((F.trunc(monday, "month") == F.trunc(sunday, "month"))
         & (monday >= first) & (sunday <= last)).alias("is_full_week"),
        monday.alias("beginning_of_week"),
        day_of_week("date_day").alias("day_of_week"),
        (F.when(monday >= first, sunday) if as_written else sunday).alias("end_of_week"),
    )
    weeks = full_weeks_per_month(days, include_empty=not as_written)
    out = days.join(F.broadcast(weeks), "year_month", "left")
    if not as_written:
        out = out.withColumn("number_of_full_weeks", F.coalesce("number_of_full_weeks", F.lit(0)))
    return out.select("date_day", "year_month", "is_full_week", "beginning_of_week",
                      "day_of_week", "end_of_week",
                      F.col("number_of_full_weeks").cast("bigint").alias("number_of_full_weeks"))


def full_weeks_per_month(days: DataFrame, include_empty: bool = True) -> DataFrame:
    """Distinct full weeks per month of a day table with week attributes.

    ``include_empty`` keeps months without a full week with a count of 0.
    """
    counted = F.count_distinct(F.when(F.col("is_full_week"), F.col("beginning_of_week")))
    src = days if include_empty else days.where("is_full_week")
    return (src.groupBy("year_month")
            .agg(counted.cast("bigint").alias("number_of_full_weeks")))


def monthly_full_weeks(dates: DataFrame) -> DataFrame:
    """(year_month, number_of_full_weeks) from a built date dimension."""
    return dates.select("year_month", "number_of_full_weeks").distinct()
