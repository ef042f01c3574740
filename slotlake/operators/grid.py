"""The dense calendar-day grid (the DAILY fact).

Every active calendar gets one row per day of each month from its creation
month to its removal month (whole months, clipped to the date spine and to
the run month), carrying that day's bookings or one empty row.

Plan shape: instead of a range join of calendars against dates, each
calendar row is expanded to its (at most spine-length) list of months and
joined to the broadcast date dimension on ``year_month``, an equi-join.
Booked rows are found by joining bookings (the large side) to calendar
months, so a hot calendar or day is a skewed *inner* join that adaptive
execution can split.  Empty days never travel as day rows: bookings are
reduced to one booked-day bit mask per calendar-month, joined to the
calendar-months at month grain, and the free days are expanded afterwards
against the broadcast dates.  A stored grid is gathered by month before
that, so neither empty days nor row keys are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import MAX_SPINE_DAYS
from slotlake.functions.keys import surrogate_key

DATE_COLUMNS = ["date_day", "year_month", "is_full_week", "beginning_of_week", "end_of_week",
                "number_of_full_weeks"]
BOOKING_COLUMNS = ["booking_id", "patient_id", "booking_type", "booked_by",
                   "booked_calendar_id", "doctor_id", "booking_date_time"]
DAILY_COLUMNS = ["date_day", "year_month", "is_full_week", "beginning_of_week", "end_of_week",
                 "calendar_id", "number_of_full_weeks", "booking_id", "patient_id", "booking_type",
                 "booked_by", "booked_calendar_id", "doctor_id", "booking_date_time",
                 "booking_calendar_daily_pk"]


def small_dates(dates: DataFrame) -> DataFrame:
    """The date dimension marked for broadcast; its size is the spine length."""
    return F.broadcast(dates)


def calendar_months(calendars: DataFrame, start: dt.date, end: dt.date,
                    as_of: dt.date) -> DataFrame:
    """(calendar_id, year_month) for each calendar row's active months.

    The range is clamped to the spine and the run month before exploding,
    so an open-ended calendar yields at most the spine's months.  A removal
    before creation, or a NULL creation time, yields no months.
    """
    last_day = min(end - dt.timedelta(days=1), as_of)
    lo = F.greatest(F.trunc(F.to_date("created_at"), "month"), F.trunc(F.lit(start), "month"))
    hi = F.least(F.trunc(F.to_date("removed_at"), "month"), F.trunc(F.lit(last_day), "month"))
    return (calendars
            .select("calendar_id", lo.alias("_lo"), hi.alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .select("calendar_id",
                    F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("year_month")))


def active_days(calendars: DataFrame, dates: DataFrame, start: dt.date, end: dt.date,
                as_of: dt.date) -> DataFrame:
    """(calendar_id, date columns) for every active calendar-day."""
    months = calendar_months(calendars, start, end, as_of)
    return months.join(small_dates(dates.select(*DATE_COLUMNS)), "year_month")


def _on_calendars(calendars: DataFrame, bookings: DataFrame, start: dt.date, end: dt.date,
                  as_of: dt.date) -> DataFrame:
    """Bookings with every row of their calendar that is active in the visit month."""
    months = calendar_months(calendars, start, end, as_of)
    day = F.to_date("booking_date_time")
    dated = (bookings
             .where(F.col("booked_calendar_id").isNotNull() & F.col("booking_date_time").isNotNull()
                    & (day >= F.lit(start)) & (day < F.lit(end)))
             .select(*BOOKING_COLUMNS, F.trunc(day, "month").alias("year_month")))
    return (dated.join(months,
                       (dated["booked_calendar_id"] == months["calendar_id"])
                       & (dated["year_month"] == months["year_month"]))
            .drop(months["year_month"]))


def booked_rows(calendars: DataFrame, bookings: DataFrame, dates: DataFrame,
                start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """Grid rows that carry a booking: one per (calendar row, booking).

    Bookings attach to a calendar active in the visit month, on the visit
    day; bookings off the grid (calendar inactive, outside the spine or
    after the run month) drop out.  NULL calendar or visit time never match.
    What a date says of itself is added last, so that it is never shuffled.
    """
    return (_on_calendars(calendars, bookings, start, end, as_of).drop("year_month")
            .withColumn("date_day", F.to_date("booking_date_time"))
            .join(small_dates(dates.select(*DATE_COLUMNS)), "date_day"))


def _day_bit(day) -> Column:
    """A one-bit mask for the day of the month (bit 0 = the 1st)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day) - 1)


def booked_day_masks(bookings: DataFrame) -> DataFrame:
    """(calendar_id, year_month, booked_mask): which days of each
    calendar-month have at least one booking, as a 31-bit mask.

    One row per calendar-month, combined map-side, so a hot calendar or
    day reduces to a single partial row per task.
    """
    day = F.to_date("booking_date_time")
    return (bookings
            .where(F.col("booked_calendar_id").isNotNull() & F.col("booking_date_time").isNotNull())
            .select(F.col("booked_calendar_id").alias("calendar_id"),
                    F.trunc(day, "month").alias("year_month"), _day_bit(day).alias("_bit"))
            .groupBy("calendar_id", "year_month")
            .agg(F.bit_or("_bit").alias("booked_mask")))


def daily_parts(calendars: DataFrame, bookings: DataFrame, start: dt.date, end: dt.date,
                as_of: dt.date) -> DataFrame:
    """The grid before its days are written out: a row for each booking on a
    calendar, and one for each calendar-month with a mask of its booked days.

    These rows are few and short, so they are what should be moved about;
    ``fill_days`` makes the grid of them.
    """
    if (end - start).days > MAX_SPINE_DAYS:
        raise ValueError("date spine too long to broadcast")
    booked = _on_calendars(calendars, bookings, start, end, as_of)
    months = calendar_months(calendars, start, end, as_of)
    masked = months.join(booked_day_masks(bookings), ["calendar_id", "year_month"], "left")
    return booked.unionByName(
        masked.withColumn("booked_mask", F.coalesce("booked_mask", F.lit(0).cast("long"))), allowMissingColumns=True)


def fill_days(parts: DataFrame, dates: DataFrame, as_written: bool = False) -> DataFrame:
    """The dense calendar-day fact with its row key, from ``daily_parts``.

    Calendar-months get a row for each day without a booking.  The key hashes
    date_day, calendar_id and booking_id; ``as_written`` hashes only date_day
    and booking_id (the literal key rule), so that empty calendar-days of one
    date share a key.
    """
    month = F.sequence("year_month", F.last_day("year_month"))
    free = F.filter(month, lambda day: F.col("booked_mask").bitwiseAND(_day_bit(day)) == 0)
    days = F.when(F.col("booked_mask").isNull(), F.array(F.to_date("booking_date_time"))).otherwise(free)
    daily = (parts.select("calendar_id", *BOOKING_COLUMNS, F.explode(days).alias("date_day"))
             .join(small_dates(dates.select(*DATE_COLUMNS)), "date_day"))
    key = (surrogate_key("date_day", "booking_id") if as_written
           else surrogate_key("date_day", "calendar_id", "booking_id"))
    return daily.select(*DAILY_COLUMNS[:-1]).withColumn("booking_calendar_daily_pk", key)
