"""Doctor KPIs as they were known when each month closed, beside the final ones.

Events arrive late and are restated, so a month's figures still move after
its close.  Instead of one build for each month end, every version of an
event carries the closes between which it was the latest one known.  One pass
over the bookings then counts for all closes side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.config import BuildParams
from slotlake.operators.events import EVENT_KEY, VERSION_ORDER, confirmed_creations
from slotlake.sources.schemas import ARRIVAL_COLUMN

FIGURES = ["bookings", "doctors", "engaged_doctors", "new_engaged_doctors"]


def month_starts(first: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months from that of ``first`` up to ``end``, excluded."""
    months = [first.replace(day=1)]
    while (following := (months[-1] + dt.timedelta(days=32)).replace(day=1)) < end:
        months.append(following)
    return months


def known_versions(events: DataFrame, closes: list[dt.date]) -> DataFrame:
    """Each event's versions with ``since`` and ``until``: the closes at which it was the latest known.

    Closes are numbered from 0 and the number after the last one stands for
    today.  A version that a greater one overtook before any close is left
    out, so an event has at most one row for each close.
    """
    since = sum((F.col(ARRIVAL_COLUMN) >= F.lit(c).cast("timestamp_ntz")).cast("int") for c in closes)
    kept = [c for c in events.columns if c not in (EVENT_KEY, "feed")]
    at_close = (events.withColumn("since", since).groupBy(EVENT_KEY, "since")
                .agg(F.max_by(F.struct(*kept), F.struct(*VERSION_ORDER)).alias("version")))
    by_close = Window.partitionBy(EVENT_KEY).orderBy("since")
    order = F.struct(*[F.col(f"version.{c}") for c in VERSION_ORDER])
    # A late version may be older than one that arrived before it.
    latest = at_close.withColumn("version", F.max_by("version", order).over(by_close))
    return (latest.withColumn("until", F.coalesce(F.lead("since").over(by_close), F.lit(len(closes) + 1)))
            .select(EVENT_KEY, "since", "until", "version.*"))


def known(view: int | Column) -> Column:
    """Whether a version is the latest one known at the close of number ``view``."""
    return (F.col("since") <= view) & (F.col("until") > view)


def confirmed_pairs(booked: DataFrame, events: DataFrame, closes: list[dt.date]) -> DataFrame:
    """Booked grid rows with their confirmed creations, each with the closes at which it was known."""
    creations = confirmed_creations(known_versions(events, closes), keep=["since", "until"])
    return booked.join(creations.withColumnRenamed("event_day", "date_day"), ["booking_id", "calendar_id", "date_day"])


def engagement_by_view(pairs: DataFrame, month_weeks: DataFrame, params: BuildParams,
                       views: range) -> tuple[DataFrame, DataFrame]:
    """Whether each doctor-month is ``engaged``, and each doctor's ``first`` engaged month: arrays over ``views``."""
    made = pairs.where((F.col("booked_by") == "doctor") & F.col("doctor_id").isNotNull() & F.col("is_full_week"))
    weekly = made.groupBy("year_month", "doctor_id", "beginning_of_week").agg(F.array(*[
        (F.count_if(known(v)) >= params.doctor_min_bookings)
        & (F.count_if(known(v) & F.col("is_mobile")) >= params.doctor_min_mobile) for v in views]).alias("engaged"))
    monthly = (weekly.groupBy("year_month", "doctor_id")
               .agg(F.array(*[F.count_if(F.get("engaged", F.lit(i))) for i in range(len(views))]).alias("weeks"))
               .join(F.broadcast(month_weeks), "year_month")
               .withColumn("engaged", F.transform("weeks", lambda n: (n > 0) & (n >= F.col("number_of_full_weeks")))))
    first = monthly.groupBy("doctor_id").agg(F.array(*[
        F.min(F.when(F.get("engaged", F.lit(i)), F.col("year_month"))) for i in range(len(views))]).alias("first"))
    return monthly, first


def kpi_changes(booked: DataFrame, events: DataFrame, month_weeks: DataFrame, params: BuildParams) -> DataFrame:
    """Bookings and (newly) engaged doctors of each month, at its close and now.

    ``booked`` holds the grid's booked rows, ``events`` both feeds with their
    arrival times and ``month_weeks`` the full weeks of each month.
    """
    months = month_starts(params.start, params.end)
    closes = [(m + dt.timedelta(days=32)).replace(day=1) for m in months]
    views = range(len(closes) + 1)

    # The close of the row's own month, and the view of today.
    own_close, today = F.months_between("year_month", F.lit(months[0])).cast("int"), F.lit(views[-1])

    pairs = confirmed_pairs(booked, events, closes)
    monthly, first = engagement_by_view(pairs, month_weeks, params, views)
    engaged = monthly.join(first, "doctor_id").select("year_month", "doctor_id", *[
        column for name, view in (("at_close", own_close), ("final", today)) for column in (
            F.get("engaged", view).alias(f"engaged_{name}"), (F.get("first", view) == F.col("year_month")).alias(f"new_engaged_{name}"))])

    counted = (pairs.where(F.col("doctor_id").isNotNull()).groupBy("year_month", "doctor_id")
               .agg(F.count_if(known(own_close)).alias("bookings_at_close"),
                    F.count_if(known(today)).alias("bookings_final"))
               .join(engaged, ["year_month", "doctor_id"], "left"))
    sums = {}
    for view in ("at_close", "final"):
        sums |= {f"bookings_{view}": F.sum(f"bookings_{view}"), f"doctors_{view}": F.count_if(F.col(f"bookings_{view}") > 0),
                 f"engaged_doctors_{view}": F.count_if(f"engaged_{view}"), f"new_engaged_doctors_{view}": F.count_if(f"new_engaged_{view}")}
    names = [f"{figure}_{view}" for figure in FIGURES for view in ("at_close", "final")]
    return (counted.groupBy("year_month").agg(*[sums[n].alias(n) for n in names])
            .where("bookings_at_close > 0 or bookings_final > 0"))
