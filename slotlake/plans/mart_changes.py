"""Publishing what each night changes in the monthly doctor mart.

Every publication is one stored version with two things for each doctor-month:
the row as last published and the changes that led to it.  Both become
visible together, so a night that is interrupted or repeated neither loses a
change nor publishes it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.config import BuildParams
from slotlake.operators.month_close import confirmed_pairs, engagement_by_view, known
from slotlake.plans.event_loads import run_version
from slotlake.sources.store import TableStore

PUBLISHED = "published_doctor_months"
KEY = ["year_month", "doctor_id"]
FIGURES = ("is_engaged_month boolean, first_engaged_month date, is_first_engaged_month boolean, "
           "nb_of_bookings bigint, nb_of_unique_patient_visits bigint")
CHANGE = f"run_at timestamp_ntz, change string, figures struct<{FIGURES}>"
SCHEMA = f"year_month date, doctor_id bigint, published struct<{FIGURES}>, changes array<struct<{CHANGE}>>"
# Missing nights for which one pass pairs bookings with events, and those whose figures are worked out side by side.
NIGHTS_A_PASS, NIGHTS_AT_ONCE = 124, 31
PAIRS = "_work_known_pairs"
PAIR_COLUMNS = [*KEY, "patient_id", "beginning_of_week", "is_full_week", "booked_by", "is_mobile", "since", "until"]


def mart_by_night(pairs: DataFrame, month_weeks: DataFrame, params: BuildParams, views: range) -> DataFrame:
    """The doctor mart as known on each night of ``views``, side by side.

    ``by_night`` is an array with the figures of a doctor-month for each
    night, NULL where the mart had no such row.  It counts only ``pairs``
    that were known on the night.
    """
    monthly, first = engagement_by_view(pairs, month_weeks, params, views)
    patients = pairs.groupBy(*KEY, "patient_id").agg(F.array(*[F.count_if(known(v)) for v in views]).alias("made"))
    counted = patients.groupBy(*KEY).agg(
        F.array(*[F.sum(F.get("made", F.lit(v))) for v in views]).alias("bookings"),
        F.array(*[F.count_if((F.get("made", F.lit(v)) > 0) & F.col("patient_id").isNotNull()) for v in views]).alias("visits"))

    def figures(bookings, night):
        first_month = F.get("first", night)
        return F.when(bookings > 0, F.struct(
            F.coalesce(F.get("engaged", night), F.lit(False)).alias("is_engaged_month"),
            F.when(first_month <= F.col("year_month"), first_month).alias("first_engaged_month"),
            F.coalesce(first_month == F.col("year_month"), F.lit(False)).alias("is_first_engaged_month"),
            bookings.alias("nb_of_bookings"), F.get("visits", night).alias("nb_of_unique_patient_visits")))

    return (counted.join(monthly.select(*KEY, "engaged"), KEY, "left").join(first, "doctor_id", "left")
            .select(*KEY, F.transform("bookings", figures).alias("by_night")))


def with_changes(by_night: DataFrame, before: DataFrame, nights: list[dt.datetime]) -> DataFrame:
    """Each doctor-month's last figures and its changes since ``before``, the last publication."""
    runs = F.array(*[F.lit(n).cast("timestamp_ntz") for n in nights])
    absent = F.array_repeat(F.lit(None).cast(f"struct<{FIGURES}>"), len(nights))
    rows = (by_night.join(before.select(*KEY, "published"), KEY, "full")
            .withColumn("by_night", F.coalesce("by_night", absent))
            .withColumn("earlier", F.concat(F.array("published"), "by_night")))

    def change(now, night):
        old = F.get("earlier", night)
        kind = F.when(old.isNull(), "added").when(now.isNull(), "removed").otherwise("changed")
        return F.when(~now.eqNullSafe(old), F.struct(
            F.get(runs, night).alias("run_at"), kind.alias("change"), now.alias("figures")))

    return (rows.select(*KEY, F.element_at("by_night", -1).alias("published"),
                        F.array_compact(F.transform("by_night", change)).alias("changes"))
            .where(F.col("published").isNotNull() | (F.size("changes") > 0)))


def publish_missing_nights(store: TableStore, booked: DataFrame, events: DataFrame, month_weeks: DataFrame,
                           params: BuildParams, first: dt.datetime, last: dt.datetime) -> None:
    """Publish the changes of every night from ``first`` to ``last`` that the store lacks."""
    done = store.latest_version(PUBLISHED)
    if done is not None:
        first = dt.datetime.strptime(str(done), "%Y%m%d%H%M%S") + dt.timedelta(days=1)
    missing = [first + dt.timedelta(days=d) for d in range((last - first).days + 1)]
    for start in range(0, len(missing), NIGHTS_A_PASS):
        in_pass = missing[start:start + NIGHTS_A_PASS]
        pairs = confirmed_pairs(booked, events, in_pass).where(F.col("doctor_id").isNotNull())
        pairs = store.write(PAIRS, pairs.select(*PAIR_COLUMNS))
        for at in range(0, len(in_pass), NIGHTS_AT_ONCE):
            nights = in_pass[at:at + NIGHTS_AT_ONCE]
            # Nights are numbered anew from the first of those side by side.
            numbered = pairs.withColumns({c: F.col(c) - at for c in ("since", "until")})
            before = store.read_latest(PUBLISHED)
            if before is None:
                before = store.spark.createDataFrame([], SCHEMA)
            rows = with_changes(mart_by_night(numbered, month_weeks, params, range(len(nights))), before, nights)
            store.write_version(PUBLISHED, run_version(nights[-1]), rows)


def published_changes(store: TableStore) -> DataFrame:
    """Every change published so far; the figures of a removed doctor-month are NULL."""
    folders = [f"{store.path(PUBLISHED)}/v={v}" for v in store.versions(PUBLISHED)]
    rows = store.spark.read.schema(SCHEMA).parquet(*folders) if folders else store.spark.createDataFrame([], SCHEMA)
    return (rows.select(*KEY, F.explode("changes").alias("_change"))
            .select("_change.run_at", *KEY, "_change.change", "_change.figures.*"))
