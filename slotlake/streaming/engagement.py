"""Weekly doctor engagement kept current from the event streams.

Each stored event knows which doctor weeks it counts in.  When a later
version of it arrives, its old contribution is taken back and the new one
added, however old the week is.  A micro-batch first writes the new counts of
the weeks it changes; only then are the stored tables updated, from what was
written.  A batch that is repeated after a stop finds its counts and updates
the tables to the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.functions.rows import latest_per_key
from slotlake.operators.events import (
    EVENT_KEY, VERSION_ORDER, confirmed_creations, event_partition, latest_versions)
from slotlake.sources.store import TableStore
from slotlake.streaming.events import _run, read_feed_stream

EVENTS = "engagement_events"
WEEKS = "doctor_weeks"
ARRIVED = "_arrived_events"
CHANGED = "_changed_weeks"
VISITS = "doctor_made_visits"
WEEK_KEY = ["doctor_id", "beginning_of_week"]
COUNTS = ["number_of_bookings", "number_of_bookings_w_mobile_app"]
WEEKS_SCHEMA = f"year_month date, doctor_id bigint, beginning_of_week date, {' bigint, '.join(COUNTS)} bigint"
MONDAY = dt.date(1970, 1, 5)


def _week_part() -> Column:
    """Stored partition of a week: its block of four weeks."""
    return F.floor(F.datediff("beginning_of_week", F.lit(MONDAY)) / 28).cast("bigint")


def doctor_made_visits(booked: DataFrame) -> DataFrame:
    """The doctor weeks that a creation event of each booking, calendar and day counts in."""
    made = booked.where((F.col("booked_by") == "doctor") & F.col("doctor_id").isNotNull() & F.col("is_full_week"))
    keys = ["booking_id", "calendar_id", "date_day"]
    return (made.groupBy(*keys, "year_month", *WEEK_KEY).agg(F.count(F.lit(1)).alias("bookings"))
            .groupBy(*keys).agg(F.collect_list(F.struct("year_month", *WEEK_KEY, "bookings")).alias("visits")))


def _contributions(events: DataFrame, sign: int) -> DataFrame:
    """What events count for in each doctor week, taken back with a ``sign`` of -1."""
    counted = events.select("is_mobile", F.inline("visits"))
    return counted.select("year_month", *WEEK_KEY, (F.col("bookings") * sign).alias(COUNTS[0]),
                          F.when(F.col("is_mobile"), F.col("bookings") * sign).otherwise(0).alias(COUNTS[1]))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("year_month", *WEEK_KEY).agg(*[F.sum(c).alias(c) for c in COUNTS])


def revise_weeks(store: TableStore, visits: DataFrame):
    """foreachBatch function: bring the stored weeks up to date with a batch of events."""
    def arrived_events(batch: DataFrame) -> DataFrame:
        latest = latest_versions(batch.drop("feed"), order=VERSION_ORDER)
        counted = (confirmed_creations(latest).join(
            visits.withColumnRenamed("date_day", "event_day"), ["booking_id", "calendar_id", "event_day"])
            .select(EVENT_KEY, "is_mobile", "visits"))
        return latest.select(EVENT_KEY, *VERSION_ORDER).join(counted, EVENT_KEY, "left")

    def changed_weeks(arrived: DataFrame) -> DataFrame:
        before = store.touched(EVENTS, arrived, event_partition())
        if before is None:
            changes = _contributions(arrived, 1)
        else:
            before = before.join(arrived.select(EVENT_KEY), EVENT_KEY, "left_semi")
            after = latest_per_key(before.unionByName(arrived), [EVENT_KEY], VERSION_ORDER)
            changes = _contributions(after, 1).unionByName(_contributions(before, -1))
        changes = _summed(changes).where(" or ".join(f"{c} <> 0" for c in COUNTS))
        stored = store.touched(WEEKS, changes, _week_part())
        if stored is None:
            return changes
        return _summed(changes.unionByName(stored.join(changes.select(*WEEK_KEY), WEEK_KEY, "left_semi")))

    def revise(batch: DataFrame, batch_id: int) -> None:
        if not store.has_version(CHANGED, batch_id):
            arrived = store.write_version(ARRIVED, batch_id, arrived_events(batch))
            store.write_version(CHANGED, batch_id, changed_weeks(arrived))
        store.merge_partitions(EVENTS, store.read_version(ARRIVED, batch_id), [EVENT_KEY], event_partition(),
                               prefer=VERSION_ORDER)
        store.merge_partitions(WEEKS, store.read_version(CHANGED, batch_id), WEEK_KEY, _week_part())

    return revise


def stream_doctor_engagement(spark: SparkSession, patient_path: str, external_path: str, booked: DataFrame,
                             store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None):
    """Take the new files of both feeds and revise the stored weeks, micro-batch by micro-batch.

    ``booked`` holds the grid's booked rows.  A booking must be there before
    its creation event arrives; events of unknown bookings count nowhere.
    """
    visits = store.write(VISITS, doctor_made_visits(booked))
    stream = (read_feed_stream(spark, patient_path, "patient_booking_events", "patient", max_files_per_trigger)
              .unionByName(read_feed_stream(spark, external_path, "external_booking_events", "external",
                                            max_files_per_trigger)))
    return _run(stream.writeStream.foreachBatch(revise_weeks(store, visits)), checkpoint)


def live_weeks(store: TableStore, min_total: int = 5, min_channel: int = 1) -> DataFrame:
    """Doctor weeks with bookings, and whether they meet the thresholds."""
    weeks = store.read(WEEKS, WEEKS_SCHEMA).where(F.col(COUNTS[0]) > 0)
    engaged = (F.col(COUNTS[0]) >= min_total) & (F.col(COUNTS[1]) >= min_channel)
    return weeks.select("year_month", "beginning_of_week", "doctor_id", *COUNTS, engaged.alias("is_engaged_week"))
