"""The unified booking event log and the incremental-load primitives.

Versions of one event id are ordered by (created_at, ingested_at, feed),
the external feed winning exact ties; the latest version is the event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.rows import latest_per_key
from slotlake.sources.schemas import ARRIVAL_COLUMN, EVENT_COLUMNS

EVENT_KEY = "booking_event_id"
FEED_RANK = "_feed_rank"  # 0 patient feed, 1 external feed
FEEDS = {"patient": 0, "external": 1}
# Compared against when the target is still empty.
FLOOR_TIME = dt.datetime(1900, 1, 1)
VERSION_ORDER = ["created_at", ARRIVAL_COLUMN, FEED_RANK]
# Event ids per stored partition; a key's partition depends on its id only.
IDS_PER_PARTITION = 1 << 26


def event_partition(ids_per_partition: int = IDS_PER_PARTITION) -> Column:
    """Stored partition of an event id.  Ids come from one sequence, so a
    night's new events fall into the newest few partitions."""
    return F.floor(F.col(EVENT_KEY) / F.lit(ids_per_partition)).cast("bigint")


def tag_feed(df: DataFrame, feed: str) -> DataFrame:
    """Add the feed name and its tie-break rank."""
    return df.withColumn("feed", F.lit(feed)).withColumn(FEED_RANK, F.lit(FEEDS[feed]))


def stacked_feeds(patient: DataFrame, external: DataFrame) -> DataFrame:
    """Both event feeds in one frame with feed, rank and arrival time."""
    return tag_feed(patient, "patient").unionByName(tag_feed(external, "external"))


def latest_versions(events: DataFrame, order: list[str | Column] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per event id: its greatest version by ``order``."""
    order = order or [c for c in VERSION_ORDER if c in events.columns]
    keep = keep or [c for c in events.columns if c != EVENT_KEY]
    return latest_per_key(events, [EVENT_KEY], order, keep)


def fact_booking_events(patient: DataFrame, external: DataFrame) -> DataFrame:
    """Unified event log: both feeds stacked, latest version of each id."""
    stacked = stacked_feeds(patient, external)
    latest = latest_versions(stacked, keep=[c for c in EVENT_COLUMNS if c != EVENT_KEY])
    return latest.select(*EVENT_COLUMNS)


def confirmed_creations(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Confirmed booking-creation events with their day and channel, and the columns to ``keep``.

    The event type is compared exactly (a pushed-down Parquet filter); the
    status is compared after lower-casing only, so padded values fail.
    """
    return (events
            .where((F.col("event_type") == "booking-created")
                   & (F.lower("status") == "confirmed"))
            .select(EVENT_KEY, "booking_id", "calendar_id", "created_at", "source", *(keep or []),
                    F.to_date("created_at").alias("event_day"),
                    F.coalesce(F.lower("source") == "mobile app", F.lit(False)).alias("is_mobile")))


def stamp_load(df: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Add the whole-second load stamp ``_loaded_at``."""
    value = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at.replace(microsecond=0))
    return df.withColumn("_loaded_at", value.cast("timestamp_ntz"))


def new_by_event_time(source: DataFrame, target: DataFrame, col: str = "created_at",
                      floor: dt.datetime = FLOOR_TIME) -> DataFrame:
    """Source rows strictly newer than the target's newest ``col``.

    The target maximum is an uncorrelated scalar subquery evaluated once;
    an empty target compares against ``floor``.  NULL times never qualify.
    """
    high = F.coalesce(target.agg(F.max(col)).scalar(), F.lit(floor).cast("timestamp_ntz"))
    return source.where(F.col(col) > high)


def new_by_load_time(patient: DataFrame, external: DataFrame, target: DataFrame,
                     col: str = ARRIVAL_COLUMN, floor: dt.datetime = FLOOR_TIME) -> DataFrame:
    """Rows of both feeds that arrived after the target's latest arrival.

    One maximum over the unified target applies to both feeds, so a feed
    that lags the other still loses nothing.
    """
    high = F.coalesce(target.agg(F.max(col)).scalar(), F.lit(floor).cast("timestamp_ntz"))
    stacked = tag_feed(patient, "patient").unionByName(tag_feed(external, "external"))
    return stacked.where(F.col(col) > high).drop(FEED_RANK)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the rest.

    Nothing is deleted.  The batch must hold one row per key; the anti join
    keeps every untouched target row.
    """
    return target.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(batch)


def incremental_batch(source: DataFrame, high_water_mark: dt.datetime | Column | None,
                      keys: list[str], order: list[str], loaded_at: dt.datetime,
                      time_col: str = "created_at", lookback: dt.timedelta | None = None) -> DataFrame:
    """The rows one incremental run takes from ``source``, one per key.

    Without a high-water mark (first run) every row is taken; otherwise
    rows whose ``time_col`` is strictly newer than the mark minus
    ``lookback``.  Taken rows are reduced to the greatest per key by
    ``order`` and stamped ``_loaded_at``.
    """
    if high_water_mark is None:
        taken = source
    else:
        mark = high_water_mark if isinstance(high_water_mark, Column) else F.lit(high_water_mark)
        seconds = int((lookback or dt.timedelta(0)).total_seconds())
        back = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))
        threshold = F.coalesce(mark.cast("timestamp_ntz") - back, F.lit(FLOOR_TIME).cast("timestamp_ntz"))
        taken = source.where(F.col(time_col) > threshold)
    reduced = latest_per_key(taken, keys, order)
    return stamp_load(reduced, loaded_at).select(*source.columns, "_loaded_at")


def load_incremental(source: DataFrame, existing: DataFrame | None, keys: list[str],
                     order: list[str], loaded_at: dt.datetime, time_col: str = "created_at",
                     lookback: dt.timedelta | None = None, full_refresh: bool = False) -> DataFrame:
    """One incremental load of ``source`` into a keyed table; returns the
    table's new contents.

    First run or full refresh: every source row.  Otherwise the table's own
    newest ``time_col`` is the high-water mark; the run's batch
    (``incremental_batch``) is upserted, never deleting.
    """
    if existing is None or full_refresh:
        return incremental_batch(source, None, keys, order, loaded_at, time_col)
    mark = existing.agg(F.max(time_col)).scalar()
    batch = incremental_batch(source, mark, keys, order, loaded_at, time_col, lookback)
    return upsert(existing.select(*batch.columns), batch, keys)
