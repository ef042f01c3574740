"""Streaming ingestion and monitoring of the two event feeds.

Both jobs read the landing folders as file streams with declared schemas
and keep their progress in a checkpoint.  The event table is merged in
place, micro-batch by micro-batch, rewriting only the id-range partitions
a batch touches; since a stored row is replaced only by a later version,
a batch replayed after a crash changes nothing.  The small per-day volume
tables are versioned by micro-batch id and each batch builds on the newest
version before its own, so a replay rewrites the same version.  No
watermark is used, because late events must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.operators.events import (
    EVENT_KEY, FEED_RANK, event_partition, latest_versions, tag_feed)
from slotlake.sources.schemas import ARRIVAL_COLUMN, EVENT_COLUMNS, declared_schema
from slotlake.sources.store import TableStore

EVENT_TABLE = "booking_events"
DELIVERY_TABLE = "event_deliveries_by_day"
ID_TABLE = "event_ids_by_day"
VERSION_ORDER = ["created_at", ARRIVAL_COLUMN, FEED_RANK]


def read_feed_stream(spark: SparkSession, path: str, table: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one event feed, tagged with its feed."""
    reader = spark.readStream.schema(declared_schema(table, with_arrival=True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = path
    if _is_file(spark, path):
        # A file stream watches a folder; a single export file is selected by name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return tag_feed(reader.parquet(folder), feed)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    return q


def merge_latest(store: TableStore, table: str):
    """foreachBatch function: keep the latest version of each event id.

    The batch is reduced to one row per id and merged into the partitions
    holding those ids only; a stored row survives when it is the later
    version.  Replaying a batch merges the same rows again: no change.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*EVENT_COLUMNS, ARRIVAL_COLUMN, FEED_RANK)
        reduced = latest_versions(rows, order=VERSION_ORDER)
        store.merge_partitions(table, reduced, [EVENT_KEY], event_partition(), prefer=VERSION_ORDER)
    return merge


def stream_booking_events(spark: SparkSession, patient_path: str, external_path: str,
                          store: TableStore, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Ingest both feeds and upsert each micro-batch by event id.

    A stored row is replaced only by a later version in (created_at,
    ingested_at, feed) order, so replays and out-of-order arrivals
    converge to the same table as the batch event fact.
    """
    stream = (read_feed_stream(spark, patient_path, "patient_booking_events", "patient",
                               max_files_per_trigger)
              .unionByName(read_feed_stream(spark, external_path, "external_booking_events",
                                            "external", max_files_per_trigger)))
    return _run(stream.writeStream.foreachBatch(merge_latest(store, EVENT_TABLE)), checkpoint,
                available_now)


def streamed_event_table(store: TableStore) -> DataFrame | None:
    if not store.exists(EVENT_TABLE):
        return None
    return store.read(EVENT_TABLE).select(*EVENT_COLUMNS)


def _add_counts(store: TableStore, table: str, keys: list[str], counts: list[str]):
    """foreachBatch function: add this batch's per-key counts to the totals."""
    def add(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
        prev = store.read_latest(table, before=batch_id)
        merged = delta if prev is None else (
            prev.unionByName(delta).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]))
        store.write_version(table, batch_id, merged)
    return add


def _day_part():
    """Stored partition of an event day: its month, counted from year 0."""
    return (F.year("event_day") * 12 + F.month("event_day")).cast("bigint")


def _add_event_ids(store: TableStore, batch: DataFrame) -> None:
    """Mark the batch's event ids in the stored bitmaps of their feed and day.

    A bitmap covers a range of ids, which come from one sequence.  Marking an
    id again changes nothing, so a repeated batch does no harm.
    """
    keys = ["feed", "event_day", "id_range"]
    marked = (batch.groupBy("feed", "event_day", F.bitmap_bucket_number(EVENT_KEY).alias("id_range"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(EVENT_KEY)).alias("ids")))
    stored = store.touched(ID_TABLE, batch.select("event_day"), _day_part())
    if stored is not None:
        known = stored.join(marked.select(*keys), keys, "left_semi")
        marked = marked.unionByName(known).groupBy(*keys).agg(F.bitmap_or_agg("ids").alias("ids"))
    store.merge_partitions(ID_TABLE, marked, keys, _day_part())


def stream_event_volume_by_day(spark: SparkSession, patient_path: str, external_path: str,
                               store: TableStore, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True, late_after_hours: float = 1.0):
    """Event volume per feed and event day, updated as late rows arrive.

    Deliveries add up in a small table of days.  Distinct events are counted
    in stored bitmaps of their ids, so the stream itself keeps no state and a
    day may be revised at any age.
    """
    late = F.timestamp_diff("MICROSECOND", "created_at", ARRIVAL_COLUMN) > int(late_after_hours * 3_600_000_000)
    source = (read_feed_stream(spark, patient_path, "patient_booking_events", "patient", max_files_per_trigger)
              .unionByName(read_feed_stream(spark, external_path, "external_booking_events", "external",
                                            max_files_per_trigger))
              .select("feed", F.to_date("created_at").alias("event_day"), EVENT_KEY,
                      F.lit(1).cast("bigint").alias("deliveries"), late.cast("bigint").alias("late_deliveries")))
    add_deliveries = _add_counts(store, DELIVERY_TABLE, ["feed", "event_day"], ["deliveries", "late_deliveries"])

    def add(batch: DataFrame, batch_id: int) -> None:
        _add_event_ids(store, batch)
        add_deliveries(batch, batch_id)

    return _run(source.writeStream.foreachBatch(add), checkpoint, available_now)


def event_volume_table(store: TableStore) -> DataFrame | None:
    days = store.read_latest(DELIVERY_TABLE)
    if days is None:
        return None
    distinct = (store.read(ID_TABLE, "feed string, event_day date, id_range bigint, ids binary").groupBy("feed", "event_day")
                .agg(F.sum(F.bitmap_count("ids")).alias("distinct_events")))
    return (days.join(distinct, ["feed", "event_day"])
            .select("feed", "event_day", "deliveries", "distinct_events", "late_deliveries"))
