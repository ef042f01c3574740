"""Streaming ingestion survives a stop and a restart from its checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotlake.operators.events import fact_booking_events
from slotlake.plans import jobs
from slotlake.sources.raw import load_raw
from slotlake.sources.store import TableStore
from slotlake.streaming import events as streams
from tests.conftest import assert_same_rows, data_dir, rows_of


def _split_by_arrival(df, folder, cut):
    df.where(F.col("ingested_at") < cut).coalesce(1).write.parquet(f"{folder}/part1")
    df.where(F.col("ingested_at") >= cut).coalesce(1).write.parquet(f"{folder}/part2")


def test_restart_from_checkpoint_matches_batch(spark, scratch):
    raw = load_raw(spark, data_dir("sf0.001"))
    cut = dt.datetime(2025, 7, 1)
    landing_p, landing_e = f"{scratch}/landing_p", f"{scratch}/landing_e"
    staged = f"{scratch}/staged"
    _split_by_arrival(raw.patient_booking_events, staged + "_p", cut)
    _split_by_arrival(raw.external_booking_events, staged + "_e", cut)
    # First delivery: only rows that arrived before the cut.
    spark.read.parquet(f"{staged}_p/part1").write.parquet(f"{landing_p}/batch=1")
    spark.read.parquet(f"{staged}_e/part1").write.parquet(f"{landing_e}/batch=1")
    store = TableStore(spark, f"{scratch}/tables")
    ckpt = f"{scratch}/checkpoint"
    streams.stream_booking_events(spark, landing_p, landing_e, store, ckpt)
    partial = streams.streamed_event_table(store).count()
    # Second delivery after a stop; the restarted query resumes from the checkpoint.
    spark.read.parquet(f"{staged}_p/part2").write.parquet(f"{landing_p}/batch=2")
    spark.read.parquet(f"{staged}_e/part2").write.parquet(f"{landing_e}/batch=2")
    streams.stream_booking_events(spark, landing_p, landing_e, store, ckpt)
    final = streams.streamed_event_table(store)
    expected = fact_booking_events(raw.patient_booking_events, raw.external_booking_events)
    assert 0 < partial < final.count()
    assert_same_rows(rows_of(final), rows_of(expected), "stream vs batch")


def test_volume_stream_counts_late_rows(spark, scratch):
    folder = data_dir("sf0.001")
    store = TableStore(spark, f"{scratch}/tables")
    streams.stream_event_volume_by_day(spark, f"{folder}/patient_booking_events.parquet",
                                       f"{folder}/external_booking_events.parquet", store,
                                       f"{scratch}/checkpoint")
    out = streams.event_volume_table(store)
    raw = load_raw(spark, folder)
    total = raw.patient_booking_events.count() + raw.external_booking_events.count()
    assert out.agg(F.sum("deliveries")).first()[0] == total
    assert out.where("distinct_events > deliveries").count() == 0


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    raw = load_raw(spark, data_dir("sf0.001"))
    from slotlake.operators.events import tag_feed
    batch = tag_feed(raw.patient_booking_events, "patient")
    store = TableStore(spark, f"{scratch}/tables")
    merge = streams.merge_latest(store, streams.EVENT_TABLE)
    merge(batch, 0)
    once = rows_of(streams.streamed_event_table(store))
    merge(batch, 0)
    assert rows_of(streams.streamed_event_table(store)) == once
    older = batch.withColumn("created_at", F.col("created_at") - F.expr("INTERVAL 1 DAY"))
    merge(older, 1)
    assert rows_of(streams.streamed_event_table(store)) == once


@pytest.mark.parametrize("job", [jobs.stream_booking_events, jobs.stream_event_volume_by_day])
def test_job_with_stored_state_takes_only_new_files(spark, scratch, job):
    raw = load_raw(spark, data_dir("sf0.001"))
    cut = F.lit(dt.datetime(2025, 7, 1))
    feeds = ("patient_booking_events", "external_booking_events")
    for late in (False, True):
        for feed in feeds:
            rows = raw.get(feed).where((F.col("ingested_at") >= cut) == F.lit(late))
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in/{feed}.parquet")
        continued = rows_of(job(spark, f"{scratch}/in", state_dir=f"{scratch}/state"))
    assert continued == rows_of(job(spark, data_dir("sf0.001")))
    assert continued == rows_of(job(spark, f"{scratch}/in", state_dir=f"{scratch}/state"))
