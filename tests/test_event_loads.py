"""Incremental event loads: nightly runs, their one-pass replay, lookback,
full refresh and upserts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotlake.operators import events as ev
from tests.builders import T, event, raw_tables
from tests.conftest import  rows_of


def _feeds(spark, patient, external=()):
    raw = raw_tables(spark, patient_booking_events=patient, external_booking_events=list(external))
    return raw.patient_booking_events, raw.external_booking_events


def _late_event_rows():
    # e1 at 10:00 and e2 at 11:00 arrive on day 1; e3 10:30, e4 11:00 and
    # e5 12:00 arrive on day 2, and e1 is restated at 12:30.
    day1, day2 = T(2025, 3, 1, 23), T(2025, 3, 2, 23)
    return [event(1, 1, 1, T(2025, 3, 1, 10), ingested=day1), event(2, 2, 1, T(2025, 3, 1, 11), ingested=day1),
            event(3, 3, 1, T(2025, 3, 1, 10, 30), ingested=day2), event(4, 4, 1, T(2025, 3, 1, 11), ingested=day2),
            event(5, 5, 1, T(2025, 3, 1, 12), ingested=day2),
            event(1, 1, 1, T(2025, 3, 1, 12, 30), status="cancelled", ingested=day2)]


def test_upsert_replaces_even_older_rows_and_deletes_nothing(spark):
    target = spark.createDataFrame([(1, "a", T(2025, 1, 2)), (2, "b", T(2025, 1, 1))],
                                   "booking_event_id bigint, v string, created_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "old", T(2024, 1, 1)), (3, "c", T(2025, 1, 3))],
                                  "booking_event_id bigint, v string, created_at timestamp_ntz")
    merged = ev.upsert(target, batch, ["booking_event_id"])
    assert sorted((r.booking_event_id, r.v) for r in merged.collect()) == [(1, "old"), (2, "b"), (3, "c")]
    twice = ev.upsert(merged, batch, ["booking_event_id"])
    assert rows_of(twice) == rows_of(merged)


def test_latest_version_prefers_external_on_exact_ties(spark):
    created, arrived = T(2025, 3, 1, 9), T(2025, 3, 1, 10)
    p, e = _feeds(spark, [event(1, 1, 1, created, source="phone", ingested=arrived)],
                  [event(1, 1, 1, created, source="mobile app", owner="doctor", ingested=arrived)])
    assert ev.fact_booking_events(p, e).first().source == "mobile app"


def test_new_rows_by_event_and_load_time(spark):
    rows = _late_event_rows()
    p, e = _feeds(spark, rows)
    target = p.where(F.col("ingested_at") < T(2025, 3, 2))
    newer = ev.new_by_event_time(p, target)
    assert sorted(r.booking_event_id for r in newer.collect()) == [1, 5]
    empty = p.limit(0)
    assert ev.new_by_event_time(p, empty).count() == len(rows)
    arrived = ev.new_by_load_time(p, e, target)
    assert arrived.count() == 4


def test_generic_incremental_load(spark):
    schema = "k bigint, v string, created_at timestamp_ntz"
    existing = spark.createDataFrame([(1, "a", T(2025, 1, 1, 10))], schema)
    existing = ev.stamp_load(existing, T(2025, 1, 2))
    source = spark.createDataFrame([(1, "a", T(2025, 1, 1, 10)), (2, "late", T(2025, 1, 1, 9, 30)),
                                    (3, "new", T(2025, 1, 1, 12)), (3, "newer", T(2025, 1, 1, 13))], schema)
    strict = ev.load_incremental(source, existing, ["k"], ["created_at"], T(2025, 1, 3))
    assert sorted((r.k, r.v) for r in strict.collect()) == [(1, "a"), (3, "newer")]
    tolerant = ev.load_incremental(source, existing, ["k"], ["created_at"], T(2025, 1, 3),
                                   lookback=dt.timedelta(hours=1))
    assert sorted((r.k, r.v) for r in tolerant.collect()) == [(1, "a"), (2, "late"), (3, "newer")]
    first = ev.load_incremental(source, None, ["k"], ["created_at"], T(2025, 1, 3))
    assert first.count() == 3 and {r._loaded_at for r in first.collect()} == {T(2025, 1, 3)}


def _counted(df, rows_read):
    """``df``, adding every row that is read from it to an accumulator."""
    def pass_on(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(pass_on, df.schema)
