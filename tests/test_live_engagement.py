"""Weekly engagement kept from streams equals a build from all events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotlake.operators.events import stacked_feeds
from slotlake.plans import jobs
from slotlake.sources.raw import load_raw
from slotlake.streaming.engagement import live_weeks
from tests.builders import T, event
from tests.conftest import assert_same_rows, data_dir, rows_of


def _made(i, hour=9, **changes):
    return event(i, i, 1, T(2025, 1, 6 + i, hour), **changes)


def test_continued_stream_equals_a_build_from_all_events(spark, scratch):
    raw = load_raw(spark, data_dir("sf0.001"))
    for table in ("calendars", "patient_bookings", "external_bookings"):
        raw.get(table).write.parquet(f"{scratch}/in/{table}.parquet")
    cuts = [dt.datetime(2024, 1, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 8, 1), dt.datetime(2027, 1, 1)]
    for first, last in (cuts[2:], cuts[:2], cuts[1:3]):
        for feed in ("patient_booking_events", "external_booking_events"):
            rows = raw.get(feed).where((F.col("ingested_at") >= F.lit(first)) & (F.col("ingested_at") < F.lit(last)))
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in/{feed}.parquet")
        live = jobs.live_doctor_engagement(spark, f"{scratch}/in", state_dir=f"{scratch}/state")
    expected = rows_of(jobs.doctor_weekly_engagement(spark, data_dir("sf0.001")))
    assert len(expected) > 10
    assert_same_rows(rows_of(live), expected, "live weeks")
