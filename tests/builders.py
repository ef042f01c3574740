"""Small hand-made raw tables for golden-case tests.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from slotlake.sources.raw import RawTables
from slotlake.sources.schemas import EVENT_FEEDS, RAW_TABLES, declared_schema

D = dt.date
T = dt.datetime


def raw_tables(spark, **tables) -> RawTables:
    frames = {}
    for name in RAW_TABLES:
        schema = declared_schema(name, with_arrival=name in EVENT_FEEDS)
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame([tuple(r) for r in rows], schema)
    return RawTables(**frames)


def calendar(cid, doctor, created, removed=None, clinic=1):
    return (cid, doctor, clinic, "doctor" if doctor else "service", "Clinic", "Street 1", "visit",
            "active", created, None, removed)


def booking(bid, patient, calendar_id, doctor, visit, booked_by="doctor", btype="offline"):
    return (bid, patient, btype, booked_by, calendar_id, doctor, visit)


def event(eid, bid, calendar_id, created, status="confirmed", source="web widget",
          event_type="booking-created", owner="doctor", ingested=None):
    return (eid, bid, event_type, None, status, status, created, source, calendar_id, owner,
            ingested or created)
