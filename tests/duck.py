"""Run reference SQL in DuckDB over the raw exports registered as views."""

from __future__ import annotations

import os

import duckdb

RAW = ["patients", "doctors", "clinics", "calendars", "patient_bookings", "external_bookings",
       "patient_booking_events", "external_booking_events"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows
