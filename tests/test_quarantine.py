"""Rows that fail a data test are set aside with all that rests on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotlake.plans import quarantine
from slotlake.plans.quarantine import quarantine_report, set_aside
from slotlake.sources.store import TableStore
from tests.builders import T, booking, calendar, event, raw_tables
from tests.conftest import rows_of

NIGHT = T(2025, 1, 1)


def _doctor(doctor_id, name, updated):
    return (doctor_id, name, "Example", None, None, None, NIGHT, updated)


def _patient(patient_id, name="Ann"):
    return (patient_id, name, "Example", 40, None, NIGHT)


def test_one_rejected_row_takes_along_what_refers_to_it(spark, scratch):
    raw = raw_tables(
        spark, clinics=[(1, "Clinic", "Street 1", True)],
        doctors=[_doctor(10, "older", None), _doctor(10, "newer", T(2025, 2, 1))],
        patients=[_patient(1), _patient(1), _patient(2, None)],
        # Calendar 2 has an unknown doctor; calendar 3 has none, which is allowed.
        calendars=[calendar(1, 10, NIGHT), calendar(2, 99, NIGHT), calendar(3, None, NIGHT)],
        external_bookings=[booking(1, 1, 1, 10, NIGHT), booking(2, 1, 2, 10, NIGHT), booking(2, 1, 2, 10, NIGHT),
                           booking(3, 2, 1, None, NIGHT), booking(4, 1, 3, None, None), booking(5, 1, 1, 10, NIGHT, "robot")],
        patient_bookings=[booking(1, 1, 1, 10, NIGHT, "patient"), booking(6, None, None, None, None, None)],
        external_booking_events=[event(1, 1, 1, NIGHT), event(2, 2, 2, NIGHT), event(3, 4, 3, NIGHT),
                                 event(3, 4, 3, NIGHT), event(4, None, 1, NIGHT), event(5, 4, None, NIGHT, owner=None)])
    store = TableStore(spark, scratch)
    accepted = set_aside(store, raw)
    assert rows_of(quarantine_report(store)) == sorted([
        ("patients", 2, "not_null", "patient_name", 1),
        ("calendars", 2, "foreign_key", "doctor_id", 1),
        ("patient_bookings", 1, "primary_key", "booking_id", 1),
        ("external_bookings", 1, "primary_key", "booking_id", 1),
        ("external_bookings", 2, "foreign_key", "calendar_id", 2),
        ("external_bookings", 3, "foreign_key", "patient_id", 1),
        ("external_bookings", 5, "accepted_values", "booked_by", 1),
        ("patient_bookings", 6, "not_null", "patient_id", 1),
        ("patient_bookings", 6, "not_null", "booking_date_time", 1),
        ("external_booking_events", 1, "foreign_key", "booking_id", 1),
        ("external_booking_events", 2, "foreign_key", "booking_id", 1),
        ("external_booking_events", 2, "foreign_key", "calendar_id", 1),
        ("external_booking_events", 4, "not_null", "booking_id", 1)])
    assert [r.name for r in accepted.doctors.collect()] == ["newer"]
    assert accepted.patients.count() == 1
    assert sorted(r.calendar_id for r in accepted.calendars.collect()) == [1, 3]
    assert [r.booking_id for r in accepted.external_bookings.collect()] == [4]
    assert sorted(r.booking_event_id for r in accepted.external_booking_events.collect()) == [3, 3, 5]
    # What is set aside keeps its values.
    kept = store.read("quarantine_external_bookings").where("booking_id = 5").drop("failed_tests")
    assert rows_of(kept) == rows_of(raw.external_bookings.where(F.col("booking_id") == 5))


def test_rows_stay_where_they_are_if_few_values_fail(spark, scratch, monkeypatch):
    raw = raw_tables(spark, external_bookings=[booking(i, 1, 1, None, NIGHT) for i in range(3)])
    accepted = {t: raw.get(t) for t in ("patients", "doctors", "calendars")}
    for few_rows, joins in ((10, 0), (-1, 4)):
        monkeypatch.setattr("slotlake.sources.store.FEW_ROWS", few_rows)
        tested = quarantine.tested_rows(TableStore(spark, scratch), "external_bookings", raw, accepted)
        assert tested._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == joins
        assert [len(r.failed_tests) for r in tested.collect()] == [2, 2, 2]


def test_tables_without_rows(spark, scratch):
    store = TableStore(spark, scratch)
    accepted = set_aside(store, raw_tables(spark))
    assert accepted.patient_bookings.count() == 0 and quarantine_report(store).count() == 0


def test_both_feeds_look_up_their_references_together(spark, scratch, monkeypatch):
    # Both feeds hold a copy, a NULL and an unknown patient; only the external one an unknown doctor.
    raw = raw_tables(spark, patients=[_patient(1)],
                     patient_bookings=[booking(1, 1, None, None, NIGHT, "patient")] * 2 + [booking(2, 7, None, None, NIGHT, "patient")],
                     external_bookings=[booking(3, 7, None, 9, NIGHT), booking(4, None, None, None, NIGHT)])
    store, written = TableStore(spark, scratch), []
    write = store.write
    monkeypatch.setattr(store, "write", lambda name, df, *more: written.append(name) or write(name, df, *more))
    accepted = set_aside(store, raw)
    assert rows_of(quarantine_report(store)) == sorted([
        ("patient_bookings", 2, "foreign_key", "patient_id", 1), ("external_bookings", 3, "foreign_key", "patient_id", 1),
        ("external_bookings", 3, "foreign_key", "doctor_id", 1), ("external_bookings", 4, "not_null", "patient_id", 1)])
    assert accepted.patient_bookings.count() == 1 and accepted.external_bookings.count() == 0
    # Calendars, bookings and events look up references once each, bookings also ids found in both feeds.
    assert len([name for name in written if name.startswith("_work")]) == 4
