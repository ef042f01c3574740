"""The data tests declared for the warehouse models (52 tests)."""

from __future__ import annotations

from slotlake.operators.quality import DataTest

# Single-column primary keys of the staging models and core tables.
PRIMARY_KEYS = [
    ("stg_patients", "patient_id"), ("stg_doctors", "doctor_id"), ("stg_clinics", "clinic_id"),
    ("stg_calendars", "calendar_id"), ("stg_patient_bookings", "booking_id"),
    ("stg_external_bookings", "booking_id"), ("stg_patient_booking_events", "booking_event_id"),
    ("stg_external_booking_events", "booking_event_id"), ("dim_patients", "patient_id"),
    ("dim_doctors", "doctor_id"), ("dim_clinics", "clinic_id"), ("dim_calendars", "calendar_id"),
    ("dim_bookings", "booking_id"), ("fact_booking_events", "booking_event_id")]

# Columns declared not null.
NOT_NULL = [
    ("stg_patients", "patient_name"), ("stg_patients", "patient_surname"),
    ("stg_patients", "created_at"), ("stg_patient_bookings", "patient_id"),
    ("stg_external_bookings", "patient_id"), ("stg_patient_bookings", "booking_date_time"),
    ("stg_patient_booking_events", "booking_id"), ("stg_external_booking_events", "booking_id"),
    ("dim_patients", "patient_name"), ("dim_patients", "patient_surname"),
    ("dim_patients", "created_at"), ("dim_dates", "date_day"),
    ("fact_booking_calendar_daily", "booking_calendar_daily_pk")]

# Columns declared unique.
UNIQUE = [("dim_dates", "date_day"), ("fact_booking_calendar_daily", "booking_calendar_daily_pk"),
          ("mart_doctors_metrics", "year_month"), ("mart_patient_metrics", "year_month")]

# Month-and-entity composite keys.
COMPOSITE_KEYS = [("fact_doctors_engagement", ("year_month", "doctor_id")),
                  ("fact_patients_engagement", ("year_month", "patient_id")),
                  ("mart_doctors_monthly", ("year_month", "doctor_id"))]

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("dim_bookings", "patient_id", "dim_patients", "patient_id"),
    ("fact_booking_calendar_daily", "patient_id", "dim_patients", "patient_id"),
    ("fact_patients_engagement", "patient_id", "dim_patients", "patient_id"),
    ("dim_bookings", "doctor_id", "dim_doctors", "doctor_id"),
    ("dim_calendars", "doctor_id", "dim_doctors", "doctor_id"),
    ("fact_booking_calendar_daily", "doctor_id", "dim_doctors", "doctor_id"),
    ("fact_doctors_engagement", "doctor_id", "dim_doctors", "doctor_id"),
    ("mart_doctors_monthly", "doctor_id", "dim_doctors", "doctor_id"),
    ("dim_bookings", "booked_calendar_id", "dim_calendars", "calendar_id"),
    ("fact_booking_calendar_daily", "calendar_id", "dim_calendars", "calendar_id"),
    ("fact_booking_events", "calendar_id", "dim_calendars", "calendar_id"),
    ("fact_booking_calendar_daily", "booking_id", "dim_bookings", "booking_id"),
    ("fact_booking_events", "booking_id", "dim_bookings", "booking_id"),
    ("dim_calendars", "clinic_id", "dim_clinics", "clinic_id")]

# Accepted values of who booked, per feed.
PATIENT_SIDE = ("patient", "relative to patient")
EXTERNAL_SIDE = ("doctor", "secretary")
ACCEPTED_VALUES = [
    ("stg_patient_bookings", "booked_by", PATIENT_SIDE),
    ("stg_patient_booking_events", "event_owner_type", PATIENT_SIDE),
    ("stg_external_bookings", "booked_by", EXTERNAL_SIDE),
    ("stg_external_booking_events", "event_owner_type", EXTERNAL_SIDE)]

# The not-null checks that apply to the raw tables themselves.
RAW_NOT_NULL = [
    ("patients", "patient_name"), ("patients", "patient_surname"), ("patients", "created_at"),
    ("patient_bookings", "patient_id"), ("external_bookings", "patient_id"),
    ("patient_bookings", "booking_date_time"), ("patient_booking_events", "booking_id"),
    ("external_booking_events", "booking_id")]

# Time column of each raw table for freshness and volume monitoring.
TIME_COLUMNS = {
    "patients": "created_at", "doctors": "created_at", "clinics": None, "calendars": "created_at",
    "patient_bookings": "booking_date_time", "external_bookings": "booking_date_time",
    "patient_booking_events": "ingested_at", "external_booking_events": "ingested_at"}


def declared_suite() -> list[DataTest]:
    tests = [DataTest("primary_key", t, (c,)) for t, c in PRIMARY_KEYS]
    tests += [DataTest("not_null", t, (c,)) for t, c in NOT_NULL]
    tests += [DataTest("unique", t, (c,)) for t, c in UNIQUE]
    tests += [DataTest("composite_key", t, cols) for t, cols in COMPOSITE_KEYS]
    tests += [DataTest("foreign_key", t, (c,), parent=p, parent_key=k) for t, c, p, k in FOREIGN_KEYS]
    tests += [DataTest("accepted_values", t, (c,), accepted=v) for t, c, v in ACCEPTED_VALUES]
    return tests
