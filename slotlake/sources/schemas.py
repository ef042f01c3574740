"""Declared schemas of the eight raw tables.

The column lists are those the staging models select; types follow the
exports (64-bit ids, zone-less microsecond timestamps).  Event feeds also
carry ``ingested_at``, the time a row reached the landing table; it drives
incremental loads but is not a business column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType()}


def _struct(ddl: str) -> StructType:
    """Parse a flat 'name type, name type' list without a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Declared columns and types of each raw table, in staging order.
DECLARED_DDL = {
    "patients": "patient_id bigint, patient_name string, patient_surname string, "
                "patient_age int, gender string, created_at timestamp_ntz",
    "doctors": "doctor_id bigint, name string, surname string, email string, phone_number string, "
               "specialization string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "clinics": "clinic_id bigint, clinic_name string, clinic_address string, is_independent boolean",
    "calendars": "calendar_id bigint, doctor_id bigint, clinic_id bigint, calendar_type string, "
                 "clinic_name string, location_address string, service_type string, "
                 "calendar_status string, created_at timestamp_ntz, updated_at timestamp_ntz, "
                 "removed_at timestamp_ntz",
    "patient_bookings": "booking_id bigint, patient_id bigint, booking_type string, booked_by string, "
                        "calendar_id bigint, doctor_id bigint, booking_date_time timestamp_ntz",
    "external_bookings": "booking_id bigint, patient_id bigint, booking_type string, booked_by string, "
                         "calendar_id bigint, doctor_id bigint, booking_date_time timestamp_ntz",
    "patient_booking_events": "booking_event_id bigint, booking_id bigint, event_type string, "
                              "old_value string, new_value string, status string, "
                              "created_at timestamp_ntz, source string, calendar_id bigint, "
                              "event_owner_type string",
    "external_booking_events": "booking_event_id bigint, booking_id bigint, event_type string, "
                               "old_value string, new_value string, status string, "
                               "created_at timestamp_ntz, source string, calendar_id bigint, "
                               "event_owner_type string",
}

RAW_TABLES = tuple(DECLARED_DDL)
EVENT_FEEDS = ("patient_booking_events", "external_booking_events")
BOOKING_FEEDS = ("patient_bookings", "external_bookings")

# Arrival time of event rows; kept beside the declared columns for loads.
ARRIVAL_COLUMN = "ingested_at"
ARRIVAL_DDL = "ingested_at timestamp_ntz"


def declared_schema(table: str, with_arrival: bool = False) -> StructType:
    ddl = DECLARED_DDL[table]
    if with_arrival and table in EVENT_FEEDS:
        ddl = f"{ddl}, {ARRIVAL_DDL}"
    return _struct(ddl)


DECLARED_COLUMNS = {t: [f.name for f in declared_schema(t).fields] for t in RAW_TABLES}
EVENT_COLUMNS = DECLARED_COLUMNS["patient_booking_events"]
BOOKING_COLUMNS = DECLARED_COLUMNS["patient_bookings"]
