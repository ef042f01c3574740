"""Staging views: the declared columns of each raw table, unchanged.

Staging never trims, re-cases or deduplicates; dirty values flow through
so the data tests can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotlake.sources.schemas import DECLARED_COLUMNS


def _select(df: DataFrame, table: str) -> DataFrame:
    return df.select(*DECLARED_COLUMNS[table])


def stg_patients(raw: DataFrame) -> DataFrame:
    return _select(raw, "patients")


def stg_doctors(raw: DataFrame) -> DataFrame:
    return _select(raw, "doctors")


def stg_clinics(raw: DataFrame) -> DataFrame:
    return _select(raw, "clinics")


def stg_calendars(raw: DataFrame) -> DataFrame:
    return _select(raw, "calendars")


def stg_patient_bookings(raw: DataFrame) -> DataFrame:
    return _select(raw, "patient_bookings")


def stg_external_bookings(raw: DataFrame) -> DataFrame:
    return _select(raw, "external_bookings")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging model to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df
