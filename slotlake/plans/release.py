"""Releasing a warehouse: only models that pass their data tests replace the ones in use.

Every build writes candidates into a folder of its own.  What is in use is a
small table that names the folder of each released model; a release writes
its next version.  A model that fails its tests, or rests on one that is not
released, keeps the folder it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.plans.build import STORED_TABLES
from slotlake.sources.raw import read_source, table_path
from slotlake.sources.store import TableStore

RELEASES = "releases"
TEST_RESULTS = "data_test_results"
# Staging views and the raw tables whose rows they show without storing them.
STAGING_VIEWS = {f"stg_{t}": t for t in ("patients", "doctors", "clinics", "calendars", "patient_bookings", "external_bookings")}
STAGING_EVENTS = ["stg_patient_booking_events", "stg_external_booking_events"]
MODELS = [*STAGING_VIEWS, *STAGING_EVENTS, *STORED_TABLES]

# The models that each model is built from, in the order of ``MODELS``.
BUILT_FROM = {
    "dim_patients": ["stg_patients"], "dim_doctors": ["stg_doctors"], "dim_clinics": ["stg_clinics"],
    "dim_calendars": ["stg_calendars"], "dim_bookings": ["stg_patient_bookings", "stg_external_bookings"],
    "fact_booking_events": STAGING_EVENTS,
    "fact_booking_calendar_daily": ["dim_dates", "dim_calendars", "dim_bookings"],
    "fact_doctors_engagement": ["fact_booking_calendar_daily", "fact_booking_events"],
    "fact_patients_engagement": ["fact_booking_calendar_daily", "fact_booking_events"],
    "mart_doctors_monthly": ["fact_booking_calendar_daily", "fact_booking_events", "fact_doctors_engagement"],
    "mart_doctors_metrics": ["mart_doctors_monthly"],
    "mart_patient_metrics": ["fact_patients_engagement"],
}
REPORT = "model_name string, declared_tests bigint, failed_tests bigint, status string"


def model_statuses(tests: dict[str, tuple[int, int]]) -> list[tuple[str, int, int, str]]:
    """(model, declared tests, failed tests, status) of every model, from its two numbers of tests."""
    released, rows = set(), []
    for model in MODELS:
        declared, failed = tests.get(model, (0, 0))
        if not released.issuperset(BUILT_FROM.get(model, [])):
            status = "skipped"
        else:
            status = "failed" if failed else "released"
        if status == "released":
            released.add(model)
        rows.append((model, declared, failed, status))
    return rows


def release(store: TableStore, candidates: dict[str, str], results: DataFrame) -> DataFrame:
    """Release the candidate tables that passed and report on every model.

    ``candidates`` names the folder of each model's candidate: for a staging
    view that of the raw export it reads.  The new version of the release
    table is complete before readers see it.
    """
    store.write(TEST_RESULTS, results)
    # The number of declared tests is fixed, whatever the data.
    counts = (store.read(TEST_RESULTS).groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("declared"), F.count_if(F.col("status") == "fail").alias("failed")).collect())
    rows = model_statuses({r.table_name: (r.declared, r.failed) for r in counts})
    last = store.latest_version(RELEASES)
    in_use = {} if last is None else {r.model_name: r.location for r in store.read_version(RELEASES, last).collect()}
    in_use |= {model: candidates[model] for model, _, _, status in rows if status == "released"}
    named = store.spark.createDataFrame(sorted(in_use.items()), "model_name string, location string")
    store.write_version(RELEASES, (last or 0) + 1, named.coalesce(1))
    return store.spark.createDataFrame(rows, REPORT)


def released(spark: SparkSession, state_dir: str, model: str) -> DataFrame | None:
    """The released version of a model; None if none of its versions ever passed."""
    releases = TableStore(spark, state_dir).read_latest(RELEASES)
    row = None if releases is None else releases.where(F.col("model_name") == model).first()
    if row is None:
        return None
    if model in STAGING_VIEWS:
        return read_source(spark, table_path(row.location, STAGING_VIEWS[model]), STAGING_VIEWS[model])
    return spark.read.parquet(row.location)
