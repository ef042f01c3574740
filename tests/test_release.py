"""Releases keep what failed; published relations are read back by name."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotlake.plans import jobs, publish, release
from slotlake.sources.raw import load_raw
from slotlake.sources.schemas import RAW_TABLES
from tests.conftest import data_dir, rows_of

RESULTS = "test_kind string, table_name string, column_name string, failures bigint, status string"


def test_statuses_follow_the_dependencies():
    found = {m: s for m, *_, s in release.model_statuses({"dim_calendars": (2, 1), "stg_doctors": (1, 0), "mart_doctors_metrics": (3, 2)})}
    skipped = {"fact_booking_calendar_daily", "fact_doctors_engagement", "fact_patients_engagement", "mart_doctors_monthly",
               "mart_doctors_metrics", "mart_patient_metrics"}
    assert {m for m, s in found.items() if s == "skipped"} == skipped
    assert {m for m, s in found.items() if s == "failed"} == {"dim_calendars"}
    assert len(found) == 21 and set(release.BUILT_FROM) < set(found)


def test_release_job_reports_every_model(spark, scratch):
    report = {r.model_name: r for r in jobs.release_warehouse(spark, data_dir("sf0.001"), state_dir=scratch).collect()}
    tests = jobs.run_data_tests(spark, data_dir("sf0.001")).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "fail").alias("failed")).collect()
    assert len(report) == 21 and sum(r.declared_tests for r in report.values()) == 52
    assert {t.table_name: (t.n, t.failed) for t in tests} == {
        m: (r.declared_tests, r.failed_tests) for m, r in report.items() if r.declared_tests}
    clinics = release.released(spark, scratch, "stg_clinics")
    assert (clinics is None) == (report["stg_clinics"].status != "released")


def test_published_relations_are_read_back_by_name(spark, scratch):
    folder = f"{scratch}/in"
    raw = load_raw(spark, data_dir("sf0.001"))
    for table in RAW_TABLES:
        raw.get(table).write.parquet(f"{folder}/{table}.parquet")
    jobs.publish_warehouse(spark, folder, database="published").collect()
    raw.clinics.limit(1).write.mode("append").parquet(f"{folder}/clinics.parquet")
    rows = jobs.publish_warehouse(spark, folder, database="published").collect()
    spark.catalog.refreshTable("published.stg_clinics")
    assert len({r.relation_name for r in rows}) == 21 and len({(r.relation_name, r.column_name) for r in rows}) == len(rows)
    assert {r.relation_name for r in rows if r.kind == "view"} == set(release.STAGING_VIEWS)
    by_name = {(r.relation_name, r.column_name): r for r in rows}
    assert by_name["dim_clinics", "clinic_id"].row_count == raw.clinics.count() + 1
    for name, job in (("fact_booking_calendar_daily", jobs.fact_booking_calendar_daily), ("stg_patient_booking_events", jobs.stg_patient_booking_events)):
        expected, got = job(spark, folder), spark.table(f"published.{name}")
        assert got.dtypes == expected.dtypes and rows_of(got) == rows_of(expected)
        for place, column in enumerate(expected.columns, 1):
            r = by_name[name, column]
            values = expected.agg(F.count(F.lit(1)), F.count_if(F.col(column).isNull()), F.count_distinct(column)).first()
            assert (r.position, r.row_count, r.null_count, r.distinct_count) == (place, *values)


def test_values_are_profiled_by_type(spark):
    spark.sql("""CREATE OR REPLACE TEMP VIEW dim_typed AS SELECT * FROM VALUES
        (1L, true, date'2025-01-01', timestamp_ntz'2025-01-01 00:00:00.000001', 'a', 0.5D),
        (1L, false, date'2025-01-02', timestamp_ntz'2025-01-01 00:00:00.000002', '', 1.5D),
        (2L, NULL, NULL, NULL, NULL, NULL) AS t(id, flag, day, at, name, share)""")
    found = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in publish.profile(spark, {"dim_typed": "view"}).collect()}
    assert found == {"id": (3, 0, 2)} | dict.fromkeys(["flag", "day", "at", "name", "share"], (3, 1, 2))
    rows = spark.table("dim_typed")
    cells = rows.select(*[publish._cell(rows, 1, c).alias(c) for c in rows.columns]).first()
    assert {c for c in rows.columns if cells[c].text is None} == {"id", "flag", "day", "at"}
