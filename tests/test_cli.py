"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from slotlake.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"build_doctor_kpis", "fact_booking_calendar_daily", "stream_booking_events"} <= set(listed)


def test_runs_a_job_to_parquet(spark, scratch):
    out = f"{scratch}/kpis"
    assert main(["mart_patient_metrics", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
