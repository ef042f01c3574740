"""Monitoring from a log of row counts, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotlake.operators.monitoring import check_snapshots
from slotlake.plans import jobs
from tests.builders import T
from tests.conftest import data_dir

LOG = "table_name string, observed_at timestamp_ntz, row_count bigint"


def test_freshness_and_volume_from_the_log(spark):
    growths = [10, 12, 10, 12, 10, 12, 10, 50, 0, 11]
    counts = [100 + sum(growths[:i]) for i in range(len(growths) + 1)]
    rows = [("clinics", T(2025, 1, 1) + dt.timedelta(days=i), n) for i, n in enumerate(counts)]
    log = spark.createDataFrame([*rows, rows[3], ("other", T(2025, 1, 1), 5)], LOG)
    got = [r for r in check_snapshots(log).orderBy("table_name", "observed_at").collect()]
    assert [r.growth for r in got] == [None, *growths, None]
    assert [r.freshness for r in got] == [None, *["pass"] * 8, "fail", "pass", None]
    assert [r.volume for r in got] == [None] * 8 + ["spike", "normal", "normal", None]
    assert got[7].baseline_mean is None and got[8].baseline_mean == sum(growths[:7]) / 7
    assert check_snapshots(log.limit(0)).collect() == []


def test_a_drop_needs_both_limits(spark):
    counts = [0]
    for growth in [1000, 1001, 999, 1000, 1001, 999, 1000, 950, 800]:
        counts.append(counts[-1] + growth)
    log = spark.createDataFrame([("t", T(2025, 1, 1) + dt.timedelta(days=i), n) for i, n in enumerate(counts)], LOG)
    assert [r.volume for r in check_snapshots(log).orderBy("observed_at").collect()][8:] == ["normal", "drop"]


def test_snapshots_are_appended_and_checked(spark, scratch):
    for day in (1, 2):
        got = jobs.log_source_snapshot(spark, data_dir("sf0.001"), state_dir=scratch, observed_at=T(2025, 1, day))
    assert got.count() == 6 and got.where("freshness = 'fail'").count() == 3
    assert got.where(F.col("observed_at") == F.lit(T(2025, 1, 1))).where("row_count > 0 and growth is null").count() == 3
