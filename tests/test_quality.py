"""Data tests and source monitors: clean input passes, injected faults fail."""

from __future__ import annotations

import datetime as dt

import pytest

from slotlake.operators import monitoring
from slotlake.plans.declared_tests import declared_suite
from tests.builders import T


@pytest.fixture
def clean(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    child = spark.createDataFrame([(10, 1, "patient"), (11, 2, "relative to patient"), (12, None, None)],
                                  "cid bigint, id bigint, who string")
    return parent, child


def test_declared_suite_has_52_tests():
    kinds = [t.kind for t in declared_suite()]
    assert len(kinds) == 52
    assert kinds.count("foreign_key") == 14 and kinds.count("not_null") == 13


@pytest.mark.parametrize("age_s,status", [(24 * 3600, "pass"), (24 * 3600 + 1, "fail")])
def test_freshness_limit(spark, age_s, status):
    as_of = T(2026, 2, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(seconds=age_s),)], "ts timestamp_ntz")
    assert monitoring.check_freshness(df, "t", "ts", as_of).first().status == status
    empty = df.limit(0)
    assert monitoring.check_freshness(empty, "t", "ts", as_of).first().status == "fail"
    assert monitoring.check_freshness(None, "t", None, as_of, spark=spark).first().status == "skipped"


@pytest.mark.parametrize("last,kind", [(105, None), (150, "spike"), (0, "drop")])
def test_volume_spike_and_drop(spark, last, kind):
    start = dt.datetime(2025, 1, 1, 12)
    rows = [(start + dt.timedelta(days=d),) for d in range(14) for _ in range(100)]
    rows += [(start + dt.timedelta(days=14),)] * last
    if last == 0:
        rows += [(start + dt.timedelta(days=15),)] * 100
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    found = monitoring.check_volume({"t": (df, "ts")}).collect()
    day15 = [r for r in found if r.day == dt.date(2025, 1, 15)]
    assert (day15[0].kind if day15 else None) == kind
