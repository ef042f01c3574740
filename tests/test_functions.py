"""Column helpers: percentages, keys, calendar arithmetic, replication."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotlake.functions import percent, surrogate_key
from slotlake.functions.dates import date_spine, day_of_week
from slotlake.functions.rows import REPLICATE_CHUNK, latest_per_key, replicate


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=20))
def test_percent_rounds_half_up_exactly(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r.p for r in df.select(percent("a", "b").alias("p")).collect()]
    want = [None if b == 0 else float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            for a, b in pairs]
    assert got == want


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2), 7, None)], "d date, c bigint, b bigint")
    key = df.select(surrogate_key("d", "c", "b").alias("k")).first().k
    import hashlib
    assert key == hashlib.md5(b"2025-01-02-7-_null_").hexdigest()


def test_spine_and_weekdays(spark):
    spine = date_spine(spark, dt.date(2025, 1, 1), dt.date(2026, 1, 1))
    assert spine.count() == 365
    assert date_spine(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 1)).count() == 0
    dows = {r.date_day.isoweekday(): r.d for r in spine.select("date_day", day_of_week("date_day").alias("d")).collect()}
    assert all(k == v for k, v in dows.items())


def test_replicate_makes_exact_copies(spark):
    n = REPLICATE_CHUNK * 2 + 3
    df = spark.createDataFrame([("a", n), ("b", 1)], "k string, c bigint")
    out = replicate(df, "c", "i")
    counts = {r.k: (r.n, r.lo, r.hi) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("i").alias("lo"), F.max("i").alias("hi")).collect()}
    assert counts == {"a": (n, 1, n), "b": (1, 1, 1)}


def test_latest_row_of_a_key_does_not_depend_on_row_order(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d")]
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, "k int, at int, v string").coalesce(1)
        assert sorted(map(tuple, latest_per_key(df, ["k"], ["at", "at"]).collect())) == [(1, 5, "b"), (2, None, "d")]
