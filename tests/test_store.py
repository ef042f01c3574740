"""Stored tables hold exactly what was last written, also after an interruption."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from slotlake.operators.events import event_partition
from slotlake.sources.store import TableStore
from tests.builders import T

def part():
    return event_partition(10)


def keyed(spark, values: dict):
    return spark.createDataFrame(list(values.items()), "booking_event_id long, v string")


def contents(store):
    return {r.booking_event_id: r.v for r in store.read("t", "booking_event_id long, v string, _part long").collect()}


def test_overwriting_leaves_no_old_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    months = spark.range(120).select("id", (F.col("id") % 12).alias("month"))
    store.write("m", months, ["month"])
    assert store.write("m", months.where("month < 3"), ["month"]).count() == 30
    store.write_partitioned("t", keyed(spark, {1: "a", 15: "b", 25: "c"}), part())
    store.write_partitioned("t", keyed(spark, {1: "z"}), part())
    assert contents(store) == {1: "z"}


def test_partitions_have_few_files(spark, scratch):
    rows = spark.range(4000).select("id", (F.col("id") % 3).alias("month")).repartition(40)
    TableStore(spark, scratch).write("m", rows, ["month"])
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(f"{scratch}/m") for f in files) <= 6


@pytest.mark.parametrize("stopped_at", ["before the new partitions are in place", "half-way through"])
def test_interrupted_merge_loses_nothing(spark, scratch, monkeypatch, stopped_at):
    store = TableStore(spark, scratch)
    store.write_partitioned("t", keyed(spark, {1: "a", 2: "b", 15: "c", 35: "d"}), part())
    with monkeypatch.context() as m:
        # The first call finds nothing to finish; the second is where the merge would end.
        calls = []
        m.setattr(TableStore, "_finish_merge", lambda self, name: calls.append(name) or (_ for _ in ()).throw(OSError()) if len(calls) else calls.append(name))
        with pytest.raises(OSError):
            store.merge_partitions("t", keyed(spark, {2: "B", 16: "e"}), ["booking_event_id"], part())
    if stopped_at == "half-way through":
        # As if the old partition had been deleted and the new one not yet moved in.
        os.rename(f"{scratch}/t/_part=0", f"{scratch}/gone")
    assert contents(store) == {1: "a", 2: "B", 15: "c", 16: "e", 35: "d"}
    store.merge_partitions("t", keyed(spark, {35: "D"}), ["booking_event_id"], part())
    assert contents(store) == {1: "a", 2: "B", 15: "c", 16: "e", 35: "D"}


@pytest.mark.parametrize("few_rows", [0, 10])
def test_a_small_batch_leaves_stored_rows_where_they_are(spark, scratch, monkeypatch, few_rows):
    monkeypatch.setattr("slotlake.sources.store.FEW_ROWS", few_rows)
    plans = []

    class Watched(TableStore):
        def _gathered(self, df, columns):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return super()._gathered(df, columns)

    store = Watched(spark, scratch)
    store.write_partitioned("t", keyed(spark, {1: "a", 2: "b", 15: "c"}), part())
    store.merge_partitions("t", keyed(spark, {2: "B", 3: "e"}), ["booking_event_id"], part())
    assert contents(store) == {1: "a", 2: "B", 3: "e", 15: "c"}
    assert ("SortMergeJoin" in plans[-1]) == (few_rows == 0)
    held = store.touched("t", keyed(spark, {4: "f"}), part())
    assert "SortMergeJoin" not in held._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r.booking_event_id for r in held.collect()) == [1, 2, 3]
