"""Raw reads: declared columns only, bad files rejected."""

from __future__ import annotations

import pytest

from slotlake.sources import raw as raw_reads
from slotlake.sources.raw import SchemaMismatch, load_raw, read_source
from tests.conftest import data_dir


def test_reads_declared_columns_only(spark, scratch):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/clinics.parquet")
    src.withColumn("extra", src.clinic_id * 2).write.parquet(f"{scratch}/clinics.parquet")
    df = read_source(spark, f"{scratch}/clinics.parquet", "clinics")
    assert df.columns == ["clinic_id", "clinic_name", "clinic_address", "is_independent"]
    assert df.count() == src.count()


def test_missing_or_retyped_column_is_rejected(spark, scratch):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/clinics.parquet")
    src.drop("clinic_address").write.parquet(f"{scratch}/missing.parquet")
    with pytest.raises(SchemaMismatch, match="missing"):
        read_source(spark, f"{scratch}/missing.parquet", "clinics")
    src.withColumn("clinic_id", src.clinic_id.cast("string")).write.parquet(f"{scratch}/retyped.parquet")
    with pytest.raises(SchemaMismatch, match="type"):
        read_source(spark, f"{scratch}/retyped.parquet", "clinics")


@pytest.mark.parametrize("first", ["whole", "short"])
def test_one_bad_file_among_good_ones_is_rejected(spark, scratch, first):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/clinics.parquet").coalesce(1)
    for name in sorted(["whole", "short"], key=lambda n: n != first):
        (src if name == "whole" else src.drop("clinic_address")).write.mode("append").parquet(f"{scratch}/clinics.parquet")
    with pytest.raises(SchemaMismatch, match="clinic_address"):
        read_source(spark, f"{scratch}/clinics.parquet", "clinics")


def test_lazy_raw_tables_keep_arrival_time_on_event_feeds(spark):
    raw = load_raw(spark, data_dir("sf0.001"))
    assert "ingested_at" in raw.patient_booking_events.columns
    assert "ingested_at" not in raw.business_events("patient_booking_events").columns
    assert len(raw.calendars.columns) == 11


@pytest.mark.parametrize("storage", [("file",), ()])
def test_one_bad_file_among_many_is_rejected(spark, scratch, monkeypatch, storage):
    monkeypatch.setattr(raw_reads, "FILES_AT_ONCE", 3)
    monkeypatch.setattr(raw_reads, "TASK_STORAGE", storage)
    clinics = spark.createDataFrame([(i, "Clinic", "Street 1", True) for i in range(12)], raw_reads.declared_schema("clinics"))
    clinics.repartition(12).write.parquet(f"{scratch}/all clinics")
    assert read_source(spark, f"{scratch}/all clinics", "clinics").count() == 12
    clinics.drop("clinic_address").coalesce(1).write.mode("append").parquet(f"{scratch}/all clinics")
    with pytest.raises(SchemaMismatch, match="clinic_address"):
        read_source(spark, f"{scratch}/all clinics", "clinics")
