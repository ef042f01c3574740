"""Scan raw exports with their declared schemas (validated, never altered)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotlake.sources.schemas import (
    ARRIVAL_COLUMN, EVENT_FEEDS, RAW_TABLES, declared_schema)

# Footers read by the driver at once; a table with more files is checked by tasks.
FILES_AT_ONCE = 200
# Storage that Python tasks can open.
TASK_STORAGE = ("file", "hdfs", "s3", "gs", "abfs")


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it in another type."""


def _check(table: str, found: StructType, wanted: StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in wanted.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared column(s) {missing}")
    wrong = [f"{f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}"
             for f in wanted.fields if have[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{table}: unreadable type(s) {wrong}")


def _reject(table: str, path: str, missing: list[str]) -> None:
    raise SchemaMismatch(f"{table}: {path} lacks declared column(s) {missing}")


def _check_footers(spark: SparkSession, files, table: str, columns: list[str]) -> None:
    """Read the footers of a few files here, several at a time and without their row groups."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, files, True):
        schema = footer.getParquetMetadata().getFileMetaData().getSchema()
        missing = [c for c in columns if not schema.containsField(c)]
        if missing:
            _reject(table, footer.getFile().toString(), missing)


def _check_footers_in_tasks(spark: SparkSession, location: str, table: str, columns: list[str]) -> None:
    """Let tasks read the footers; only a file that lacks a column comes back."""
    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                if path.startswith("file:"):
                    found = parquet.read_schema(path.removeprefix("file:")).names
                else:
                    files, inside = FileSystem.from_uri(path)
                    found = parquet.read_schema(inside, filesystem=files).names
                missing = [c for c in columns if c not in found]
                if missing:
                    yield pd.DataFrame({"path": [path], "missing": [missing]})

    # Without its content column this source lists files and opens none.
    files = spark.read.format("binaryFile").load(location).select("path")
    bad = files.mapInPandas(lacking, "path string, missing array<string>").first()
    if bad:
        _reject(table, bad.path, list(bad.missing))


def _check_every_file(spark: SparkSession, location: str, table: str, wanted: StructType) -> None:
    """Reject the table if any of its files lacks a declared column.

    Spark reads a column that one file lacks as NULL, so every footer is
    looked at: those of a few files here, those of many by tasks.  Storage
    that tasks can't open from Python is read here as well, a few files at a
    time.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    storage = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed, columns = storage.listFiles(path, True), wanted.names
    while listed.hasNext():
        files = jvm.java.util.ArrayList()
        while listed.hasNext() and files.size() < FILES_AT_ONCE:
            status = listed.next()
            if not status.getPath().getName().startswith(("_", ".")):
                files.add(status)
        if listed.hasNext() and storage.getUri().getScheme() in TASK_STORAGE:
            return _check_footers_in_tasks(spark, location, table, columns)
        _check_footers(spark, files, table, columns)


def read_source(spark: SparkSession, location: str, table: str,
                with_arrival: bool = False) -> DataFrame:
    """Read one raw table, keep its declared columns, reject a bad file.

    Every file's footer is checked against the declared schema first (a
    metadata read; files that disagree on a type fail to merge); the scan
    then selects only the declared columns so extra columns are pruned at
    the Parquet reader.
    """
    wanted = declared_schema(table, with_arrival=with_arrival)
    found = spark.read.option("mergeSchema", "true").parquet(location).schema
    _check(table, found, wanted)
    _check_every_file(spark, location, table, wanted)
    return spark.read.schema(wanted).parquet(location)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


class RawTables:
    """The eight raw tables of one export; event feeds keep ingested_at.

    Built from frames directly, or lazily by ``load_raw``: a table is
    validated and scanned only when a job first asks for it.
    """

    def __init__(self, spark: SparkSession | None = None, base_dir: str | None = None,
                 **frames: DataFrame):
        unknown = set(frames) - set(RAW_TABLES)
        if unknown:
            raise ValueError(f"unknown raw tables {sorted(unknown)}")
        self._spark = spark
        self._base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    def get(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._frames:
            if self._spark is None or self._base_dir is None:
                raise KeyError(f"raw table {name} was not provided")
            self._frames[name] = read_source(self._spark, table_path(self._base_dir, name), name,
                                             with_arrival=name in EVENT_FEEDS)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.get(name)

    def business_events(self, name: str) -> DataFrame:
        """An event feed without its arrival column."""
        df = self.get(name)
        return df.drop(ARRIVAL_COLUMN) if ARRIVAL_COLUMN in df.columns else df


def load_raw(spark: SparkSession, base_dir: str) -> RawTables:
    """The raw tables under ``base_dir/<table>.parquet``, read on first use."""
    return RawTables(spark=spark, base_dir=base_dir)
