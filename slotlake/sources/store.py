"""Writing warehouse tables as Parquet folders.

Each build writes its tables under one folder.  Keyed tables that are
updated incrementally (the event tables) are partitioned by a function of
the key and merged partition by partition: the new contents of the touched
partitions are first written beside the table, so an interrupted merge is
finished by the next use of the table.  Small running aggregates (the streaming volume
tables) are kept as numbered versions: a new version is written completely
before readers see it, and a replayed micro-batch rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART_COLUMN = "_part"
# Rows of which every task may hold a copy while a table's other rows stay where they are.
FEW_ROWS = 500_000


def few(df: DataFrame, size: int) -> DataFrame:
    """``df``, whose rows are at most ``size``, marked for broadcast if these are few.

    Rows joined to it are then not shuffled.
    """
    return F.broadcast(df) if size <= FEW_ROWS else df


class TableStore:
    """Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- plain tables -------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Overwrite table ``name`` and return it read back from storage.

        ``finish`` completes rows once they are gathered by partition, so
        that what it adds is written but never shuffled.
        """
        df = self._gathered(df, partition_by or [])
        if finish:
            df = finish(df)
        df.write.partitionBy(*partition_by or []).mode("overwrite").parquet(self.path(name))
        # Read back with the written schema: partition columns keep their
        # type and position instead of being inferred from folder names.
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    @staticmethod
    def _gathered(df: DataFrame, columns: list[str]) -> DataFrame:
        """Rows gathered by partition, so that each partition gets few files.

        Adaptive execution splits the rows of a large partition and joins
        small ones, by size.
        """
        return df.hint("rebalance", *map(F.col, columns)) if columns else df

    def _by_partition(self, df: DataFrame, columns: list[str]):
        return self._gathered(df, columns).write.partitionBy(*columns)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read table ``name``; pass its schema when it may hold no rows."""
        self._finish_merge(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs_exists(self.path(name))

    # -- versioned tables ---------------------------------------------
    def versions(self, name: str) -> list[int]:
        names = self._list_dir_names(self.path(name))
        out = []
        for n in names:
            if n.startswith("v=") and n[2:].isdigit():
                if self._fs_exists(f"{self.path(name)}/{n}/_SUCCESS"):
                    out.append(int(n[2:]))
        return sorted(out)

    def latest_version(self, name: str, before: int | None = None) -> int | None:
        vs = [v for v in self.versions(name) if before is None or v < before]
        return vs[-1] if vs else None

    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/v={version}")

    def read_latest(self, name: str, before: int | None = None) -> DataFrame | None:
        v = self.latest_version(name, before)
        return None if v is None else self.read_version(name, v)

    def has_version(self, name: str, version: int) -> bool:
        return self._fs_exists(f"{self.path(name)}/v={version}/_SUCCESS")

    def write_version(self, name: str, version: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/v={version}")
        return self.read_version(name, version)

    # -- keyed tables merged in place, partition by partition ------------
    def _pending(self, name: str) -> str:
        return self.path(f"_merge_{name}")

    def _finish_merge(self, name: str) -> None:
        """Put the last merge's partitions in place, unless that was done."""
        pending = self._pending(name)
        if not self._fs_exists(f"{pending}/_SUCCESS") or self._fs_exists(f"{pending}/_APPLIED"):
            return
        rows = self.spark.read.parquet(pending)
        if PART_COLUMN in rows.columns:
            # Files hold one partition each already, so rows need no gathering.
            (rows.withColumn(PART_COLUMN, F.col(PART_COLUMN).cast("bigint")).write.partitionBy(PART_COLUMN)
             .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))
        fs, marker = self._fs(f"{pending}/_APPLIED")
        fs.create(marker).close()

    def has_rows(self, name: str) -> bool:
        """Whether a keyed table holds any partition; one without rows has no file to read."""
        self._finish_merge(name)
        return self._fs_exists(f"{self.path(name)}/_SUCCESS") and bool(self._list_dir_names(self.path(name)))

    def touched(self, name: str, batch: DataFrame, part: Column) -> DataFrame | None:
        """Stored rows of the partitions that the keys of ``batch`` fall into; None if there are none."""
        if not self.has_rows(name):
            return None
        # The range prunes folders; the join keeps to the partitions touched, of which there are few.
        parts = F.broadcast(batch.select(part.alias(PART_COLUMN)).distinct())
        first, last = parts.agg(F.min(PART_COLUMN), F.max(PART_COLUMN)).first()
        if first is None:
            return None
        stored = self.spark.read.parquet(self.path(name))
        stored = stored.withColumn(PART_COLUMN, F.col(PART_COLUMN).cast("bigint"))
        return stored.where(F.col(PART_COLUMN).between(first, last)).join(parts, PART_COLUMN, "left_semi").drop(PART_COLUMN)

    def merge_partitions(self, name: str, batch: DataFrame, keys: list[str], part: Column,
                         prefer: list[str] | None = None) -> DataFrame:
        """Upsert ``batch`` into keyed table ``name``, rewriting only the
        partitions the batch touches.

        ``part`` maps a key to its partition and must depend on the key
        only, so a key never moves and untouched partitions are never read
        or written.  The batch (one row per key) replaces stored rows with
        the same key; with ``prefer`` (an ordering) a stored row is kept
        when it is greater.  A merge that stops half-way leaves either the
        old table or a complete set of new partitions, which the next use
        puts in place; repeating the run gives the same table.
        """
        batch = batch.withColumn(PART_COLUMN, part)
        path = self.path(name)
        self._finish_merge(name)
        if not self._fs_exists(f"{path}/_SUCCESS"):
            self._by_partition(batch, [PART_COLUMN]).mode("overwrite").parquet(path)
            return self.read(name, batch.schema)
        # The range prunes folders; the join keeps to the partitions touched, of which there are few.
        first, last, size = batch.agg(F.min(PART_COLUMN), F.max(PART_COLUMN), F.count(F.lit(1))).first()
        if first is None:
            return self.read(name, batch.schema)
        target = self.spark.read.schema(batch.schema).parquet(path)
        current = (target.where(F.col(PART_COLUMN).between(first, last))
                   .join(F.broadcast(batch.select(PART_COLUMN).distinct()), PART_COLUMN, "left_semi"))
        if prefer is None:
            replaced = few(batch.select(*keys).distinct(), size)
            merged = current.join(replaced, keys, "left_anti").unionByName(batch)
        else:
            from slotlake.functions.rows import latest_per_key
            merged = latest_per_key(current.unionByName(batch), keys, prefer)
        self._by_partition(merged.select(*batch.columns), [PART_COLUMN]).mode("overwrite").parquet(self._pending(name))
        self._finish_merge(name)
        return self.read(name, batch.schema)

    def write_partitioned(self, name: str, df: DataFrame, part: Column) -> DataFrame:
        """Replace keyed table ``name`` completely (first or full-refresh load)."""
        out = df.withColumn(PART_COLUMN, part)
        self._finish_merge(name)
        self._by_partition(out, [PART_COLUMN]).mode("overwrite").parquet(self.path(name))
        return self.read(name, out.schema)

    # -- file system helpers (Hadoop API, works on HDFS/S3/local) -------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def _fs_exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def _list_dir_names(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
