"""Column helpers and scratch storage shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text itself, with a missing one read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_digest(column: str = "text") -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes: equal texts share it, whatever their ids."""
    return F.unhex(F.sha2(whole_text(column).cast("binary"), 256))


def id_remainder(column: str, divisor: int) -> Column:
    """Stable fold of a row: CRC-32 of its id written as text, modulo ``divisor``."""
    written = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.pmod(F.crc32(written.cast("binary")), F.lit(divisor))


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand texts to Python in batches that stay small though single texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def stored(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the shared scratch folder and read it back.

    Later uses then neither recompute it nor depend on the executors that
    made it.
    """
    path = new_run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
