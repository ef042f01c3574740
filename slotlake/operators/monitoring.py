"""Source monitoring: freshness and daily volume anomalies.

Both checks reduce each table to per-day counts (or one maximum) before any
window runs, so the window partitions hold one row per day per table, never
raw rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def hours_between(earlier, later):
    """Fractional hours from ``earlier`` to ``later`` (negative if later < earlier)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3_600_000_000.0)


def check_freshness(df: DataFrame | None, table: str, time_col: str | None, as_of: dt.datetime,
                    limit_hours: float = 24.0, spark: SparkSession | None = None) -> DataFrame:
    """One row: newest time, its age in hours and pass/fail/skipped.

    A table without a time column is skipped; no rows at all fails.
    """
    if df is None or time_col is None:
        schema = StructType([StructField("table_name", StringType()),
                             StructField("newest", TimestampNTZType()),
                             StructField("age_hours", DoubleType()),
                             StructField("status", StringType())])
        return spark.createDataFrame([(table, None, None, "skipped")], schema)
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    newest = df.agg(F.max(time_col).alias("newest"))
    age = hours_between(F.col("newest"), as_of_lit)
    return newest.select(
        F.lit(table).alias("table_name"), "newest", age.alias("age_hours"),
        F.when(F.col("newest").isNotNull() & (age <= limit_hours), F.lit("pass"))
        .otherwise(F.lit("fail")).alias("status"))


def daily_counts(df: DataFrame, table: str, time_col: str) -> DataFrame:
    """(table_name, day, row_count) for every day from the first to the
    last non-NULL day, missing days counted 0."""
    counts = (df.where(F.col(time_col).isNotNull())
              .groupBy(F.to_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("row_count")))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (days.join(counts, "day", "left")
            .select(F.lit(table).alias("table_name"), "day",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def volume_anomalies(series: DataFrame, history_days: int = 14, min_history: int = 7,
                     sigmas: float = 3.0, spike_pct: float = 10.0,
                     drop_pct: float = 10.0) -> DataFrame:
    """Days whose count is unusual against the preceding ``history_days``.

    A spike exceeds mean + sigmas * sd and mean * (1 + spike_pct/100); a
    drop is below mean - sigmas * sd and mean * (1 - drop_pct/100).  Days
    need at least ``min_history`` preceding days in the series.
    """
    w = Window.partitionBy("table_name").orderBy("day").rowsBetween(-history_days, -1)
    stats = (series
             .withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("baseline_mean", F.avg("row_count").over(w))
             .withColumn("baseline_sd", F.stddev_samp("row_count").over(w)))
    c, m, sd = F.col("row_count"), F.col("baseline_mean"), F.col("baseline_sd")
    spike = (c > m + sigmas * sd) & (c > m * (1 + spike_pct / 100.0))
    drop = (c < m - sigmas * sd) & (c < m * (1 - drop_pct / 100.0))
    kind = F.when(spike, F.lit("spike")).when(drop, F.lit("drop"))
    return (stats.where(F.col("_n") >= min_history)
            .withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("table_name", "day", "row_count", "baseline_mean", "baseline_sd", "kind"))


def snapshot(tables: dict[str, DataFrame], observed_at: dt.datetime) -> DataFrame:
    """One row for each table with its present row count, to append to a snapshot log."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), F.lit(observed_at).cast("timestamp_ntz").alias("observed_at"), "row_count")
                   for name, df in tables.items()])


def check_snapshots(log: DataFrame, history: int = 14, min_history: int = 7, sigmas: float = 3.0,
                    change: float = 0.10) -> DataFrame:
    """Freshness and volume of tables without a time column, from their snapshot log alone.

    A table is stale when it did not grow since the snapshot before.  Its
    growth is a spike or a drop when it lies more than ``sigmas`` standard
    deviations and a share of ``change`` from the mean of the preceding
    snapshots, of which at least ``min_history`` must have a growth.  Rows of
    one table and time that were logged twice count once.
    """
    per_table = Window.partitionBy("table_name").orderBy("observed_at")
    before = per_table.rowsBetween(-history, -1)
    grown = (log.groupBy("table_name", "observed_at").agg(F.max("row_count").alias("row_count"))
             .withColumn("growth", F.col("row_count") - F.lag("row_count").over(per_table)))
    known = F.count("growth").over(before) >= min_history
    mean, sd, growth = F.col("baseline_mean"), F.col("baseline_sd"), F.col("growth")
    volume = (F.when(growth.isNull() | mean.isNull(), F.lit(None).cast("string"))
              .when((growth > mean + sigmas * sd) & (growth > mean * (1 + change)), "spike")
              .when((growth < mean - sigmas * sd) & (growth < mean * (1 - change)), "drop").otherwise("normal"))
    return (grown.withColumn("baseline_mean", F.when(known, F.avg("growth").over(before)))
            .withColumn("baseline_sd", F.when(known, F.stddev_samp("growth").over(before)))
            .select("table_name", "observed_at", "row_count", "growth",
                    F.when(growth == 0, "fail").when(growth.isNotNull(), "pass").alias("freshness"),
                    "baseline_mean", "baseline_sd", volume.alias("volume")))


def check_volume(tables: dict[str, tuple[DataFrame, str]], **kwargs) -> DataFrame:
    """Volume anomalies for several (frame, time column) tables at once."""
    series = _union([daily_counts(df, name, col) for name, (df, col) in tables.items()])
    return volume_anomalies(series, **kwargs)
