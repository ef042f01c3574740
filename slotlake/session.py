"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive
# execution (runtime broadcast, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what is proven small: the planner's file-size estimates
    # are not trusted (static broadcasting is off); adaptive execution turns
    # a join into a broadcast once the shuffled side's measured size is under
    # the limit, and explicit hints mark tables bounded by construction.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Coalesce shuffle partitions to the advisory size rather than to the
    # default parallelism, so small stages do not run hundreds of tiny tasks.
    # Ids and dates shrink up to 45 times when shuffled or stored, so what one
    # task sorts or groups in memory is many times the sizes given here.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Warehouse tables are larger than the exports they come from; this takes a third less than the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Overwriting a table discards all of it; merges ask for less themselves.
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "slotlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


# Size of the parts of rows that hold figures of many points in time side by side.
# These are mostly alike, so they take far more memory than their size suggests.
WIDE_ROWS_PART = "2m"


def expect_wide_rows(spark: SparkSession) -> None:
    """Deal out rows in smaller parts until ``apply_session_conf`` is called again."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", WIDE_ROWS_PART)


# Target bytes of input per shuffle partition before adaptive coalescing.
# Wide steps shuffle up to twice their input, so parts stay near the advisory size.
BYTES_PER_SHUFFLE_PARTITION = 8 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (Hadoop content summary)."""
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        jpath = sc._jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        if fs.exists(jpath):
            total += int(fs.getContentSummary(jpath).getLength())
    return total


def tune_shuffle_partitions(spark: SparkSession, paths: list[str]) -> int:
    """Size ``spark.sql.shuffle.partitions`` to the job's input.

    Enough partitions that each holds about 8 MB of input (so wide stages
    fit executor memory without spilling at any scale), at least the
    cluster's parallelism; adaptive execution then coalesces the small ones.
    """
    parallelism = spark.sparkContext.defaultParallelism
    wanted = input_bytes(spark, paths) // BYTES_PER_SHUFFLE_PARTITION + 1
    n = max(parallelism, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of
    its own under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) before running slotlake jobs on a cluster")
        current = tempfile.mkdtemp(prefix="slotlake-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/slotlake/{label}-{uuid.uuid4().hex[:12]}"
