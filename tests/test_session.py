"""Work is dealt out in parts that fit a task's memory, however large the input."""

import os

from pyspark.sql import functions as F

from slotlake.session import apply_session_conf, tune_shuffle_partitions


def test_parts_grow_in_number_with_the_input(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    path = os.path.join(scratch, "export")
    try:
        for gigabytes in (1, 6):
            with open(path, "wb") as export:
                export.truncate(gigabytes << 30)  # made up: a file without contents
            assert tune_shuffle_partitions(spark, [path]) >= 64 * gigabytes
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shuffled_rows_are_joined_into_parts_of_eight_megabytes(spark):
    apply_session_conf(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        # Two random numbers a row, so the 2 million rows take at least 32 MB however they are packed.
        rows = spark.range(2_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b"))
        assert 4 < rows.distinct().rdd.getNumPartitions() < 64
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
