"""Publishing models under fixed names in the Spark catalog, with a profile of every column.

Staging models become views over the raw export, which store no rows; the
others become tables over the folders that a build wrote.  Publishing again
points every name at the new folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructType, TimestampNTZType, TimestampType

PROFILE = ["layer", "relation_name", "kind", "column_name", "position", "row_count", "null_count", "distinct_count"]


def publish(spark: SparkSession, views: dict[str, tuple[str, list[str]]], tables: dict[str, tuple[str, StructType]],
            database: str | None = None) -> dict[str, str]:
    """Register views (Parquet path, columns) and tables (folder, schema); returns the kind of each name.

    Names go into ``database``, or the current one.  Dropping the earlier
    table of a name leaves its files to whoever wrote them.
    """
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (path, columns) in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}`{name}` AS SELECT {', '.join(columns)} FROM parquet.`{path}`")
    for name, (folder, schema) in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {prefix}`{name}`")
        spark.catalog.createTable(f"{prefix}`{name}`", path=folder, source="parquet", schema=schema)
    return {prefix + f"`{n}`": kind for kind, names in (("view", views), ("table", tables)) for n in names}


def _cell(rows: DataFrame, place: int, column: str) -> Column:
    """A column's place and value: a whole number where its type allows, which is cheaper to count than text."""
    kind, value = rows.schema[column].dataType, F.col(column)
    number, text = F.lit(None), F.lit(None)
    if isinstance(kind, (IntegralType, BooleanType)):
        number = value
    elif isinstance(kind, DateType):
        number = F.unix_date(value)
    elif isinstance(kind, (TimestampType, TimestampNTZType)):
        number = F.unix_micros(value.cast("timestamp"))
    else:
        text = value
    return F.struct(F.lit(place).alias("position"), number.cast("bigint").alias("number"), text.cast("string").alias("text"))


def profile(spark: SparkSession, relations: dict[str, str]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the named relations, read back by name.

    All columns of all relations are stacked and counted by value in one
    aggregation, so a value that fills a column sends one row from each task.
    """
    columns, stacked = [], []
    for number, (relation, kind) in enumerate(relations.items()):
        name = relation.split(".")[-1].strip("`")
        layer = {"stg": "staging", "mart": "mart"}.get(name.split("_")[0], "core")
        rows = spark.table(relation)
        columns += [(number, layer, name, kind, column, place) for place, column in enumerate(rows.columns, 1)]
        stacked.append(rows.select(F.lit(number).alias("relation"), F.explode(F.array(*[
            _cell(rows, place, column) for place, column in enumerate(rows.columns, 1)])).alias("cell")).select("relation", "cell.*"))
    values = reduce(DataFrame.unionByName, stacked).groupBy("relation", "position", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    counts = values.groupBy("relation", "position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n"))).alias("null_count"),
        F.count_if(~missing).alias("distinct_count"))
    known = spark.createDataFrame(columns, "relation int, layer string, relation_name string, kind string, column_name string, position int")
    return known.join(counts, ["relation", "position"], "left").fillna(0, PROFILE[-3:]).select(*PROFILE)
