"""Setting aside the raw rows behind failing data tests.

A row is accepted if it passes every test declared for its columns and each
of its references leads to an accepted row.  Tables are therefore tested in
the order of their references: one rejected doctor takes along the calendars,
bookings and events that rest on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.rows import latest_per_key
from slotlake.plans.declared_tests import ACCEPTED_VALUES, RAW_NOT_NULL
from slotlake.sources.raw import RawTables
from slotlake.sources.schemas import BOOKING_FEEDS, DECLARED_COLUMNS, EVENT_FEEDS, RAW_TABLES
from slotlake.sources.store import TableStore, few

# References of each raw table: column and the tables that hold its parent rows.
REFERENCES = {
    "calendars": {"clinic_id": ["clinics"], "doctor_id": ["doctors"]},
    **{t: {"patient_id": ["patients"], "doctor_id": ["doctors"], "calendar_id": ["calendars"]} for t in BOOKING_FEEDS},
    **{t: {"booking_id": list(BOOKING_FEEDS), "calendar_id": ["calendars"]} for t in EVENT_FEEDS},
}
# Both feeds of one kind have the same references, which are looked up together.
TESTED_TOGETHER = [["patients"], ["doctors"], ["clinics"], ["calendars"], list(BOOKING_FEEDS), list(EVENT_FEEDS)]
REPORT_KEY = ["table_name", "row_id", "test_kind", "column_name"]


def _failure(kind: str, column: str, fails: Column) -> Column:
    return F.when(fails, F.struct(F.lit(kind).alias("test_kind"), F.lit(column).alias("column_name")))


def failing_values(store: TableStore, tables: list[str], raw: RawTables,
                   accepted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Values that fail in ``tables``, which have the same references, by the flag of the rows that hold them.

    ``accepted`` holds the accepted rows of every table referred to.  All
    references are looked up at once, in one scan of each table.  The values
    are stored, so that rows are shuffled only if many of them fail.
    """
    failing = {}
    if tables[0] in BOOKING_FEEDS:
        key = DECLARED_COLUMNS[tables[0]][0]
        ids = reduce(DataFrame.union, [raw.get(t).select(key, F.lit(i).alias("feed")) for i, t in enumerate(BOOKING_FEEDS)])
        feeds = ids.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("feed").alias("first"), F.max("feed").alias("last"))
        shared = store.write(f"_work_in_both_feeds_{tables[0]}", feeds.where("first < last").select(key))
        failing["_in_both_feeds"] = few(shared, shared.count())
    references = REFERENCES.get(tables[0], {})
    if references:
        rows = reduce(DataFrame.union, [raw.get(t).select(*references) for t in tables])
        held = rows.unpivot([], list(references), "column_name", "value").where(F.col("value").isNotNull()).distinct()
        known = reduce(DataFrame.union, [accepted[p].select(F.lit(column).alias("column_name"), F.col(column).alias("value"))
                                         for column, parents in references.items() for p in parents])
        orphans = store.write(f"_work_orphans_{tables[0]}", held.join(known, ["column_name", "value"], "left_anti"))
        sizes = dict(orphans.groupBy("column_name").count().collect())
        for column in references:
            values = orphans.where(F.col("column_name") == column).select(F.col("value").alias(column))
            failing[f"_orphan_{column}"] = few(values, sizes.get(column, 0))
    return failing


def tested_rows(store: TableStore, table: str, raw: RawTables, accepted: dict[str, DataFrame],
                failing: dict[str, DataFrame] | None = None) -> DataFrame:
    """All rows of a raw table with ``failed_tests``, an array that is empty for accepted rows.

    ``failing`` holds the table's ``failing_values``, if they are known
    already.  Only these are joined back to the rows, so a value that very
    many rows share costs one row when it is looked up.
    """
    rows, key = raw.get(table), DECLARED_COLUMNS[table][0]
    columns = rows.columns
    failures = [_failure("not_null", c, F.col(c).isNull()) for t, c in RAW_NOT_NULL if t == table]
    failures += [_failure("accepted_values", c, ~F.col(c).isin(*values))
                 for t, c, values in ACCEPTED_VALUES if t == f"stg_{table}"]
    if failing is None:
        failing = failing_values(store, [table], raw, accepted)
    for flag, values in failing.items():
        rows = rows.join(values.withColumn(flag, F.lit(True)), values.columns, "left")
    repeated = F.col(key).isNull()
    if "_in_both_feeds" in failing:
        repeated = repeated | F.col("_in_both_feeds").isNotNull()
    failures.append(_failure("primary_key", key, repeated))
    failures += [_failure("foreign_key", c, F.col(f"_orphan_{c}").isNotNull()) for c in REFERENCES.get(table, {})]
    return rows.select(*columns, F.array_compact(F.array(*failures)).alias("failed_tests"))


def without_copies(table: str, rows: DataFrame) -> DataFrame:
    """One row for each key: the version updated last, where a table has versions.

    Events stay as delivered; loading them picks each one's latest version.
    """
    if table in EVENT_FEEDS:
        return rows
    key, *others = rows.columns
    return latest_per_key(rows, [key], ["updated_at"] * ("updated_at" in others) + others).select(*rows.columns)


def set_aside(store: TableStore, raw: RawTables) -> RawTables:
    """Store failing rows as ``quarantine_<table>``, with their reasons, and return the accepted ones."""
    accepted: dict[str, DataFrame] = {}
    for tables in TESTED_TOGETHER:  # parents come first
        failing = failing_values(store, tables, raw, accepted)
        for table in tables:
            tested = tested_rows(store, table, raw, accepted, failing).withColumn("is_accepted", F.size("failed_tests") == 0)
            tested = store.write(f"tested_{table}", tested)
            store.write(f"quarantine_{table}", tested.where(~F.col("is_accepted")).drop("is_accepted"))
            rows = tested.where("is_accepted").drop("is_accepted", "failed_tests")
            # Events keep their copies, so the tested table serves as it is.
            accepted[table] = rows if table in EVENT_FEEDS else store.write(f"accepted_{table}", without_copies(table, rows))
    return RawTables(**accepted)


def quarantine_report(store: TableStore) -> DataFrame:
    """Number of raw rows set aside for each table, row id and failed test."""
    found = []
    for table in RAW_TABLES:
        rows = store.read(f"quarantine_{table}")
        found.append(rows.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_id"),
                                 F.explode("failed_tests").alias("_test"))
                     .select("table_name", "row_id", "_test.*"))
    return reduce(DataFrame.unionByName, found).groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("row_count"))
