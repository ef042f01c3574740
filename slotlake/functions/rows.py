"""Row-level reductions that stay safe when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows produced per generator step when replicating counted rows.
REPLICATE_CHUNK = 4096


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                   columns: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (lexicographic).

    A grouped maximum is combined map-side before the shuffle, so a key
    with very many copies costs one partial row per task, not one huge group.
    Compared columns travel once, as part of the row.  Rows that tie on the
    full order are told apart by their other columns.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    compared = {o if isinstance(o, str) else f"_order_{i}": o for i, o in enumerate(order)}
    row = compared | {c: c for c in columns if c not in compared}
    fields = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in row.items()]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def replicate(df: DataFrame, count_col: str, index_col: str = "_copy") -> DataFrame:
    """Turn a counted row into ``count`` rows numbered 1..count.

    Two nested generators keep every intermediate array at most
    ``REPLICATE_CHUNK`` long, so a very large count never builds one huge
    array in a task.
    """
    chunk = REPLICATE_CHUNK
    c = F.col(count_col)
    with_chunk = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((c - 1) / chunk).cast("long"))))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(c.cast("long"), F.col("_chunk") * chunk + chunk)
    return (with_chunk.withColumn(index_col, F.explode(F.sequence(lo, hi)))
            .drop("_chunk"))
