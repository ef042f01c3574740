"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target share of all words.  A document's expected number
of copies is its source's target over the source's size; the whole part is
always taken, and the fractions are rounded to 0 or 1 in pairs: words move
at random from one document's fraction to the other's until one of them is
whole.  Moves keep the pair's words, so a source ends within one document of
its target.  Documents are paired inside small chunks first; what each chunk
leaves over meets in a tree of further chunks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlake.llm.text import WORD, stored, whole_text

# Documents that one task pairs with each other, and chunks whose leftovers meet in the next.
CHUNK_ROWS = 2_000
SEED = 7


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row for each source: ``source_size`` and ``target`` in words.

    ``sizes`` has columns source, size.  Sources in code-point order, null
    last, take the weights in turn and share all words by them.  No target
    exceeds ``max_repeats`` times its source's size; what is above is shared
    again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("rows"))
    # From here on there is one row for each source, not for each document.
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights)))
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Sources reach their limit in the order of limit / weight.  With the
    # first ones held at theirs, the rest share what remains at one level;
    # the highest level that its first sharer can take is the right one.
    ratio = F.col("limit") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (weighed.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("ratio", ratio)
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onwards)))
    reached = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return (levels.withColumn("reached", reached)
            .select("source", "source_size", "rows",
                    F.least("limit", F.coalesce(F.col("reached") * F.col("weight"), "limit")).alias("target")))


def round_pairs(size: np.ndarray, fraction: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractions to 0 or 1, but for one at most, whose place is returned (else -1)."""
    out = fraction.copy()
    held = -1
    for i in np.flatnonzero((fraction > 0) & (fraction < 1)):
        if held < 0:
            held = i
            continue
        a, b = out[held] * size[held], out[i] * size[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)
        if rng.random() * (up + down) < down:
            moved, full, drained = up, size[held] - a <= b, b <= size[held] - a
        else:
            moved, full, drained = -down, size[i] - b <= a, a <= size[i] - b
        grows, shrinks = (held, i) if moved > 0 else (i, held)
        out[held], out[i] = (a + moved) / size[held], (b - moved) / size[i]
        if full:
            out[grows] = 1.0
        if drained:
            out[shrinks] = 0.0
        held = next((int(j) for j in (held, i) if 0 < out[j] < 1), -1)
    return out, held


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
                max_repeats: int = 3, seed: int = SEED, chunk_rows: int = CHUNK_ROWS,
                keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row for each document: ``keys``, source, size, source_size, target, copies, taken.

    ``size`` counts the words of the text (missing: 0) and ``taken`` is
    ``copies`` times that.  The same rows give the same copies on every run,
    however they are partitioned; of rows alike in keys and size, which one
    is taken makes no difference to the result.  Empty texts take part with
    no words, and a source of nothing else has target 0.
    """
    keys = list(keys)
    sized = stored(spark, docs.select(
        *keys, F.col("source").cast("string").alias("source"),
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")), "mix-sizes")
    targets = stored(spark, source_targets(sized, weights, max_repeats), "mix-targets")
    most = targets.agg(F.max("rows")).first()[0] or 0

    chunks = F.ceil(F.col("rows") / F.lit(chunk_rows))
    planned = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]), "left")
               .drop(targets["source"])
               .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(F.lit(0.0)))
               .withColumn("copies", F.floor("expected").cast("long"))
               .withColumn("fraction", F.when(F.col("size") > 0, F.col("expected") - F.col("copies"))
                           .otherwise(F.lit(0.0)))
               .withColumn("chunk", F.pmod(F.xxhash64(F.lit(seed), *keys, "size"), chunks))
               .drop("rows", "expected")
               .withColumn("open", F.lit(True)))
    schema = planned.schema

    def rounding(level: int, last: bool):
        def rounded(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", *keys], kind="stable").reset_index(drop=True)
            named = f"{seed} {level} {group['source'].iloc[0]} {group['chunk'].iloc[0]}"
            rng = np.random.default_rng(zlib.crc32(named.encode()))
            fraction, held = round_pairs(group["size"].to_numpy(float), group["fraction"].to_numpy(float), rng)
            if last and held >= 0:
                fraction[held], held = float(rng.random() < fraction[held]), -1
            group["open"] = np.arange(len(group)) == held
            group["fraction"] = np.where(group["open"], fraction, 0.0)
            group["copies"] += np.where(group["open"], 0, fraction).astype("int64")
            group["chunk"] //= chunk_rows
            return group
        return rounded

    done, waiting, level, width = [], planned, 0, -(-most // chunk_rows)
    while True:
        last = width <= 1
        settled = stored(spark, waiting.groupBy("source", "chunk").applyInPandas(rounding(level, last), schema),
                         f"mix-level{level}")
        done.append(settled.where(~F.col("open")))
        if last:
            break
        waiting, level, width = settled.where("open"), level + 1, -(-width // chunk_rows)
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select(*keys, "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))
