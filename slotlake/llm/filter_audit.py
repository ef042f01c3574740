"""How text filters interact: what each removes in every order they may run in.

A document that fails some filters survives exactly those subsets of them
that hold none of the failed ones.  With five filters that is one 32-bit
word for each document, and counting the set bits position by position gives
the survivors of every subset.  All figures of all 120 orders follow from
these 32 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.text import content_digest, stored, whole_text

# Short, repetitive, capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2


def text_failures(text: Column) -> Column:
    """The filters on the text itself that it fails, as bits 0 to 3."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [F.size(words) < LEAST_WORDS,
              100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
              100 * capitals > MOST_CAPITALS_PERCENT * F.char_length(text),
              text.rlike("[#$%&*|]")]
    return sum(fails.cast("int") * (1 << bit) for bit, fails in enumerate(failed))


def survival_words(failed: np.ndarray) -> np.ndarray:
    """One 32-bit word for each set of failed filters: bit S is set if subset S keeps the document."""
    subsets = np.arange(SUBSETS)
    keeps = (subsets[:, None] & subsets) == 0
    return (keeps << subsets).sum(axis=1).astype(np.uint32)[failed]


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Full adders turn three words of one weight into a sum of that weight and
    a carry of twice the weight, for all positions at once, until at most two
    words of each weight are left to read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate((either ^ c, words[3 * third:]))
        counts += (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64) * weight
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(rows: DataFrame) -> DataFrame:
    """(part, subset, kept, good, toxic): the documents that each subset of filters keeps.

    ``rows`` has part, failed, good and toxic.  Tasks count their own rows,
    so a part that fills the table sends 32 rows from each task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["word"] = survival_words(batch["failed"].to_numpy())
            for part, found in batch.groupby("part"):
                words = found["word"].to_numpy()
                yield pd.DataFrame({"part": part, "subset": np.arange(SUBSETS), "kept": positional_popcount(words),
                                    "good": positional_popcount(words[found["good"].to_numpy(bool)]),
                                    "toxic": positional_popcount(words[found["toxic"].to_numpy(bool)])})

    counted = rows.mapInPandas(count, "part string, subset int, kept long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("kept", "good", "toxic")])


def filter_orders(survivors: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from the survivors of every subset."""
    steps = [(order, step) for order in map("".join, permutations(FILTERS)) for step in range(len(FILTERS))]
    bit = {name: 1 << place for place, name in enumerate(FILTERS)}
    whole = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("left"))

    def looked_up(values: list) -> Column:
        return F.get(F.lit(values), F.col("row"))

    def left(subset: Column | int, count: str) -> Column:
        return F.get("left", F.lit(subset) if isinstance(subset, int) else subset)[count]

    def share(name: str) -> Column:
        """Removals by one filter over all orders: so many have just the subset before it."""
        others = [s for s in range(SUBSETS) if not s & bit[name]]
        return sum((left(s, "kept") - left(s | bit[name], "kept"))
                   * (factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count())) for s in others)

    before, own = F.col("before"), F.col("own")
    removed = left(before, "kept") - left(before.bitwiseOR(own), "kept")
    return (whole.select("part", "left", F.array(*map(share, FILTERS)).alias("shares"),
                         F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))).alias("row"))
            .select("*", looked_up([o for o, _ in steps]).alias("filter_order"), looked_up([s + 1 for _, s in steps]).alias("step"),
                    looked_up([sum(bit[n] for n in o[:s]) for o, s in steps]).alias("before"),
                    looked_up([bit[o[s]] for o, s in steps]).alias("own"),
                    looked_up([FILTERS.index(o[s]) for o, s in steps]).alias("place"))
            .select("part", "filter_order", "step", left(before.bitwiseOR(own), "kept").alias("kept"), removed.alias("removed"),
                    (left(0, "kept") - left(own, "kept") - removed).alias("redundant"),
                    (left(F.lit(SUBSETS - 1).bitwiseXOR(own), "kept") - left(SUBSETS - 1, "kept")).alias("unique_fails"),
                    (left(before, "good") - left(before.bitwiseOR(own), "good")).alias("good_lost"),
                    (left(before, "toxic") - left(before.bitwiseOR(own), "toxic")).alias("toxic_lost"),
                    F.get("shares", F.col("place")).alias("shapley")))


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each source.

    ``kept`` and ``removed`` count the documents after and at the step,
    ``redundant`` those that fail its filter but went earlier,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the labelled ones removed here, and ``shapley`` the
    filter's removals over all orders.

    A missing text counts as empty and a missing source as the source ''.  A
    document is a copy if a smaller id has the same text; rows that share id
    and text are no copies of each other, and a row without an id is neither
    a copy nor an original.  Repeated rows count each time, repeated labels
    once.  An empty table gives no rows, and further columns have no effect.
    """
    read = stored(spark, docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                                     content_digest().alias("content"), text_failures(whole_text()).alias("failed")), "failures")
    # Originals and labels meet the documents by id, so no group of copies gathers in one task.
    originals = read.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = (F.col("doc_id").isNotNull() & F.col("original").isNull()).cast("int") * (1 << FILTERS.index("E"))
    rows = (read.join(originals, ["doc_id", "content"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("failed") + copy).alias("failed"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
    return filter_orders(subset_survivors(rows))
