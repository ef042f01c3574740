"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.text import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each node with links (node, other): every ``other``, and the node, linked to the smallest."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return links.join(least, "node")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each linked node with its ``root``, the smallest node that it reaches.

    ``links`` has long columns node, other; direction and repeats don't
    matter.  Rounds of two steps turn every component into a star around
    its smallest node: first each node's larger neighbours, then its
    smaller ones, are linked to the smallest of them.  The rounds grow with
    the logarithm of a component's width.  Each round's links are stored,
    so a lost executor repeats only that round.
    """
    links = stored(spark, links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_to_smallest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        closer = _to_smallest(larger)
        smaller = (closer.select(F.col("other").alias("node"), F.col("root").alias("other"))
                   .unionByName(closer.select("node", F.col("root").alias("other")))
                   .where("node <> other").distinct())
        links = stored(spark, smaller, "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("other").alias("root"))
