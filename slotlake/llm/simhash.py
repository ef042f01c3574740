"""Near-duplicate documents by SimHash, found with vantage-point trees.

A fingerprint's bits are majority votes of the hashes of a text's word
shingles.  Documents link when their fingerprints differ in few bits.  All
links come from a vantage-point tree: a node splits fingerprints by their
Hamming distance to its vantage point, and by the triangle inequality only
those near the boundary can have partners on both sides, so only they go
both ways.  The tree's upper levels deal fingerprints out to shards; each
shard's task grows the lower levels and compares what is left in a leaf.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.components import connected_components
from slotlake.llm.text import content_digest, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# The upper tree is fitted to one fingerprint in so many, and to so many at most; it then deals out every one.
TREE_SHARE = 10
TREE_SAMPLE = 200_000
SHARD_SIZE = 10_000
LEAF_SIZE = 1_024
VOTE_ROWS = 65_536


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned 64-bit number; a text without words has 0."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts.tolist(), ends[width - 1:].tolist())), np.uint64, len(found) - width + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), VOTE_ROWS):
        bits = np.unpackbits(hashes[i:i + VOTE_ROWS].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long with the same bits."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))
    return hashed(text)


def split_node(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple | None:
    """(vantage point, radius) that sends the fewest points both ways, or None if none separates them."""
    best = None
    for vantage in rng.choice(points, 8):
        distance = np.bitwise_count(points ^ vantage)
        radius = int(np.median(distance))
        inner, outer = (distance <= radius).sum(), (distance > radius - max_bits).sum()
        if max(inner, outer) < 0.9 * len(points) and (best is None or inner + outer < best[0]):
            best = (inner + outer, vantage, radius)
    return best and best[1:]


def sides(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the inner points, and of the outer ones with the inner ones within reach of them."""
    distance = np.bitwise_count(points ^ vantage).astype(np.int16)
    return np.flatnonzero(distance <= radius), np.flatnonzero(distance > radius - max_bits)


def grow_tree(points: np.ndarray, depth: int, max_bits: int, rng: np.random.Generator) -> tuple | None:
    """Nested (vantage point, radius, inner tree, outer tree); None is a leaf."""
    split = split_node(points, max_bits, rng) if depth > 0 and len(points) > 32 else None
    if not split:
        return None
    inner, outer = sides(points, *split, max_bits)
    return (*split, grow_tree(points[inner], depth - 1, max_bits, rng),
            grow_tree(points[outer], depth - 1, max_bits, rng))


def shards_of(points: np.ndarray, places: np.ndarray, tree: tuple | None, max_bits: int,
              path: int = 1) -> list[tuple[int, np.ndarray]]:
    """(leaf, places of the points that visit it); a leaf's number spells the turns to it."""
    if not len(places):
        return []
    if tree is None:
        return [(path, places)]
    vantage, radius, *trees = tree
    return [found for turn, side in enumerate(sides(points[places], vantage, radius, max_bits))
            for found in shards_of(points, places[side], trees[turn], max_bits, 2 * path + turn)]


def leaf_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A link from the first point of each group of reachable points to each other one.

    A point leaves the comparison once it is reached, so a dense group costs
    no list of all its pairs.
    """
    links, rest = [], points
    while len(rest):
        root, rest = rest[0], rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                links += [(root, p) for p in reached]
                waiting += list(reached)
    return links


def shard_links(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within a shard, by growing the tree down to its leaves."""
    split = split_node(points, max_bits, rng) if len(points) > LEAF_SIZE else None
    if not split:
        return leaf_links(points, max_bits)
    return [link for side in sides(points, *split, max_bits) for link in shard_links(points[side], max_bits, rng)]


def fingerprint_links(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, other) that connect all distinct fingerprints within reach of each other.

    ``prints`` has one long column, fingerprint, without repeats.  Only the
    tree is fitted on a sample; each fingerprint visits all shards where it
    may have partners.
    """
    count = prints.count()
    tree = None
    if count > SHARD_SIZE:
        sample = prints.orderBy(F.xxhash64("fingerprint")).limit(min(TREE_SAMPLE, count // TREE_SHARE)).toPandas()["fingerprint"]
        tree = grow_tree(sample.to_numpy(np.int64).view(np.uint64), math.ceil(math.log2(count / SHARD_SIZE)), max_bits, np.random.default_rng(1))

    def deal(batches):
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64)
            for shard, places in shards_of(points.view(np.uint64), np.arange(len(points)), tree, max_bits):
                yield pd.DataFrame({"shard": shard, "fingerprint": points[places]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        links = np.array(shard_links(points, max_bits, np.random.default_rng(2)), np.uint64).reshape(-1, 2)
        return pd.DataFrame(links.view(np.int64), columns=["node", "other"])

    return (prints.mapInPandas(deal, "shard long, fingerprint long")
            .groupBy("shard").applyInPandas(link, "node long, other long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, max_bits: int = MAX_BITS,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each document: doc_id, content, fingerprint, component_id.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included; ``content`` is the digest of its text.  Missing
    and blank texts have fingerprint zero and link like any other.  Repeated
    rows and ids return as often as they come; a component whose ids are all
    null has a null one.
    """
    hashed = stored(spark, docs.select("doc_id", content_digest().alias("content"),
                                       fingerprint("text", words).alias("fingerprint")), "simhash")
    prints = stored(spark, hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    roots = connected_components(spark, fingerprint_links(spark, prints.select("fingerprint"), max_bits))
    rooted = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (hashed.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "content", "fingerprint", "component_id"))


def keep_first(spark: SparkSession, docs: DataFrame, max_bits: int = MAX_BITS,
               words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows that share that id, the one with the smallest content digest
    stays, and of equal rows one.
    """
    found = near_duplicates(spark, docs, max_bits, words)
    kept = (found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept_content")))
    read = docs.withColumn("kept_content", content_digest())
    return (read.join(kept, (kept["kept_content"] == read["kept_content"]) & kept["kept_id"].eqNullSafe(read["doc_id"]),
                      "left_semi")
            .dropDuplicates(["doc_id", "kept_content"]).drop("kept_content"))
