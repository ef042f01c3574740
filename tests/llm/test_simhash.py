"""SimHash fingerprints, and components equal to those of comparing every pair."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotlake.llm import simhash
from slotlake.llm.components import connected_components


def plain_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t", "one", "One two", "a b c d e a b c", "É é\x0bx\x0cy Z " * 50])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.simhash(text) == plain_simhash(text)


def plain_components(prints: list[int], bits: int) -> dict[int, int]:
    root = {p: p for p in prints}
    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in root}


def clustered(rng, centres: int, near: int) -> np.ndarray:
    points = [int(x) for x in rng.integers(0, 2 ** 63, centres)]
    for _ in range(near):
        points.append(points[rng.integers(len(points))] ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64)))
    return np.unique(np.array(points, np.uint64))


def test_tree_loses_no_link_and_makes_none(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 60)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 20)
    points = clustered(np.random.default_rng(4), 500, 300)
    prints = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(spark, prints)
    got: dict = {}
    for r in connected_components(spark, links).collect():
        got.setdefault(r.root, {r.root}).add(r.node)
    want: dict = {}
    for p, root in plain_components([int(p) for p in points], 2).items():
        want.setdefault(root, set()).add(int(np.uint64(p).view(np.int64)))
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_the_tree_is_fitted_to_a_small_share(spark, monkeypatch):
    fitted, grow = [], simhash.grow_tree
    monkeypatch.setattr(simhash, "grow_tree", lambda points, *rest: fitted.append(len(points)) or grow(points, *rest))
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    simhash.fingerprint_links(spark, prints)
    assert not fitted
    monkeypatch.setattr(simhash, "SHARD_SIZE", 300)
    simhash.fingerprint_links(spark, prints)
    assert fitted[0] == 100


def test_documents_with_missing_repeated_and_empty_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (9, None, None), (8, "", "y"), (7, " ", None), (5, text, "x"),
            (1, "something else entirely here", "z"), (None, "a lone text without an id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(spark, docs).collect())
    assert got == sorted([("5", "3"), ("3", "3"), ("5", "3"), ("9", "7"), ("8", "7"), ("7", "7"), ("1", "1"), ("None", "None")])
    kept = simhash.keep_first(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "7", "None"]
    assert simhash.near_duplicates(spark, docs.limit(0)).collect() == []
