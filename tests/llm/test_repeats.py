"""Repeated text, against a dictionary of every window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotlake.llm import repeats


def plain(texts: list[bytes]) -> dict[bytes, tuple]:
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = {}
    for t in set(texts):
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[t] = bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), runs
    return out


def corpus():
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choice("abcdefghij é\n") for _ in range(n))
    shared, texts = [prose(n) for n in (199, 200, 201, 260, 700)], [None, "", "short", "ab" * 400, "x" * 1000]
    for i in range(60):
        texts.append("".join(rng.choice([prose(rng.randrange(300)), rng.choice(shared), rng.choice(shared)[:rng.randrange(150, 400)]])
                             for _ in range(5)))
    for t in texts[10:25]:
        at = rng.randrange(len(t))
        texts += [t[:at] + "#" + t[at:], t[at // 2:]]
    return texts + texts[30:34] * 3


@pytest.mark.parametrize("common", [20_000, 5])
def test_removes_exactly_what_repeats(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", common)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string").repartition(5)
    want = plain([(t or "").encode() for t in texts])
    got = {(bytes(r.kept), *r[2:]) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == set(want.values())


def test_documents_keep_their_columns(spark):
    page = "".join(f"line {i} of a page.\n" for i in range(30))
    docs = spark.createDataFrame([(1, "é" + page, 7), (2, page + "ü", 8), (None, None, 9)], "doc_id long, text string, kept long")
    got = repeats.without_repeats(spark, docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "é", 7), (2, "ü", 8), (None, "", 9)]
    assert repeats.remove_repeats(spark, docs.limit(0)).collect() == []
    assert repeats.remove_repeats(spark, docs.where(F.col("text").isNull())).count() == 1
