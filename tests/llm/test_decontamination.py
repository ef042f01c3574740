"""Benchmark windows in documents, against a plain search of every window."""

import random
import re

from slotlake.llm.decontamination import find_contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    doc, hit, named = words(text), set(), set()
    for item, body in items:
        own = words(body)
        size = min(len(own), 10)
        spans = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in spans:
                hit.update(range(i, i + size))
                named.add(str(item))
    return len(doc), len(hit), sorted(named)


def test_finds_what_comparing_every_window_finds(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice(["", "É", "x", "1"]) for _ in range(n))
    items = [(i, text(rng.choice([12, 25, 40]))) for i in range(12)] + [(20, "Four short words HERE"), (21, ""), (22, None),
             (23, "one"), (3, text(15)), (20, "Four short words HERE")]
    rows = [(i, text(rng.choice([0, 3, 9, 200]))) for i in range(40)] + [(50, None), (51, "no One. else"), (None, "four short, words here!")]
    for i in range(12):
        body = items[i][1].split()
        cut = rng.randrange(len(body) - 10)
        rows.append((100 + i, f"{text(30)} {' '.join(body[cut:cut + rng.choice([9, 10, 15])]).upper().replace('É', 'É')}\n{text(20)}"))
    rows += rows[-5:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in find_contamination(spark, docs, bench).collect()]
    want = [(str(i), *plain(t, items)) for i, t in rows]
    assert sorted(got) == sorted(want)
    clean = remove_contaminated(spark, docs, bench)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(i for i, _, hit, _ in want if not hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(spark, docs, bench.limit(0)).collect()] == [0]
    assert find_contamination(spark, docs.limit(0), bench).collect() == []
