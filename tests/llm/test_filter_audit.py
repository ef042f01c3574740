"""Filter audits equal those found by running every order over every document."""

import re
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from slotlake.llm.filter_audit import audit_filters, positional_popcount

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
DOCS = "doc_id long, text string, source string, failed string, part int"
LABELS = "doc_id long, quality int, toxic int"


def failures(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
              "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows)}
    return {name for name, fails in failed.items() if fails}


def expected(rows, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found = {}
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], failures(r, rows)) for r in rows if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                found[part, order, step] = [len(left), len(gone), sum(name in f for _, f in mine) - len(gone),
                                            sum(f == {name} for _, f in mine), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return found


def test_every_order_equals_running_the_filters(spark):
    long = " ".join(f"word{i}" for i in range(210))
    texts = [long, long, long + " A#", long.upper(), "few words", "few words", "", None, "same " * 300, "same " * 300 + "#", "\x0b" + long + " É",
             long + " x" * 400, "A" * 3 + "b" * 147, "A" * 3 + "b" * 146]
    rows = [(i * 7 % 11, t, [None, "", "web", "books"][i % 4], "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, long, "web", None, None), (50, long, "web", None, None), (51, "few words", "web", None, None)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(11)] + [(0, 0, 0), (None, 1, 1), (50, None, 1), (99, 1, 1)]
    got = audit_filters(spark, spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 600 * 3
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS + ["shapley"]] for r in got} == expected(rows, labels)


def test_without_documents_or_labels(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a", None, None, None)], DOCS)
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(spark, none, labels).collect() == []
    assert audit_filters(spark, some, labels).where("good_lost + toxic_lost > 0 or part <> ''").count() == 0


@given(st.lists(st.integers(0, 2 ** 32 - 1), max_size=200))
def test_positional_popcount(words):
    assert positional_popcount(np.array(words, np.uint32)).tolist() == [sum(w >> i & 1 for w in words) for i in range(32)]
