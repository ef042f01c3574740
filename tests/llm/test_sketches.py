"""Bottom-k sketches against exact sets, and their merging."""

import pytest

from slotlake.llm import sketches as s


def numbered(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


def test_exact_for_small_texts_and_close_for_large_ones():
    assert s.resemble(s.sketch_text(numbered(0, 44)), s.sketch_text(numbered(20, 64))) == pytest.approx(20 / 60)
    a, b = s.sketch_text(numbered(0, 9000)), s.sketch_text(numbered(4500, 13500))
    assert s.resemble(a, b) == pytest.approx(1 / 3, abs=0.12)
    assert s.contain(a, s.sketch_text(numbered(0, 18000))) == pytest.approx(1, abs=0.25)
    assert s.count_distinct(a) == pytest.approx(9000, rel=0.25)


def test_short_missing_and_differing_texts():
    assert s.sketch_text(None) == s.sketch_text(" \n") == ""
    assert s.sketch_text("One two") == s.sketch_text("one  TWO") != s.sketch_text("two one")
    assert s.resemble("", "") == 1 and s.resemble("", s.sketch_text("x")) == 0


def test_columns_and_groups(spark):
    parts = [("a", numbered(0, 3000)), ("a", numbered(2000, 5000)), (None, "x"), (None, None), ("b", "")]
    rows = spark.createDataFrame(parts * 3, "source string, text string").repartition(4)
    got = {r.source: r for r in s.merge_groups(rows.withColumn("fingerprint", s.fingerprint("text")), "source").collect()}
    assert got["a"].fingerprint == s.merge([s.sketch_text(t) for k, t in parts if k == "a"])
    assert got[None].n_distinct == 1 and got["b"].n_distinct == 0
    alike = rows.select(s.resemblance(s.fingerprint("text"), s.fingerprint("text"))).distinct().collect()
    assert [r[0] for r in alike] == [1.0]
    assert s.merge_groups(rows.limit(0).withColumn("fingerprint", s.fingerprint("text")), "source").collect() == []
