"""Source targets, and copies that meet them."""

import random

from slotlake.llm.mixing import mix_sources


def expected_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share, hold those above their limit, share the rest again, until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    held: dict = {}
    while True:
        free = [s for s in order if s not in held]
        rest = sum(sizes.values()) - sum(held.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return held | share
        held |= {s: most * sizes[s] for s in above}


def mixture(spark, rows, parts, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(parts)
    return sorted(map(tuple, mix_sources(spark, docs, **options).collect()), key=str)


def test_sources_meet_their_targets_on_any_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40]), rng.choice("aaaaaabcdé") if i % 9 else None, -1)
            for i in range(900)] + [(5000, "one two", "tiny", 0), (5001, None, "empty", 0), (None, "x", "b", 0)]
    rows += rows[:20]
    got = mixture(spark, rows, 3, chunk_rows=10)
    assert got == mixture(spark, rows, 7, chunk_rows=10)
    assert len(got) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for _, source, size, source_size, target, copies, words in got:
        sizes[source] = sizes.get(source, 0) + size
        taken[source] = taken.get(source, 0) + words
        targets[source] = target
        assert words == copies * size and 0 <= copies <= 3
    want = expected_targets(sizes)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6
        assert abs(taken[s] - want[s]) <= 40


def test_empty_table_and_table_without_words(spark):
    assert mixture(spark, [], 1) == []
    assert [r[-1] for r in mixture(spark, [(1, None, None, 0), (2, " ", "a", 0)], 1)] == [0, 0]
