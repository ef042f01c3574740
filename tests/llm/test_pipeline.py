"""The stages in order on a small made-up corpus."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    passage, item = prose(60), prose(30)
    kept = [prose(120) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(kept)]
    rows += [(100 + i, t, "en", "s1", 0) for i, t in enumerate(kept[:5])]
    rows += [(200 + i, f"{prose(80)} {passage} {prose(80)}", "en", "s2", 0) for i in range(3)]
    rows += [(300, f"{prose(50)} {item} {prose(50)}", "en", "s0", 0), (301, None, None, None, None)]
    # Made-up junk, to be rejected for its repeated words.
    rows += [(400 + i, "buy now " * rng.randrange(20, 90), "en", "s0", 0) for i in range(40)]
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, docs).write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] < 400), 0) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    seen = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = corpus_pipeline.stored(spark, stage(spark, seen, scratch), "test")
        assert seen.columns == [c.split()[0] for c in docs.split(", ")]
        ids.append({r.doc_id for r in seen.collect()})
    clean = set(range(40)) | {200, 201, 202}
    assert clean | {300} <= ids[0] and not any(i >= 400 for i in ids[0])
    assert ids[1] - {301} == clean | {300}
    assert ids[2] == clean | {300} and ids[3] == clean
    assert not any(passage in r.text for r in seen.collect())
    mix = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in mix.collect()} <= clean and mix.columns[-1] == "copies"


def test_the_mix_keeps_further_columns(spark):
    rows = [(i, f"some words of text {i}", "ab"[i % 2], "kept", 7) for i in range(20)] + [(None, None, None, "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, content string, copies int")
    mixed = corpus_pipeline.training_mix(spark, docs, "")
    got = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "content", "copies"]
    assert got and all(r.content == "kept" and 1 <= r.copies <= 3 for r in got)
    assert corpus_pipeline.training_mix(spark, docs.limit(0), "").collect() == []
