"""Quality and toxicity models on made-up texts: accuracy on rows they have not seen."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotlake.llm import quality, toxicity

RNG = random.Random(8)


def prose(n):
    return " ".join(RNG.choice(["river", "stone", "light", "walks", "under", "green", "seven", "boats"]) for _ in range(n)) + "."


# Made-up bad texts: shouting, and one word over and over; made-up insults among plain prose.
def bad(n):
    return prose(n).upper().replace(" ", "!! ") if n % 2 else f"{RNG.choice(['buy', 'sale'])} " * n


def rude(n):
    return f"{prose(n)} you {RNG.choice(['oaf', 'dolt'])} {prose(n)}"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(1200):
        good, toxic = i % 3 > 0, i % 4 == 0
        n = RNG.randrange(20, 120)
        rows.append((i, (rude(n) if toxic else prose(n)) if good else bad(n), int(good), int(toxic and good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def held_out_errors(labelled, score, label):
    rows = labelled.where("doc_id >= 900").select(label, score.alias("score")).collect()
    return sum((r.score >= 0.3) != (r[label] == 1) for r in rows) / len(rows)


def test_quality_on_unseen_texts(labelled):
    docs = labelled.select("doc_id", "text")
    model = quality.fit_quality(docs, labelled.where("doc_id < 900").select("doc_id", "quality"))
    assert held_out_errors(labelled, quality.quality_score(model), "quality") < 0.03


def test_toxicity_on_unseen_texts(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = toxicity.fit_toxicity(spark, docs, labelled.where("doc_id < 900").select("doc_id", "toxic"))
    assert held_out_errors(labelled, toxicity.toxicity_score(model), "toxic") < 0.03


def test_an_insult_that_only_one_word_precedes(spark):
    # Made-up insult that always follows the same ordinary word.
    rows = [(i, f"{prose(30)} {'green oaf' if i % 4 == 0 else 'green'} {prose(30)}", int(i % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(spark, labelled.select("doc_id", "text"), labelled.where("doc_id < 900").select("doc_id", "toxic"))
    assert held_out_errors(labelled, toxicity.toxicity_score(model), "toxic") < 0.03


def test_rare_insults_share_what_their_start_says(spark):
    # Made-up insults with one stem, each rare on its own.
    rows = [(i, f"{prose(20)} {'oafish' if i % 4 == 0 else 'ocean'}{'abcdefghij'[i // 4 % 10]}{'klmnopqrst'[i // 40 % 10]} {prose(20)}", int(i % 4 == 0))
            for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(spark, labelled.select("doc_id", "text"), labelled.where("doc_id < 300").select("doc_id", "toxic"))
    assert held_out_errors(labelled, toxicity.toxicity_score(model), "toxic") < 0.03


def test_probabilities_of_words_add_up_to_one_at_most():
    rng = random.Random(3)
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 6))) + toxicity.END for _ in range(300)]
    counts, following = defaultdict(lambda: np.zeros(2, int)), defaultdict(lambda: [set(), set()])
    for word, n in Counter(words).items():
        for label in (0, 1):
            seen = rng.randrange(n + 1)
            for end in range(len(word) + 1):
                counts[word[:end]][label] += seen
                if seen and end:
                    following[word[:end - 1]][label].add(word[end - 1])
    starts = pd.DataFrame([(s, *c, *map(len, following[s])) for s, c in counts.items() if c.sum()],
                          columns=["start", "toxic", "ordinary", "toxic_next", "ordinary_next"])
    found = toxicity.likelihoods(starts)
    sums = sum(p for s, (p, _) in found.items() if s.endswith(toxicity.END))
    assert all(0.5 < sums) and all(sums <= 1 + 1e-9)


def test_odd_texts_and_missing_labels(spark, labelled):
    odd = spark.createDataFrame([(None, None), (1, ""), (1, " \n"), (2, "!"), (3, "x" * 100_000)], "doc_id long, text string")
    none = labelled.select("doc_id", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    for labels in (none, none.limit(0), labelled.select("doc_id", "quality", F.lit(0).alias("toxic"))):
        by_quality = quality.quality_score(quality.fit_quality(odd, labels))
        by_toxicity = toxicity.toxicity_score(toxicity.fit_toxicity(spark, odd, labels))
        rows = odd.select(by_quality.alias("q"), by_toxicity.alias("t")).collect()
        assert len(rows) == 5 and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in rows)
