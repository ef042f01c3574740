"""Text scores: exact word counts, and a model that learns."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from slotlake.llm import scoring


def words(text):
    return (text or "").encode().lower().split() + [b"\n"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    lexicon = {"a": [f"ka{i}" for i in range(60)], "b": [f"{i}ÉÖ" for i in range(60)]}
    rows = [(i, " ".join(rng.choices(lexicon["ab"[i % 2]], range(1, 61), k=rng.randrange(1, 80))), "ab"[i % 2]) for i in range(500)]
    rows += [(500, None, None), (501, "", "a"), (501, "\x0b new\x0cWORDS new", "b"), (None, "ka1 KA1 " * 3000, "a"), (7, "qzx", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows


def test_counts_cover_all_words_and_the_model_beats_frequencies(spark, monkeypatch, documents):
    monkeypatch.setattr(scoring, "COMMON_WORDS", 40)
    docs, rows = documents
    got = scoring.score_texts(spark, docs, docs.where("doc_id < 400")).collect()
    known = Counter(w for i, t, _ in rows if i is not None and i < 400 for w in words(t))
    total = sum(known.values())
    base = lambda w: math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1)))
    want = sorted((str(i), len(words(t)), sum(w in known for w in words(t)), total, round(sum(map(base, words(t))), 6)) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.doc_id and 400 <= r.doc_id < 500]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in got)


def test_text_probabilities_sum_to_one_at_most(spark, documents):
    docs, _ = documents
    signs = [chr(c) for c in range(33, 127) if not chr(c).isupper()]
    short = ["", *signs, *(a + b for a in signs for b in signs), *(f"{a} {b}" for a in signs for b in signs)]
    got = scoring.score_texts(spark, spark.createDataFrame(list(enumerate(short)), "doc_id long, text string"), docs)
    assert sum(10 ** r.score for r in got.collect()) <= 1 + 1e-9


def test_without_training_rows(spark, documents):
    docs, _ = documents
    got = scoring.score_texts(spark, docs.drop("lang").limit(3), docs.limit(0)).collect()
    assert len(got) == 3 and all(r.n_known == 0 and r.train_tokens == 0 for r in got)
    assert scoring.score_texts(spark, docs.limit(0), docs).collect() == []


def test_weights_are_learned_from_all_training_texts(spark):
    texts = [(i, i % 2, f"w{i} " * (i % 7)) for i in range(700)] + [(i, 0, "same text") for i in range(700, 1000)]
    mixer = scoring.Mixer(spark, spark.createDataFrame(texts, "row long, expert int, body string"), 2)
    read = mixer.read(True, lambda rows, sizes, *_: pd.DataFrame({"n": sizes}), "n long").groupBy().sum("n").first()[0]
    assert read == sum(len(scoring.written(t)) for _, _, t in texts)


def test_every_context_has_counts_of_its_own():
    rng = np.random.default_rng(5)
    raw = [bytes(rng.choice(list(b"abcdefgh\n"), 20_000)) + b"\n"]
    last_two = scoring.context_keys(raw, 1)[3]
    keys, counts = np.unique(last_two, return_counts=True)
    got = scoring.foretold(last_two, np.zeros(len(last_two), np.int64), keys, np.concatenate(([0], np.cumsum(counts))))
    seen = Counter((raw[0][max(i - 2, 0):i], bit, raw[0][i] >> (8 - bit)) for i in range(len(raw[0])) for bit in range(9))
    for i in range(0, len(raw[0]), 97):
        path = [seen[raw[0][max(i - 2, 0):i], bit, raw[0][i] >> (8 - bit)] for bit in range(9)]
        want = [10 * max(-12, min(12, math.log((b + 0.05) / (a - b + 0.05)))) for a, b in itertools.pairwise(path)]
        assert got[i, :8] == pytest.approx(want, abs=0.51)


def test_the_order_of_words_counts(spark):
    phrase = [f"{a}{b}" for a in "klmn" for b in "aeiou"]
    rng = random.Random(2)
    rows = [(i, " ".join(phrase[k:] + phrase[:k])) for i, k in enumerate(rng.choices(range(20), k=200))]
    mixed = rng.sample(phrase, len(phrase))
    asked = spark.createDataFrame([(0, " ".join(phrase)), (1, " ".join(mixed))], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score_texts(spark, asked, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[1].score + 5
    assert got[0].bits_per_byte == pytest.approx(-got[0].score * math.log2(10) / (3 * len(phrase) + 1))
