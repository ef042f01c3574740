"""Toxicity by class-conditional Kneser-Ney language models.

Toxic and ordinary documents each have a model.  A word is foretold by the
word before it, else spelled letter by letter.  Every order gives up part of
its counts to the next lower one.  The lowest is a distribution that both
classes share, so a rare word says what its start says under both, and
nothing more.  A text's score is the difference of its log-likelihoods over
its few most toxic words, by their number: insults count in a long text as
in a short one.
"""

from __future__ import annotations

import heapq
import re
import zlib
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.labels import labelled_texts
from slotlake.llm.text import stored

# Labelled documents that fit the models.
MAX_LABELLED = 40_000
# Most frequent starts of words and most telling pairs of words that scoring looks up; others are left to the lower order.
MAX_STARTS = 200_000
MAX_PAIRS = 50_000
DISCOUNT = 0.75
# An expression seen in fewer contexts is left to the lower order.
LEAST_CONTEXTS = 5
# Letters of a word that are spelled.
MAX_LETTERS = 12
# Distinct words of a text that its score is the mean of.
TOP_WORDS = 3
# One labelled document in so many sets the scale of scores instead of adding to the counts.
SCALE_FOLD = 5
WORDS = re.compile(r"[^\W_]+")
START, END = "", " "


def longest_known(word: str, starts: dict) -> str:
    """The longest start of a word, with its end as a last letter, that is in ``starts``."""
    start = (word + END)[:MAX_LETTERS]
    while start and start not in starts:
        start = start[:-1]
    return start


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known starts and pairs of words, and the scale that makes them probabilities."""

    starts: dict[str, float]
    pairs: dict[tuple[str, str], float]
    slope: float = 1.0
    offset: float = 0.0

    def excess(self, text: str | None) -> float:
        """Toxic minus ordinary log-likelihood per word over the most toxic words."""
        found = WORDS.findall((text or "").lower())
        alone = {w: self.starts.get(longest_known(w, self.starts), 0.0) for w in set(found)}
        most: dict[str, float] = {}
        for pair in set(zip([START, *found], found)):
            word = pair[1]
            ratio = self.pairs.get(pair, alone[word])
            most[word] = max(most.get(word, ratio), ratio)
        top = heapq.nlargest(TOP_WORDS, most.values())
        return sum(top) / len(top) if top else 0.0

    def score(self, texts: pd.Series) -> pd.Series:
        excess = np.array([self.excess(t) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(self.slope * excess + self.offset, -50, 50))))


def scale(excess: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back documents (Newton's method).

    A slight pull towards zero keeps the slope finite when the classes part cleanly.
    """
    x = np.column_stack([excess, np.ones(len(excess))])
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        pull = np.array([1e-3, 1e-3])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (label - p) - pull * fit)
        fit += np.clip(step, -5, 5)
    return float(fit[0]), float(fit[1])


def contexts(batches):
    """(label, before, word, context) of each word: the word before it, and a checksum of the one before that."""
    for batch in batches:
        seen = set()
        for label, text in zip(batch["label"], batch["body"], strict=True):
            found = [START, START, *WORDS.findall(text.lower())]
            seen.update(zip(repeat(label), found[1:], found[2:], found))
        if not seen:
            continue
        labels, before, words, earlier = zip(*seen)
        yield pd.DataFrame({"label": labels, "before": before, "word": words,
                            "context": [zlib.crc32(w.encode("utf-8", "replace")) for w in earlier]})


def class_counts(rows: DataFrame, *by: str) -> DataFrame:
    """Occurrences of each expression in toxic and in ordinary documents."""
    return rows.groupBy(*by).agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))


def likelihoods(starts: pd.DataFrame) -> dict[str, tuple[np.ndarray, float]]:
    """For each start of a word: its probability in toxic and in ordinary text, and what it leaves to lower orders.

    ``starts`` has each start's contexts by class (toxic, ordinary) and how
    many different letters follow it there (toxic_next, ordinary_next); the
    empty start has the totals.  Both classes leave the same share, the
    smaller one, so that words that neither knows tell nothing and no
    class's probabilities add up to more than 1.
    """
    rows = {r.start: (np.array([r.toxic, r.ordinary], float), np.array([r.toxic_next, r.ordinary_next], float))
            for r in starts.itertuples()}
    found: dict[str, tuple[np.ndarray, float]] = {}
    for start in sorted(rows, key=len):
        count, following = rows[start]
        known = count > 0
        left = float((DISCOUNT * following[known] / count[known]).min())
        if start:
            (before, shared), total = found[start[:-1]], rows[start[:-1]][0]
            found[start] = before * discounted(count, total, shared, count.sum() / total.sum()), left
        else:
            found[start] = np.ones(2), left
    return found


def discounted(count: np.ndarray, total: np.ndarray, left: float, lower: np.ndarray | float) -> np.ndarray:
    """Probability by class of something seen ``count`` times in ``total``; a class without any trusts the lower order."""
    return np.where(total > 0, np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1) + left * lower, lower)


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit both models to the labelled ones among ``docs`` (doc_id, text).

    As in Kneser-Ney smoothing, what counts is in how many contexts an
    expression occurs, so copies of a text add nothing.  Without documents
    of both classes every text gets the same score.
    """
    rows = stored(spark, labelled_texts(docs, labels, label, max_labelled), "toxicity-labelled")
    fold = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(SCALE_FOLD)) == 0
    # Tasks have dropped their repeats; dealt out by pair once, the rows are
    # where both the last repeats and the counts need them.
    seen = (rows.where(~fold).select("label", "body")
            .mapInPandas(contexts, "label int, before string, word string, context long")
            .repartition("before", "word").distinct())
    pairs = stored(spark, class_counts(seen, "before", "word"), "toxicity-pairs")
    kinds = [F.sum((F.col(c) > 0).cast("long")).alias(name) for c, name in (("toxic", "toxic_next"), ("ordinary", "ordinary_next"))]
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]

    # A word counts once for each word that it follows.
    words = stored(spark, pairs.groupBy("word").agg(*kinds).toDF("word", "toxic", "ordinary"), "toxicity-words")
    total = words.agg(*sums).first()
    if not total.toxic or not total.ordinary:
        return ToxicityModel({}, {}, 0.0, 0.0 if total.toxic or not total.ordinary else -50.0)
    spelled = F.concat("word", F.lit(END))
    starts = stored(spark, words.select(F.explode(F.sequence(F.lit(0), F.least(F.length(spelled), F.lit(MAX_LETTERS)))).alias("n"),
                                        spelled.alias("word"), "toxic", "ordinary")
                    .groupBy(F.expr("left(word, n)").alias("start")).agg(*sums), "toxicity-starts")
    frequent = F.col("toxic") + F.col("ordinary") >= LEAST_CONTEXTS
    following = starts.where("start != ''").groupBy(F.expr("left(start, length(start) - 1)").alias("start")).agg(*kinds)
    # A start is never rarer than what it starts, so the most frequent ones lack none of their own starts.
    chosen = (starts.where(frequent | (F.col("start") == "")).join(following, "start", "left").fillna(0)
              .orderBy((F.col("toxic") + F.col("ordinary")).desc(), F.length("start"), "start").limit(MAX_STARTS).toPandas())
    by_start = likelihoods(chosen)
    counts = dict(zip(chosen["start"], chosen["toxic"] + chosen["ordinary"]))

    # A pair may tell much though its word stands after few others, as in a set phrase.
    toxic_share = total.toxic / (total.toxic + total.ordinary)
    count = F.col("toxic") + F.col("ordinary")
    evidence = F.abs(F.col("toxic") - toxic_share * count) / F.sqrt(count)
    telling = pairs.where(frequent).orderBy(evidence.desc(), "before", "word").limit(MAX_PAIRS).toPandas()

    def among(frame: DataFrame, column: str) -> dict[str, tuple]:
        names = spark.createDataFrame([(w,) for w in telling[column].unique()], f"{column} string")
        return {r[0]: r[1:] for r in frame.join(F.broadcast(names), column, "left_semi").select(column, *frame.drop(column).columns).collect()}

    before = among(pairs.groupBy("before").agg(*sums, *kinds).where("toxic > 0 and ordinary > 0"), "before")
    alone = among(words, "word")
    of_pairs = {}
    for r in telling.itertuples():
        if r.before in before:
            totals, following = np.array(before[r.before], float).reshape(2, 2)
            start = longest_known(r.word, by_start)
            lower, left = by_start[start]
            if start != (r.word + END)[:MAX_LETTERS]:
                lower = lower * left * sum(alone[r.word]) / counts[start]
            toxic, ordinary = discounted(np.array([r.toxic, r.ordinary]), totals, (DISCOUNT * following / totals).min(), lower)
            of_pairs[r.before, r.word] = float(np.log(toxic / ordinary))
    model = ToxicityModel({s: float(np.log(p[0] / p[1])) for s, (p, _) in by_start.items()}, of_pairs)

    def measured(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "excess": [model.excess(t) for t in batch["body"]]})

    held = rows.where(fold).select("label", "body").mapInPandas(measured, "label int, excess double").toPandas()
    held = held.sort_values(["excess", "label"])
    model.slope, model.offset = scale(held["excess"].to_numpy(float), held["label"].to_numpy(float))
    return model


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Probability that a text is toxic; a text without words has no excess either way."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return model.score(texts)
    return scored(text)
