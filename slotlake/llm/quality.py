"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by shares and averages that need no language.  Boosting
cycles through these features, each time fitting a shallow tree on one of
them to what the others leave unexplained; the trees of a feature add up to
a lookup table over its bins.  The pairs that still explain most get tables
of their own.  A score is the sum of table entries, so it can be read
feature by feature.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.llm.labels import labelled_texts

# Labelled documents that fit the tables; every document is scored.
MAX_LABELLED = 100_000
FEATURES = ("words", "word_length", "upper", "marks", "digits", "distinct_words", "top_word", "repeated_word",
            "repeated_pair", "repeated_line", "line_length", "line_ends", "packed",
            "longest_word", "top_mark")
BINS, PAIR_BINS, PAIRS = 48, 8, 6
ROUNDS, RATE, DEPTH, LEAST_ROWS = 150, 0.1, 2, 20

UPPER, LETTER, DIGIT, MARK = 1, 2, 4, 8
# What each UTF-8 byte is: bytes from 128 on are parts of letters.
KIND = np.array([UPPER | LETTER if 65 <= b <= 90 else LETTER if 97 <= b <= 122 or b >= 128
                 else DIGIT if 48 <= b <= 57 else MARK if b > 32 else 0 for b in range(256)], np.uint8)


def describe(text: str | None) -> list[float]:
    """The features of one text; an empty one has only zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(raw)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of = lambda kind: int(count[(KIND & kind) > 0].sum())
    lengths = np.fromiter(map(len, words), np.int64, n)
    each = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters, marks = of(LETTER), of(MARK)
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(n), lengths.mean(), of(UPPER) / max(letters, 1), marks / size, of(DIGIT) / size,
            len(each) / n, max(each.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            1 - pairs / max(n - 1, 1), 1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines),
            len(zlib.compress(raw, 1)) / size, np.log1p(lengths.max()),
            float(count[(KIND & MARK) > 0].max()) / max(marks, 1)]


def fit_tree(gradient: np.ndarray, hessian: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """Best step for each bin of a histogram, from a tree of at most ``depth`` splits in a row."""
    g, h = gradient.sum(), hessian.sum()
    if depth and len(gradient) > 1:
        left_g, left_h, left_n = (np.cumsum(x)[:-1] for x in (gradient, hessian, rows))
        gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1)
        gain[(left_n < LEAST_ROWS) | (rows.sum() - left_n < LEAST_ROWS)] = -1
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g ** 2 / (h + 1):
            return np.concatenate([fit_tree(gradient[s], hessian[s], rows[s], depth - 1)
                                   for s in (slice(None, cut), slice(cut, None))])
    return np.full(len(gradient), g / (h + 1))


def fit_pair(gradient: np.ndarray, hessian: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Step for each cell of a pair's grid: the better of splitting rows then columns, or columns then rows."""
    def rows_first(g, h, n):
        bands = fit_tree(g.sum(1), h.sum(1), n.sum(1), 1)
        out = np.empty_like(g)
        for value in np.unique(bands):
            band = bands == value
            out[band] = fit_tree(g[band].sum(0), h[band].sum(0), n[band].sum(0), 1)
        return out
    steps = rows_first(gradient, hessian, rows), rows_first(gradient.T, hessian.T, rows.T).T
    return max(steps, key=lambda s: (s * gradient - s * s * hessian / 2).sum())


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of features, and of pairs of coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], features[:, i])]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], features[:, i]),
                           np.searchsorted(self.coarse[j], features[:, j])]
        return 1 / (1 + np.exp(-total))


def fit_tables(features: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Fit the model; without rows of both labels it gives every text the labels' mean (0.5 for none)."""
    mean = (label.sum() + 0.5) / (len(label) + 1)
    width = range(features.shape[1])
    edges = lambda bins: [np.unique(np.quantile(features[:, i], np.linspace(0, 1, bins + 1)[1:-1]))
                          if len(label) else np.empty(0) for i in width]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges(BINS), [], edges(PAIR_BINS), {})
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(np.unique(label)) < 2:
        return model
    bins = [np.searchsorted(model.edges[i], features[:, i]) for i in width]
    coarse = [np.searchsorted(model.coarse[i], features[:, i]) for i in width]
    total = np.full(len(label), model.base)

    def histogram(place: np.ndarray, size: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return [np.bincount(place, w, size) for w in (label - p, p * (1 - p), None)]

    for _ in range(ROUNDS):
        for i in width:
            step = RATE * fit_tree(*histogram(bins[i], len(model.tables[i])), DEPTH)
            model.tables[i] += step
            total += step[bins[i]]
    cells = {}
    for i, j in combinations(width, 2):
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        cells[i, j] = coarse[i] * shape[1] + coarse[j], shape
    grid = lambda pair: [x.reshape(cells[pair][1]) for x in histogram(cells[pair][0], int(np.prod(cells[pair][1])))]
    explained = {}
    for pair in cells:
        g, h, n = grid(pair)
        step = fit_pair(g, h, n)
        explained[pair] = (step * g - step * step * h / 2).sum()
    model.pairs = {pair: np.zeros(cells[pair][1]) for pair in sorted(explained, key=explained.get)[-PAIRS:]}
    for _ in range(ROUNDS // 2):
        for pair, table in model.pairs.items():
            step = RATE * fit_pair(*grid(pair))
            table += step
            total += step.ravel()[cells[pair][0]]
    return model


def features_of(texts: pd.Series) -> np.ndarray:
    return np.array([describe(t) for t in texts], float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit the model to the labelled ones among ``docs`` (doc_id, text).

    ``labels`` has doc_id and the label, 1 for good texts.  The text alone
    is described.
    """
    def described(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": list(features_of(batch["body"]))})

    rows = (labelled_texts(docs, labels, label, max_labelled)
            .mapInPandas(described, "label int, features array<double>").toPandas())
    # Sums of floats depend on order, and rows arrive in any.
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*features.T, rows["label"]))
    return fit_tables(features[order], rows["label"].to_numpy(float)[order])


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Probability that a text is of good quality; missing and blank texts are scored like empty ones."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features_of(texts)))
    return scored(text)
