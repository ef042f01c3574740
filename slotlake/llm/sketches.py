"""Bottom-k sketches of word shingles as document fingerprints.

A sketch is the ``k`` smallest distinct hashes of a text's five-word
shingles, written as 16 hex digits each.  Sketches merge: that of several
parts is the ``k`` smallest of theirs together.  From sketches alone follow
estimates of resemblance (shared shingles over all), containment (shared
over one side's) and the number of distinct shingles; with fewer than ``k``
shingles they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each shingle; a text with fewer words is one shingle, and one without has none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    total = np.zeros(len(found) - width + 1, np.uint64)
    for i in range(width):
        total = (total ^ each[i:len(total) + i]) * MIX
        total ^= total >> np.uint64(29)
    return total


def pack(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").tobytes().hex()


def unpack(sketch: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(sketch or ""), ">u8").astype(np.uint64)


def sketch_text(text: str | None, k: int = SKETCH_SIZE) -> str:
    return pack(np.unique(shingle_hashes(text))[:k])


def merge(sketches: Sequence[str | None], k: int = SKETCH_SIZE) -> str:
    return pack(np.unique(np.concatenate([unpack(s) for s in sketches]))[:k])


def count_distinct(sketch: str | None, k: int = SKETCH_SIZE) -> float:
    kept = unpack(sketch)
    return float(len(kept)) if len(kept) < k else (k - 1) / (float(kept[-1]) / 2.0 ** 64)


def resemble(a: str | None, b: str | None, k: int = SKETCH_SIZE) -> float:
    """Share of the smallest hashes of both that both have; two empty texts are alike."""
    if a == b:
        return 1.0
    left, right = unpack(a), unpack(b)
    both = np.union1d(left, right)[:k]
    return float(np.isin(both, np.intersect1d(left, right), assume_unique=True).mean())


def contain(a: str | None, b: str | None, k: int = SKETCH_SIZE) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; an empty text is contained in any."""
    own = count_distinct(a, k)
    return min(1.0, resemble(a, b, k) * count_distinct(merge([a, b], k), k) / own) if own else 1.0


def fingerprint(text: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Sketch of a text column; a missing text has the empty sketch."""
    @F.pandas_udf("string")
    def sketched(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sketch_text(t, k), na_action=None)
    return sketched(text)


def _of_pairs(measure, a: Column | str, b: Column | str, k: int) -> Column:
    @F.pandas_udf("double")
    def measured(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([measure(x, y, k) for x, y in zip(left, right, strict=True)], dtype=float)
    return measured(a, b)


def resemblance(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    return _of_pairs(resemble, a, b, k)


def containment(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    return _of_pairs(contain, a, b, k)


def merge_groups(sketched: DataFrame, by: str, column: str = "fingerprint", k: int = SKETCH_SIZE,
                 parts: int = 64) -> DataFrame:
    """One sketch for each value of ``by``, null included, with its distinct shingle count.

    Tasks merge what they read before anything moves, and a group then
    meets in ``parts`` parts first, so no task holds a whole large group.
    """
    schema = f"{by} {dict(sketched.dtypes)[by]}, part int, {column} string"

    def merged(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        groups = rows.groupby(keys, dropna=False)[column].agg(lambda s: merge(list(s), k)).reset_index()
        return groups.astype({column: object, by: object})  # Arrow wants strings in one piece

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield merged(batch, [by, "part"])

    def of_part(rows: pd.DataFrame) -> pd.DataFrame:
        return merged(rows, [by, "part"])

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = merged(rows, [by])
        return rows.assign(n_distinct=[count_distinct(s, k) for s in rows[column]])

    part = F.pmod(F.xxhash64(column), F.lit(parts)).cast("int").alias("part")
    return (sketched.select(by, part, column).mapInPandas(within_task, schema)
            .groupBy(by, "part").applyInPandas(of_part, schema)
            .groupBy(by).applyInPandas(of_group, schema.replace("part int, ", "") + ", n_distinct double"))
