"""Secrets in texts, with the weaker parts of a credential that stand together.

Assigned passwords, access key ids and long hex strings are reported
wherever they stand.  A bare key, a login name or the address of a service
is mostly harmless on its own, so it is reported only as part of a
credential: its complementary parts must stand within reach.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.llm.text import whole_text

ASSIGNED = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Longest run of one kind, and the least length that counts.
PATTERNS = {
    "assign": (ASSIGNED, lambda m: len(m[2]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 20),
    "hex": (re.compile("[0-9a-f]{24,}"), None),
    # Bare key material: 32 signs or more with both cases and digits.
    "key": (re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])"), None),
    "login": (re.compile(r"""\b(?ai:user(?:_?name)?|login|account(?:_?id)?|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""), None),
    "endpoint": (re.compile(r"\b[a-z][a-z0-9+]{1,9}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?|(?<![A-Za-z0-9.-])(?:[a-z0-9-]++\.)+[a-z]{2,9}:[0-9]{2,5}\b"), None),
}
KINDS = list(PATTERNS)
BASE = ("assign", "access", "hex")
# What a credential is made of, and which other parts each weak kind needs near it.
ROLES = {"identifier": ("access", "login"), "secret": ("assign", "hex", "key"), "endpoint": ("endpoint",)}
NEEDS = {"key": ("identifier",), "login": ("secret",), "endpoint": ("identifier", "secret")}
# Code points between parts of one credential.
REACH = 300
SCHEMA = "doc_id {}, spans array<struct<kind string, start int, end int>>"


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of every possible part of a credential in a text."""
    for kind, (pattern, holds) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if holds is None or holds(match):
                yield kind, match.start(), match.end()


def meets(parts: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Interval join: which of the intervals overlap one of ``parts`` (columns start, end).

    Of the parts that begin before an interval ends, the one that reaches
    furthest decides, so a text with many parts needs no pairs of them.
    """
    parts = parts[np.argsort(parts[:, 0])]
    furthest = np.concatenate(([np.iinfo(np.int64).min], np.maximum.accumulate(parts[:, 1])))
    return furthest[np.searchsorted(parts[:, 0], end)] > start


def linked(kind: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which candidates to report: the strong ones, and weak ones whose complements are within reach."""
    spans = np.stack((start, end), axis=1)
    of_kind = lambda names: np.isin(kind, [KINDS.index(n) for n in names])
    known = of_kind(BASE)
    # A weak candidate inside a strong one says nothing new.
    usable = known | ~meets(spans[known], start, end)
    reported = known.copy()
    for name, needed in NEEDS.items():
        weak = usable & of_kind([name])
        for role in needed:
            weak &= meets(spans[usable & of_kind(ROLES[role])], start - REACH, end + REACH)
        reported |= weak
    return reported


def find_credentials(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of each document, spans ordered by start and then by ``KINDS``.

    Places count code points and ends are exclusive.  Texts are read whole,
    one batch at a time; a missing one has no spans.  Repeated rows each
    return once, an empty table gives no rows, and columns other than
    ``doc_id`` and ``text`` are left out.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts lie one after another, out of each other's reach.
            base = np.cumsum([0, *(len(t) + 2 * REACH + 1 for t in batch["body"])])
            found = np.array([(row, *span) for row, text in enumerate(batch["body"]) for span in candidates(text)], np.int64).reshape(-1, 4)
            row, kind, start, end = found[np.lexsort((found[:, 1], found[:, 2], found[:, 0]))].T
            spans = [[] for _ in base[1:]]
            for i in np.flatnonzero(linked(kind, start + base[row], end + base[row])):
                spans[row[i]].append({"kind": KINDS[kind[i]], "start": int(start[i]), "end": int(end[i])})
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    texts = docs.select("doc_id", whole_text().alias("body"))
    return texts.mapInPandas(find, SCHEMA.format(texts.schema["doc_id"].dataType.simpleString()))


def of_kinds(*kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def written_spans(spans: Column | str = "spans") -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
