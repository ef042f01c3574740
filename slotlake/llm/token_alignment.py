"""Which tokens of two tokenizers stand for the same text, and how often they meet.

Both tokenizers cut the same bytes.  Wherever tokens of both end together,
the text falls into groups that each cover whole tokens of either side.  The
ends are merged along the merge path: evenly spaced diagonals cut the merge
of both sorted lists into pieces of equal work, which advance side by side.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.text import stored, whole_text
from slotlake.llm.token_counts import read_tokenizer

# A word with the blanks before it; the next one starts at a blank after anything else.
WORDS = re.compile(r"(?: [^ ]*+(?<![^\s▁]))*+(?: [^ ]*+)?+")
# How byte-level vocabularies cut a text before they merge bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 150_000
# Merged ends in each piece.
PIECE = 256
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps"]


def byte_level_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte.

    Visible bytes of Latin-1 stand for themselves, the others for the
    characters from 256 on, in order.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelSide:
    """A byte-level vocabulary (.json) whose merges are listed in the order of their ids."""

    def __init__(self, model: bytes):
        from tiktoken import Encoding

        signs = byte_level_signs()
        file = json.loads(model)
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.bytes = [token for token, _ in sorted((ranks | {t.encode(): i for t, i in special.items()}).items(), key=lambda entry: entry[1])]
        self.encoding = Encoding("byte level", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(w) for w in words]


class PieceSide:
    """A sentencepiece vocabulary (.model), which puts one blank before a text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor()
        self.pieces.LoadFromSerializedProto(model)
        ids = range(len(self.pieces))
        self.bytes = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                      else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.blank = [self.pieces.piece_to_id("▁")]

    def encode(self, words: list[str]) -> list[list[int]]:
        # Nothing after the blank that the encoder adds would give no token at all.
        return [ids or self.blank for ids in self.pieces.encode([w[1:] for w in words], num_threads=1)]


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of ``a`` are among the first ``diagonals`` values of the merge with ``b``; at ties ``a`` comes first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        goes = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)]
        low, high = np.where(unsure & goes, middle + 1, low), np.where(unsure & ~goes, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in a, place in b, end together) of all tokens that share bytes, in order.

    ``a`` and ``b`` are the rising ends of tokens that cover the same bytes.
    Each step merges one end in every piece.  The pieces' rows then follow
    one another, so a group that a diagonal cuts is whole again.
    """
    total = len(a) + len(b)
    diagonals = np.arange(0, total, piece)
    i = merge_path(a, b, diagonals)
    # The last piece may run past the last end.
    a, b = (np.concatenate((ends, np.full(piece + 1, np.iinfo(np.int64).max))) for ends in (a, b))
    places = np.empty((piece, len(diagonals)), np.int64)
    together = np.empty((piece, len(diagonals)), bool)
    for step in range(piece):
        end_a, end_b = a[i], b[diagonals + step - i]
        places[step], together[step] = i, end_a == end_b
        i = i + (end_a <= end_b)
    i, together = places.T.ravel()[:total], together.T.ravel()[:total]
    # Of two ends that tie the second one adds no overlap.
    new = np.concatenate(([True], ~together[:-1]))[:total]
    return i[new], (np.arange(total) - i)[new], together[new]


def gathered(starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of all values of ``rows``, where row r has those from ``starts[r]`` up to ``starts[r + 1]``."""
    first = starts[rows]
    sizes = starts[rows + 1] - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Lexicon:
    """The aligned tokens of every word read so far.

    Neither tokenizer joins a blank to anything before it, so tokens of both
    end with each word: a text's groups are those of its words, and each word
    is encoded and aligned once.
    """

    def __init__(self, a: bytes, b: bytes):
        self.sides = (ByteLevelSide(a), PieceSide(b))
        self.sizes = [np.fromiter(map(len, side.bytes), np.int64) for side in self.sides]
        # Ready-made text for a token of each side, inside a group and at the end of its side.
        a_size, b_size = map(len, self.sizes)
        self.written = [[f"{i}{mark}" for i in range(size)] for size, mark in zip((a_size, a_size, b_size, b_size), ",|,;")]
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.faithful = np.zeros(0, bool)
        self.counts = np.zeros((len(COUNTS), 0), np.int64)
        self.links, self.link_starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encoded(self, words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For each side all words' tokens and the number of each one's, and which words come out unchanged; others have none."""
        raw = [w.encode() for w in words]
        faithful, found = np.ones(len(words), bool), []
        for side in self.sides:
            ids = side.encode(words)
            # Mostly all words come out unchanged, which one comparison shows.
            if b"".join(map(side.bytes.__getitem__, chain.from_iterable(ids))) != b"".join(raw):
                faithful &= [b"".join(map(side.bytes.__getitem__, own)) == word for own, word in zip(ids, raw)]
            found.append(ids)
        if not faithful.all():
            found = [[own if keeps else [] for own, keeps in zip(ids, faithful)] for ids in found]
        return [(np.array(list(chain.from_iterable(ids)), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))) for ids in found], faithful

    def learn(self, words: list[str]) -> None:
        ((a, n_a), (b, n_b)), faithful = self.encoded(words)
        i, j, together = overlaps(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        last_a, last_b = i[together], j[together]
        ends_a = np.cumsum(n_a)
        of_word = lambda places: np.diff(np.searchsorted(places, ends_a), prepend=0)
        n_links = of_word(last_a)
        self.groups += self._texts(a, b, last_a, last_b, ends_a + np.cumsum(n_b))
        self.faithful = np.concatenate((self.faithful, faithful))
        self.counts = np.concatenate((self.counts, [n_a, n_b, n_links, n_links, of_word(i)]), axis=1)
        self.links = np.concatenate((self.links, a[last_a] << 32 | b[last_b]))
        self.link_starts = np.concatenate((self.link_starts, self.link_starts[-1] + np.cumsum(n_links)))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))

    def _texts(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2;``, from the places that end each group."""
        parts = np.empty(len(a) + len(b), object)
        for number, (ids, last, other) in enumerate(((a, last_a, np.append(0, last_b + 1)), (b, last_b, np.append(last_a + 1, 0)))):
            ends_side = np.zeros(len(ids), np.int64)
            ends_side[last] = 1
            # Before a token stand all of its side before it, and the other side's up to its group.
            place = np.arange(len(ids)) + other[np.cumsum(ends_side) - ends_side]
            inside, closing = self.written[2 * number:2 * number + 2]
            parts[place] = [(closing if end else inside)[i] for i, end in zip(ids.tolist(), ends_side.tolist())]
        parts = parts.tolist()
        return ["".join(parts[start:end]) for start, end in pairwise([0, *ends.tolist()])]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """(counts, digests of the groups, links, where each text's links begin) of whole texts.

        A text that either tokenizer changes has no tokens.
        """
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        split = [WORDS.findall(f" {text}")[:-1] if text else [] for text in texts]
        new = [w for w in set().union(*split) if w not in self.places]
        if new:
            self.learn(new)
        rows = [list(map(self.places.__getitem__, words)) for words in split]
        rows = [own if self.faithful[own].all() else [] for own in rows]
        words = np.fromiter(chain.from_iterable(rows), np.int64)
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, rows), np.int64, len(rows)))
        counts = np.array([np.bincount(owner, weights=n[words], minlength=len(texts)) for n in self.counts]).astype(np.int64)
        digests = [sha256("".join(map(self.groups.__getitem__, own))[:-1].encode()).hexdigest() if own else "" for own in rows]
        starts = np.concatenate(([0], np.cumsum(counts[COUNTS.index("n_links")])))
        return counts, digests, self.links[gathered(self.link_starts, words)], starts


def aligned(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's tokens by both vocabularies, as counts, links and a digest of its groups.

    ``links`` holds the id of side a times 2^32 plus that of side b for every
    two tokens that end together.
    """
    a_model, b_model = read_tokenizer(spark, a_path), read_tokenizer(spark, b_path)
    texts = docs.select("doc_id", whole_text().alias("body"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(a_model, b_model)
        for batch in batches:
            counts, digests, links, starts = lexicon.align(batch.column("body").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(links))], names=["doc_id", *COUNTS, "groups_sha256", "links"])

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {' long, '.join(COUNTS)} long, groups_sha256 string, links array<long>"
    return texts.mapInArrow(align, schema)


def align_tokenizers(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str) -> tuple[DataFrame, DataFrame]:
    """(documents, links): how two tokenizers cut the same texts.

    ``a_path`` is a byte-level vocabulary (.json), ``b_path`` a sentencepiece
    one (.model).  A document has its tokens (``n_a``, ``n_b``), groups, pairs
    that end together (``n_links``) or share bytes (``n_overlaps``), the links
    that are among the commonest of their id of side b (``n_best``) and the
    sum of all its links' counts.  ``links`` has those counts for the whole
    corpus by pair of ids.

    Missing and empty texts, and those that either tokenizer changes, have no
    tokens.  Repeated rows each return and count, an empty table gives empty
    results, and columns other than ``doc_id`` and ``text`` are left out.
    """
    found = stored(spark, aligned(spark, docs, a_path, b_path), "aligned")
    counts = stored(spark, found.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "links")
    # Of two tokens that end together one is the end of the other.  There are
    # at most as many such pairs as both vocabularies have bytes, whatever the corpus.
    known = counts.orderBy("pair").toPandas()
    pairs, n = known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, n)
    best = n == most[pairs & 0xFFFFFFFF]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            place = np.searchsorted(pairs, links.flatten().to_numpy())
            # Sums up to each document's end, as documents without links have no stretch of their own.
            ends = np.cumsum(links.value_lengths().to_numpy())
            sums = [np.diff(np.concatenate(([0], np.concatenate(([0], np.cumsum(values[place])))[ends]))) for values in (best, n)]
            kept = [batch.column(c) for c in ("doc_id", *COUNTS)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), batch.column("groups_sha256")],
                                             names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    schema = f"doc_id {found.schema['doc_id'].dataType.simpleString()}, {' long, '.join([*COUNTS, 'n_best', 'count_sum'])} long, groups_sha256 string"
    links = counts.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n")
    return found.mapInArrow(weigh, schema), links
