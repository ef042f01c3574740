"""Remove text that occurs more than once anywhere in a corpus.

Every byte covered by a string of ``MATCH`` bytes that also starts somewhere
else goes.  Comparing all suffixes of a corpus in one order would need them
in one place, so they are first brought together by content: each window of
``MATCH`` bytes belongs to its anchor, the short string in it with the
smallest hash, and equal windows have equal anchors.  Neighbouring windows
of one anchor form a fragment.  Fragments whose anchor occurs once are
unique; where an anchor's fragments are all the same, all of it repeats.
What remains, the edges of shared passages, is dealt out to shards by
anchor, and each shard builds a run-length index of its fragments: their
windows in suffix order, with equal windows after the same byte as one run.
Matches are read off the runs.  An anchor too common for a shard has its
windows counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.text import content_digest, stored, whole_text

MATCH = 200
ANCHOR = 40
# Bits of each filter of anchors that travels to every task, 8 MB. A crowded
# filter lets more fragments through to the exact steps after it.
FILTER_BITS = 26
# Bytes of fragments that one task sorts.
SHARD_BYTES = 1_500_000
# Anchors that occur more often and in differing fragments deal out their windows one by one.
COMMON_ANCHOR = 20_000

PLACE_BITS = 20
ODD = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(0).integers(1, 2 ** 63, 256, np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2 ** 64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def scatter(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Hashes of any substrings of a text from one pass over it."""

    up, down = powers(ODD, 1), powers(pow(ODD, -1, 2 ** 64), 1)

    def __init__(self, raw: bytes):
        n = len(raw)
        if len(Hasher.up) <= n:
            Hasher.up, Hasher.down = powers(ODD, 2 * n + 1), powers(pow(ODD, -1, 2 ** 64), 2 * n + 1)
        codes = BYTE_CODES[np.frombuffer(raw, np.uint8)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * Hasher.up[:n])))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scatter((self.sums[end] - self.sums[start]) * Hasher.down[start] + (end - start).astype(np.uint64))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in each window of ``width`` values, by their upper bits."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, reach = values & ~low | np.arange(len(values), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & low).astype(np.int64)


def fragments(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, fragment hash, first byte, end) of a text's fragments; none if it is too short.

    A very long text is read in pieces that share no window.
    """
    if len(raw) < MATCH:
        return (np.empty(0, np.int64),) * 4
    most = (1 << PLACE_BITS) - MATCH
    if len(raw) > most + MATCH:
        pieces = [(a, fragments(raw[a:a + most + MATCH - 1])) for a in range(0, len(raw) - MATCH + 1, most)]
        return tuple(np.concatenate([p[i] + a * (i > 1) for a, p in pieces]) for i in range(4))
    hashed = Hasher(raw)
    n = len(raw) - ANCHOR + 1
    anchors = scatter((hashed.sums[ANCHOR:] - hashed.sums[:-ANCHOR]) * Hasher.down[:n])
    owner = smallest(anchors, MATCH - ANCHOR + 1)
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    end = np.append(first[1:], len(owner)) - 1 + MATCH
    return scatter(anchors[owner[first]]).view(np.int64), hashed(first, end).view(np.int64), first, end


def bit_of(anchor: np.ndarray) -> np.ndarray:
    return anchor.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def anchor_filter(spark: SparkSession, anchors: DataFrame) -> np.ndarray:
    """Bytes of a bit filter with the anchors' bits set; its size is fixed."""
    part_bits = FILTER_BITS - 8

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << part_bits, bool)
        bits[bit_of(rows["anchor"].to_numpy(np.int64)) & np.uint64((1 << part_bits) - 1)] = True
        return pd.DataFrame({"part": [int(rows["part"].iloc[0])], "bits": [np.packbits(bits).tobytes()]})

    part = F.shiftrightunsigned("anchor", 56).cast("int").alias("part")
    whole = np.zeros((256, 1 << (part_bits - 3)), np.uint8)
    for row in anchors.select(part, "anchor").groupBy("part").applyInPandas(packed, "part int, bits binary").collect():
        whole[row.part] = np.frombuffer(row.bits, np.uint8)
    return whole.ravel()


def in_filter(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    bit = bit_of(anchor)
    return (bits[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 > 0


def suffix_classes(text: np.ndarray) -> np.ndarray:
    """Rank of each place's next ``MATCH`` bytes in suffix order; equal ones share a rank.

    Places too close to the end have meaningless ranks.
    """
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = sum(padded[i:len(text) + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(8))
    rank, length = np.unique(words, return_inverse=True)[1].astype(np.uint64), 8
    bits = len(text).bit_length()
    while length < MATCH:
        # As many ranks as fit one number extend the compared length at once.
        ahead = np.minimum(np.arange(1, 64 // bits) * length, MATCH - length)
        key = rank
        for step in ahead:
            key = key << np.uint64(bits) | np.concatenate((rank[step:], np.zeros(min(step, len(rank)), np.uint64)))
        rank, length = np.unique(key, return_inverse=True)[1].astype(np.uint64), length + int(ahead[-1])
    return rank


def run_length_index(text: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, run starts, ranks of the runs) of the Burrows-Wheeler transform over ``windows``.

    ``order`` sorts the windows like suffixes.  A run is a stretch of equal
    windows with the same byte before them, so repetitive text has few.
    """
    rank = suffix_classes(text)[windows]
    before = text[windows - 1]
    order = np.lexsort((before, rank))
    rank, before = rank[order], before[order]
    starts = np.flatnonzero(np.concatenate(([True], (rank[1:] != rank[:-1]) | (before[1:] != before[:-1]))))
    return order, starts, rank[starts]


def repeated_windows(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(fragment, first, last): which of some different fragments have windows that occur again among them."""
    sizes = np.array([len(p) for p in parts])
    counts = sizes - MATCH + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, starts, rank = run_length_index(np.frombuffer(b"".join(parts), np.uint8), (np.cumsum(sizes) - sizes)[owner] + offset)
    length = np.diff(np.append(starts, len(order)))
    like_next = np.append(rank[1:] == rank[:-1], False)
    repeats = (length > 1) | like_next | np.roll(like_next, 1)
    hits = np.sort(order[np.repeat(repeats, length)])
    found, first = np.unique(owner[hits], return_index=True)
    last = np.append(first, len(hits))[1:] - 1
    return found, offset[hits[first]], offset[hits[last]]


def kept_spans(n: int, spans: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], int]:
    """What is left of ``n`` bytes without the spans, and in how many runs bytes were removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for a, b in sorted(spans):
        if a > end:
            runs += 1
            if a > at:
                kept.append((at, a))
        end = max(end, b)
        at = end
    return kept + [(at, n)] * (at < n), runs


def repeated_spans(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(content_start, spans) for each text with repeats; ``texts`` has content, body, repeated texts included.

    ``content_start`` is the first half of the digest, which is enough to
    tell texts apart and halves what travels with every fragment.
    """
    body = texts.where(F.octet_length("body") >= MATCH)

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fragments(text) for text in batch["body"]]
            yield pd.DataFrame({"anchor": np.concatenate([f[0] for f in found]),
                                "fragment": np.concatenate([f[1] for f in found])})

    # Common passages and copies merge before the shuffle.
    anchors = stored(spark, body.select("body").mapInPandas(anchored, "anchor long, fragment long").groupBy("anchor")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("fragment").alias("fragment"), F.max("fragment").alias("other"))
                     .where("n > 1"), "repeats-anchors")
    alike, common = F.col("fragment") == F.col("other"), F.col("n") > COMMON_ANCHOR
    send = lambda rows: spark.sparkContext.broadcast(anchor_filter(spark, rows))
    repeated, edges, crowded = (send(rows) for rows in (anchors, anchors.where(~alike), anchors.where(~alike & common)))
    occurrences = anchors.where(~alike).agg(F.sum("n")).first()[0] or 0
    shards = occurrences * (MATCH + (MATCH - ANCHOR) // 2) // SHARD_BYTES + 1

    def edge_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each batch's different fragments, packed by shard."""
        squeeze = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            found: dict[int, dict[int, bytes]] = {}
            for text in batch["body"]:
                anchor, fragment, first, end = fragments(text)
                wanted = in_filter(edges.value, anchor) & ~in_filter(crowded.value, anchor)
                for shard, f, a, b in zip(*(x[wanted].tolist() for x in (anchor % shards, fragment, first, end))):
                    found.setdefault(shard, {})[f] = text[a:b]
            yield pd.DataFrame(
                [(shard, np.array(list(parts), np.int64).tobytes(), np.array([len(p) for p in parts.values()], np.int32).tobytes(),
                  squeeze(b"".join(parts.values()))) for shard, parts in found.items()],
                columns=["shard", "fragments", "sizes", "packed"])

    def indexed(rows: pd.DataFrame) -> pd.DataFrame:
        parts: dict[int, bytes] = {}
        for names, sizes, packed in zip(rows["fragments"], rows["sizes"], rows["packed"], strict=True):
            whole = zstandard.ZstdDecompressor().decompress(packed)
            ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
            parts |= {f: whole[a:b] for f, a, b in zip(np.frombuffer(names, np.int64).tolist(), [0, *ends], ends)}
        # A fragment that several texts have repeats as a whole; that shows in the counts below.
        found, first, last = repeated_windows(list(parts.values()))
        return pd.DataFrame({"fragment": np.array(list(parts), np.int64)[found], "first": first, "last": last})

    def single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts: dict[int, bytes] = {}
            for text in batch["body"]:
                anchor, fragment, first, end = fragments(text)
                wanted = in_filter(crowded.value, anchor)
                parts |= {f: text[a:b] for f, a, b in zip(*(x[wanted].tolist() for x in (fragment, first, end)))}
            if parts:
                starts = [np.arange(len(part) - MATCH + 1) for part in parts.values()]
                yield pd.DataFrame({
                    "fragment": np.repeat(np.array(list(parts), np.int64), [len(s) for s in starts]),
                    "offset": np.concatenate(starts),
                    "window": np.concatenate([Hasher(p)(s, s + MATCH) for p, s in zip(parts.values(), starts)]).view(np.int64)})

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fragments(text) for text in batch["body"]]
            anchor, fragment, first, end = (np.concatenate([f[i] for f in found]) for i in range(4))
            content = np.repeat(batch["content"].to_numpy(object), [len(f[0]) for f in found])
            wanted = in_filter(repeated.value, anchor)
            yield pd.DataFrame({"content": content[wanted], "fragment": fragment[wanted],
                                "first_byte": first[wanted], "size": (end - first)[wanted]})

    found = "fragment long, first int, last int"
    sorted_out = (body.select("body").mapInPandas(edge_fragments, "shard long, fragments binary, sizes binary, packed binary")
                  .groupBy("shard").applyInPandas(indexed, found))
    # Dealt out by window once, the rows are where each of the next steps needs them.
    single = (body.select("body").mapInPandas(single_windows, "fragment long, offset int, window long")
              .repartition("window").distinct())
    twice = single.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    counted = single.join(twice, "window").groupBy("fragment").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))

    places = stored(spark, body.withColumn("content", F.substring("content", 1, 16)).mapInPandas(located, "content binary, fragment long, first_byte int, size int"), "repeats-places")
    whole = (places.groupBy("fragment").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("fragment", F.lit(0).alias("first"), F.lit(None).cast("int").alias("last")))
    spans = whole.unionByName(sorted_out)
    if anchors.where(~alike & common).first():
        spans = spans.unionByName(counted)
    start = F.col("first_byte") + F.col("first")
    end = F.col("first_byte") + F.coalesce(F.col("last") + MATCH, F.col("size"))
    return (places.join(spans, "fragment").select(F.col("content").alias("content_start"), F.struct(start.alias("start"), end.alias("end")).alias("span"))
            .groupBy("content_start").agg(F.collect_set("span").alias("spans")))


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each different text: content, kept, n_bytes, n_removed, n_spans.

    ``content`` is the text's digest and ``kept`` the bytes that no other
    place repeats; a text that several documents have keeps none if it is
    long enough to match.  ``n_spans`` counts the runs removed.  Missing
    texts are empty ones.
    """
    texts = docs.select(content_digest().alias("content"), whole_text().cast("binary").alias("body"))
    spans = repeated_spans(spark, texts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content, text, found in zip(batch["content"], batch["body"], batch["spans"], strict=True):
                kept, runs = kept_spans(len(text), [(s["start"], s["end"]) for s in found] if found is not None else [])
                left = b"".join(text[a:b] for a, b in kept)
                rows.append((content, left, len(text), len(text) - len(left), runs))
            yield pd.DataFrame(rows, columns=["content", "kept", "n_bytes", "n_removed", "n_spans"])

    return (texts.withColumn("content_start", F.substring("content", 1, 16)).dropDuplicates(["content_start"])
            .join(spans, "content_start", "left")
            .mapInPandas(cut, "content binary, kept binary, n_bytes long, n_removed long, n_spans long"))


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with each text cut to what no other place repeats.

    Characters that a cut leaves in part go too.
    """
    kept = remove_repeats(spark, docs).select(F.col("content").alias("cut_content"), F.col("kept").alias("cut_text"))

    def decoded(texts: pd.Series) -> pd.Series:
        return pd.Series([t.decode("utf-8", "ignore") if t is not None else "" for t in texts], dtype=object)

    text = F.pandas_udf(decoded, "string")("cut_text")
    joined = docs.withColumn("cut_content", content_digest()).drop("text").join(kept, "cut_content")
    return joined.withColumn("text", text).select(docs.columns)
