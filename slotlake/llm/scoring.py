"""How likely texts are, by online mixing of the bits that contexts foretell.

A text is read in order, bit by bit.  Its contexts are the word so far within
each language, the last five, three and two bytes, and the word so far with
the word before it.  Each context foretells the next bit by how often either
bit followed it in training.  The log-odds are combined by weights that adapt
after every byte, so a text's language and manner are inferred as it is read,
and a last table corrects the outcome by how often it proved right.  A text
counts as its lower-cased words, each ended, and a last end.

Counts cover all training texts and are kept for every context on its own,
dealt out by context.  Texts are read in chunks; a chunk asks for the counts
of the contexts that it has, each once.  The weights that texts start with
and the corrections are sums over all training texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.repeats import Hasher, scatter
from slotlake.llm.text import stored, whole_text

COMMON_WORDS = 200_000
MAX_EXPERTS = 8
# Bytes of text whose contexts one chunk asks for, and whose counts one block holds, on average.
CHUNK_BYTES = 1_500_000
BLOCK_BYTES = 1_500_000
# Times that all training texts are read to learn the weights.
ROUNDS = 2
RATE = 0.004
GATES, BUCKETS, REACH = 8, 25, 12.0
# The end of a text; no word has a line break.
END = "\n"


def split_words(text: str | None) -> list[str]:
    """Words in order, with A-Z lower-cased and anything else as it is, then the end."""
    return [w.decode("utf-8", "replace") for w in (text or "").encode("utf-8", "replace").lower().split()] + [END]


def written(text: str | None) -> bytes:
    """The bytes that are scored."""
    return "".join(w if w == END else w + END for w in split_words(text)).encode("utf-8", "replace")


def context_keys(texts: list[bytes], experts: int) -> np.ndarray:
    """For every context and byte of some texts, a hash of the context with the byte itself as its last 8 bits."""
    raw = b"".join(texts)
    flat, place = np.frombuffer(raw, np.uint8), np.arange(len(raw))
    sizes = np.array([len(t) for t in texts])
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero(flat == 10)
    starts = np.concatenate(([0, 0], ends[:-1] + 1))
    word = np.searchsorted(ends, place)
    hashed = Hasher(raw)
    so_far = hashed(starts[word + 1], place)
    others = [hashed(np.maximum(since, begin), place) for since in (place - 5, place - 3, place - 2, starts[word])]
    keys = np.stack([so_far] * experts + others)
    for i, row in enumerate(keys):
        row[:] = scatter(row + (np.uint64(i + 1) << np.uint64(40))) & ~np.uint64(255) | flat
    return keys


def by_block(keys: list[np.ndarray], block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, ends of the blocks) that bring keys together by their first bits."""
    block = (np.concatenate(keys) >> np.uint64(64 - block_bits)).astype(np.uint32)
    return np.argsort(block, kind="stable"), np.cumsum(np.bincount(block, minlength=1 << block_bits))


def foretold(keys: np.ndarray, own: np.ndarray, known: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """For each key, log-odds of the 8 bits of its byte in steps of a tenth, then how familiar its context is.

    ``known`` has the sorted keys of training and ``sums`` their added counts.
    Bytes that start alike are neighbours there, so a bit's counts are
    differences of sums.  ``own`` is taken out of the counts, else a context
    seen once would seem to have been foretold.
    """
    def added(bits: int, keys: np.ndarray) -> np.ndarray:
        rest = np.uint64((1 << (8 - bits)) - 1)
        return sums[np.searchsorted(known, keys | rest, "right")] - sums[np.searchsorted(known, keys & ~rest)]

    out, total = np.zeros((len(keys), 9), np.int8), added(0, keys) - own
    some = np.flatnonzero(total)
    keys, own, before = keys[some], own[some], total[some]
    for bit in range(8):
        like = added(bit + 1, keys) - own
        out[some, bit] = np.rint(10 * np.clip(np.log((like + 0.05) / (before - like + 0.05)), -REACH, REACH))
        before = like
    out[:, 8] = np.minimum(np.log2(total + 1), GATES - 1)
    return out


def bucket(x: np.ndarray) -> np.ndarray:
    return np.rint(np.abs(x) * (BUCKETS - 1) / REACH).astype(np.int64)


def read_in_order(x: np.ndarray, gate: np.ndarray, sizes: np.ndarray, weights: np.ndarray,
                  corrections: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log10 probability of each text, sums of adapted weights, sums of outcomes).

    ``x`` has the log-odds of the bits that did follow, by context, byte and
    bit.  All texts advance together, each with weights of its own.
    """
    order = np.argsort(-sizes, kind="stable")
    begin, left = (np.cumsum(sizes) - sizes)[order], np.searchsorted(-sizes[order], -np.arange(sizes.max()))
    own = np.repeat(weights[None], len(sizes), axis=0).astype(np.float32)
    mixed, lanes = np.empty((len(x), 8), np.float32), np.arange(len(sizes))
    for at, n in enumerate(left):
        place, lane = begin[:n] + at, lanes[:n]
        now, odds = gate[place], x[place] * np.float32(0.1)
        w = own[lane, now]
        mixed[place] = sure = np.clip(np.matmul(w[:, None], odds)[:, 0], -REACH, REACH)
        own[lane, now] = w + np.matmul(odds, (RATE / (1 + np.exp(sure)))[:, :, None])[:, :, 0]
    text = np.repeat(np.arange(len(sizes)), sizes)
    visits = np.bincount(text * GATES + gate, minlength=len(sizes) * GATES).reshape(-1, GATES)
    cell = gate[:, None] * BUCKETS + bucket(mixed)
    side = np.sign(mixed)
    outcomes = np.stack([np.bincount(cell.ravel(), v, GATES * BUCKETS) for v in (None, (side.ravel() + 1) / 2)])
    cost = np.logaddexp(0, -(mixed + side * corrections.astype(np.float32)[cell]) / 2).sum(1)
    adapted = np.einsum("tg,tgi->gi", visits[order], own)
    return -np.bincount(text, cost, len(sizes)) / np.log(10), np.column_stack([adapted, visits.sum(0)]), outcomes


def count_words(spark: SparkSession, docs: DataFrame, language: str) -> DataFrame:
    """(word, language, n) over all documents."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for name, text in zip(batch["language"], batch["body"], strict=True):
                found.setdefault(name, Counter()).update(split_words(text))
            for name, words in found.items():
                yield pd.DataFrame({"word": list(words), "language": name, "n": list(words.values())})

    named = F.coalesce(F.col(language).cast("string"), F.lit("")) if language in docs.columns else F.lit("")
    return stored(spark, docs.select(named.alias("language"), whole_text().alias("body"))
                  .mapInPandas(counted, "word string, language string, n long")
                  .groupBy("word", "language").agg(F.sum("n").alias("n")), "score-words")


class Mixer:
    """Counts of all contexts in ``texts``, and what is learned from them.

    ``texts`` has row, expert and body; expert is -1 for texts that are only
    scored, else the language that a training text counts for.
    """

    def __init__(self, spark: SparkSession, texts: DataFrame, experts: int):
        size = texts.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
        self.experts, self.inputs = experts, experts + 4
        self.block_bits = max(1, (size // BLOCK_BYTES).bit_length())
        part = F.pmod(F.xxhash64("row"), F.lit(size // CHUNK_BYTES + 1))
        self.texts = texts.withColumn("chunk", part * (MAX_EXPERTS + 1) + F.col("expert") + 1)
        self.weights = np.full((GATES, self.inputs), 1.0 / self.inputs)
        self.corrections = np.tile(np.linspace(0, REACH, BUCKETS), GATES)
        # Rows are few and each takes long, so they are dealt out to more tasks than their size asks for.
        self.tasks = max(4 * spark.sparkContext.defaultParallelism, size // BLOCK_BYTES)
        self.answers = stored(spark, self.asked().repartition(self.tasks, "block").groupBy("block").applyInPandas(answered, "chunk long, block int, odds binary"),
                              "score-odds")
        for _ in range(ROUNDS):
            self.learn()

    def asked(self) -> DataFrame:
        """(chunk, block, keys, counts): the contexts of each chunk, counted if it is for training."""
        experts, block_bits = self.experts, self.block_bits

        def ask(rows: pd.DataFrame) -> pd.DataFrame:
            expert = rows["expert"].iloc[0]
            found = [np.unique(k, return_counts=True) for k in context_keys([written(t) for t in rows.sort_values("row")["body"]], experts)]
            order, ends = by_block([k for k, _ in found], block_bits)
            keys = np.concatenate([k for k, _ in found])[order]
            counts = np.concatenate([n * (expert >= 0 and (i >= experts or i == expert)) for i, (_, n) in enumerate(found)])[order].astype(np.uint32)
            spans = [(b, *s) for b, s in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if s[0] < s[1]]
            return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "block": [b for b, _, _ in spans],
                                 "keys": [keys[a:z].tobytes() for _, a, z in spans], "counts": [counts[a:z].tobytes() for _, a, z in spans]})

        return self.texts.repartition(self.tasks, "chunk").groupBy("chunk").applyInPandas(ask, "chunk long, block int, keys binary, counts binary")

    def read(self, training: bool, result, kind: str) -> DataFrame:
        """``result`` of the rows of each chunk, their sizes, and what ``read_in_order`` finds."""
        experts, block_bits, weights, corrections = self.experts, self.block_bits, self.weights, self.corrections

        def one(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("row")
            texts = [written(t) for t in rows["body"]]
            found = [np.unique(k, return_inverse=True) for k in context_keys(texts, experts)]
            order, _ = by_block([k for k, _ in found], block_bits)
            odds = np.empty((len(order), 9), np.int8)
            unpack = zstandard.ZstdDecompressor().decompress
            odds[order] = np.frombuffer(b"".join(map(unpack, answers.sort_values("block")["odds"])), np.int8).reshape(-1, 9)
            x, first = np.empty((len(found[0][1]), len(found), 8), np.int8), 0
            for i, (keys, place) in enumerate(found):
                own = odds[first + place]
                x[:, i], first = own[:, :8], first + len(keys)
            # The last context, which has the preceding word, is the longest.
            sizes = np.array([len(t) for t in texts])
            return result(rows, sizes, *read_in_order(x, own[:, 8].astype(np.int64), sizes, weights, corrections))

        of = F.col("chunk") % (MAX_EXPERTS + 1)
        wanted = of > 0 if training else of == 0
        texts, answers = (f.where(wanted).repartition(self.tasks, "chunk").groupBy("chunk") for f in (self.texts, self.answers))
        return texts.cogroup(answers).applyInPandas(one, kind)

    def learn(self) -> None:
        """Read all training texts; start from their mean adapted weights and correct by their outcomes from now on."""
        def sums(rows, sizes, scores, adapted, outcomes) -> pd.DataFrame:
            values = np.concatenate([adapted.ravel(), outcomes.ravel()])
            return pd.DataFrame({"cell": range(len(values)), "value": values})

        found = self.read(True, sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        if found.empty:
            return
        values = found.sort_values("cell")["value"].to_numpy()
        cut = GATES * (self.inputs + 1)
        adapted, (seen, right) = values[:cut].reshape(GATES, -1), values[cut:].reshape(2, -1)
        visits = adapted[:, -1:]
        self.weights = np.where(visits > 0, adapted[:, :-1] / np.maximum(visits, 1), self.weights)
        centre = np.tile(np.linspace(0, REACH, BUCKETS), GATES)
        trust = 20 / (1 + np.exp(-centre))
        self.corrections = np.clip(np.log((right + trust) / (seen - right + 20 - trust)), -REACH, REACH)

    def scores(self) -> DataFrame:
        """(row, n_bytes, score) of the texts that are not for training."""
        def scored(rows, sizes, scores, adapted, outcomes) -> pd.DataFrame:
            return pd.DataFrame({"row": rows["row"].to_numpy(), "n_bytes": sizes, "score": scores})

        return self.read(False, scored, "row long, n_bytes long, score double")


def answered(rows: pd.DataFrame) -> pd.DataFrame:
    """What all training texts foretell for the contexts that chunks ask for, within one block."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    counts = [np.frombuffer(n, np.uint32) for n in rows["counts"]]
    known = np.concatenate([k[n > 0] for k, n in zip(keys, counts, strict=True)])
    order = np.argsort(known)
    sums = np.concatenate(([0], np.cumsum(np.concatenate([n[n > 0] for n in counts])[order], dtype=np.int64)))
    known, pack = known[order], zstandard.ZstdCompressor(1).compress
    return pd.DataFrame({"chunk": rows["chunk"], "block": rows["block"],
                         "odds": [pack(foretold(k, n > 0, known, sums).tobytes()) for k, n in zip(keys, counts, strict=True)]})


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame, language: str = "lang") -> DataFrame:
    """One row for each document: doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    ``score`` is the text's log10 probability under the mixed model learned
    from ``training``, ``bits_per_byte`` the same as the bits that each byte
    of its words and ends takes, and ``base_score`` the log10 probability
    under word frequencies with half a count added to each.  ``language``
    names a column of ``training`` that parts its texts into experts; it may
    be missing, and ``docs`` needs none.  Empty and missing texts consist of
    their end.  Without training rows every word is unknown.
    """
    words = count_words(spark, training, language)
    sizes = words.groupBy("language").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "language").limit(MAX_EXPERTS).collect()
    experts = max(1, len(sizes))
    # Further languages share the last expert.
    named = F.coalesce(F.col(language).cast("string"), F.lit("")) if language in training.columns else F.lit("")
    expert = F.coalesce(*[F.when(named == r.language, i) for i, r in enumerate(sizes)], F.lit(experts - 1))
    id_type = dict(docs.dtypes)["doc_id"]
    # Stored row numbers stay as they are, whatever is computed again later.
    texts = stored(spark, docs.select("doc_id", F.lit(-1).alias("expert"), whole_text().alias("body"))
                   .unionAll(training.select(F.lit(None).cast(id_type), expert, whole_text()))
                   .withColumn("row", F.monotonically_increasing_id()), "score-texts")
    scores = Mixer(spark, texts.drop("doc_id"), experts).scores()

    known = stored(spark, words.groupBy("word").agg(F.sum("n").alias("n")), "score-known")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = known.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    place = {w: i for i, w in enumerate(common["word"])}
    spare = 0.5 * (distinct + 1)
    values = np.log10((common["n"].to_numpy(float) + 0.5) / (total + spare))

    def first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["body"]:
                found = split_words(text)
                at = [place.get(w, -1) for w in found]
                rest = [w for w, i in zip(found, at, strict=True) if i < 0]
                at = np.array([i for i in at if i >= 0], np.int64)
                rows.append((len(found), len(at), values[at].sum(), rest))
            yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "rest"])], axis=1)

    begun = stored(spark, texts.where("expert < 0").mapInPandas(
        first_pass, f"row long, doc_id {id_type}, n_tokens long, n_known long, base_score double, rest array<string>"), "score-begun")
    n = F.coalesce("n", F.lit(0))
    added = (begun.select("row", F.explode("rest").alias("word")).join(known, "word", "left").groupBy("row")
             .agg(F.sum((n > 0).cast("long")).alias("more_known"), F.sum(F.log10((n + 0.5) / F.lit(float(total + spare)))).alias("more_score")))
    return begun.join(added, "row", "left").join(scores, "row").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        "score", (-F.col("score") * F.lit(float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"))
