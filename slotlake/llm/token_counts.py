"""Token counts of documents, kept in a cache keyed by content.

Encoding is the dear step, so a text is encoded once for each tokenizer
version: contents whose digest the cache already holds are looked up, each
remaining distinct content is encoded once, and its count is appended.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.text import content_digest, whole_text

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
# Word counts an encoder remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# A run of blanks belongs to the word after it.
BLANKS_AND_WORD = re.compile("[ ▁]*[^ ▁]+|[ ▁]+$")


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """The tokenizer file's bytes, read on the driver and sent along with the tasks."""
    rows = spark.read.format("binaryFile").load(path).select("content").collect()
    return bytes(rows[0].content)


def tokenizer_version(path: str, model: bytes) -> str:
    """Digest of the vocabulary and of the library release that applies it."""
    library = "tokenizers" if path.endswith(".json") else "sentencepiece"
    return hashlib.sha256(model + f"{library} {version(library)}".encode()).hexdigest()


def json_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """Counts by a sentencepiece model.

    When the model keeps blanks as they are and no piece has a blank after
    another character, no merge crosses the start of a run of blanks: a
    text's count is then the sum over its words, and each word is encoded
    once.  Any other model encodes whole texts.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor()
    pieces.LoadFromSerializedProto(model)

    def whole(texts: list[str]) -> list[int]:
        return [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    crosses = any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(len(pieces)))
    keeps_blanks = (pieces.encode("  a   b ", out_type=str) and
                    "".join(pieces.encode("  a   b ", out_type=str)) == "▁▁▁a▁▁▁b▁")
    if crosses or not keeps_blanks:
        return whole
    # The encoder puts one blank before what it is given.  With that blank
    # written out every word has one to give up, and a lone one is a piece.
    known = {" ": 1, "▁": 1}

    def by_word(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known.update({" ": 1, "▁": 1})
        split = [BLANKS_AND_WORD.findall(f" {text}") if text else [] for text in texts]
        new = [w for w in set().union(*split) if w not in known]
        known.update(zip(new, whole([w[1:] for w in new]), strict=True))
        return [sum(map(known.__getitem__, words)) for words in split]

    return by_word


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, cache_dir: str,
                 text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` without its text, plus ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``n_tokens`` is what the tokenizer's library gives for the whole text,
    with no begin, end or other added special token; a missing text counts
    as empty.  Every row returns once, repeated rows too, and an empty table
    gives an empty result.  Columns of ``docs`` named like an added one are
    replaced.  ``cache_dir`` is a Parquet folder on shared storage; it may
    be new.  Two runs that append the same content leave equal rows, which
    reading merges.
    """
    model = read_tokenizer(spark, tokenizer_path)
    tokenizer = tokenizer_version(tokenizer_path, model)
    make_counter = json_counter if tokenizer_path.endswith(".json") else piece_counter
    # An empty append makes the folder readable on its first use.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        return (rows.where(F.col("tokenizer") == tokenizer)
                .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = make_counter(model)
        for batch in batches:
            yield pd.DataFrame({"tokenizer": tokenizer, "content": batch["content"],
                                "n_tokens": count(batch["body"].tolist())})

    # Copies merge before the shuffle, so a content that fills a third of
    # the table arrives as one row from each task.
    contents = (docs.select(content_digest(text).alias("content"), whole_text(text).alias("body"))
                .dropDuplicates(["content"]))
    misses = contents.join(cached().select("content"), "content", "left_anti")
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit", "content")]
    sized = docs.select(*kept, F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
                        content_digest(text).alias("content"))
    return (sized.join(cached(), "content", "left").drop("content")
            .withColumn("over_limit", F.col("n_tokens") > limit))
