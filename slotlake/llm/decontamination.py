"""Benchmark text inside training documents, found by winnowing.

Both sides hash their five-word grams and keep the smallest hash of every
window of them.  Two texts that share ten words in a row share a whole
window of hashes, hence its smallest, so no shared span is missed.
Documents with a common fingerprint are then compared window by window on
the words themselves.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm.text import content_digest, stored, whole_text

SPAN_WORDS = 10
GRAM_WORDS = 5
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str = "text") -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased."""
    whole = whole_text(text)
    # Where every character is one byte, the built-in lower() changes A-Z alone.
    lower = F.when(F.char_length(whole) == F.octet_length(whole), F.lower(whole)).otherwise(F.translate(whole, UPPER, LOWER))
    return F.array_remove(F.split(lower, NOT_A_WORD), "")


def runs(items: Column, size: int, made: Callable[[Column, Column], Column], kind: str) -> Column:
    """``made(first place, run)`` for every run of ``size`` items; none if there are fewer."""
    places = F.sequence(F.lit(1), F.size(items) - size + 1)
    return (F.when(F.size(items) >= size, F.transform(places, lambda i: made(i, F.slice(items, i, size))))
            .otherwise(F.array().cast(f"array<{kind}>")))


def with_fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Add ``prints``: the winnowed hashes of ``words``, and all hashes of runs as long as short items."""
    gram_hash = lambda i, run: F.xxhash64(run)
    grams = texts.withColumn("grams", runs(F.col("words"), GRAM_WORDS, gram_hash, "bigint"))
    kept = runs(F.col("grams"), SPAN_WORDS - GRAM_WORDS + 1, lambda i, run: F.array_min(run), "bigint")
    whole = [runs(F.col("words"), n, gram_hash, "bigint") for n in short]
    return grams.withColumn("prints", F.array_distinct(F.concat(kept, *whole))).drop("grams")


def windows(texts: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """(key, place, size, span) for every run of ``sizes`` words, spelled out."""
    spelled = [runs(F.col("words"), n, lambda i, run, n=n: F.struct(
        i.alias("place"), F.lit(n).alias("size"), F.concat_ws(" ", run).alias("span")),
        "struct<place:int,size:int,span:string>") for n in sizes]
    return texts.select(key, F.explode(F.concat(*spelled)).alias("run")).select(key, "run.*")


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document: doc_id, content, n_words, n_hit, n_items, items, contaminated.

    A window is ten words in a row of a benchmark item, or the whole of a
    shorter item.  ``n_hit`` counts the document's words that lie in any
    occurrence of a window, and ``items`` lists the items concerned, sorted
    as strings.  Missing texts have no words, and an item without words
    matches nothing; one without an id marks words but isn't listed.
    Repeated rows and ids return as often as they come, and equal texts
    have equal results.
    """
    items = stored(spark, benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of().alias("words"))
                   .where(F.size("words") > 0), "benchmark-words")
    short = sorted(r[0] for r in items.where(F.size("words") < SPAN_WORDS).select(F.size("words")).distinct().collect())
    sizes = [SPAN_WORDS, *short]
    # A short item's only window is the whole of it; longer items have none of that size.
    length = F.least(F.size("words"), F.lit(SPAN_WORDS))
    of_items = reduce(DataFrame.unionByName, [windows(items.where(length == n), "item_id", [n]) for n in sizes])

    read = stored(spark, with_fingerprints(
        docs.select("doc_id", content_digest().alias("content"), words_of().alias("words")), short)
        .select("doc_id", "content", F.size("words").cast("long").alias("n_words"), "prints"), "document-prints")
    wanted = with_fingerprints(items, short).select(F.explode("prints").alias("print")).distinct()
    suspects = (read.select("content", F.explode("prints").alias("print"))
                .join(wanted, "print", "left_semi").select("content").distinct())

    texts = (docs.select(content_digest().alias("content"), F.col("text"))
             .join(suspects, "content", "left_semi").dropDuplicates(["content"])
             .select("content", words_of().alias("words")))
    spans = of_items.select("span").distinct()
    hits = stored(spark, windows(texts, "content", sizes).join(spans, "span", "left_semi"), "benchmark-hits")
    covered = (hits.select("content", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("word"))
               .distinct().groupBy("content").agg(F.count(F.lit(1)).alias("n_hit")))
    named = (hits.select("content", "span").distinct().join(of_items.select("span", "item_id").distinct(), "span")
             .select("content", "item_id").distinct()
             .groupBy("content").agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    found = covered.join(named, "content", "left")
    none = F.array().cast("array<string>")
    return (read.drop("prints").join(found, "content", "left")
            .select("doc_id", "content", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"))
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item."""
    found = find_contamination(spark, docs, benchmark).where("contaminated").select(
        F.col("content").alias("contaminated_content")).distinct()
    return docs.join(found, content_digest() == found["contaminated_content"], "left_anti")
