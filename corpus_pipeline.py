"""Clean a corpus and mix it for training, stage by stage.

Each stage takes the documents its predecessor kept, and what it decides
holds for those after it.  Stages are stored as Parquet in between, so a
lost executor never sets the work back by more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm import decontamination, mixing, quality, repeats, simhash
from slotlake.llm.text import content_digest, small_batches, stored

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the labelled ones, finds good enough."""
    small_batches(spark)
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model) >= LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return simhash.keep_first(spark, docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that other places repeat; documents left without text go."""
    small_batches(spark)
    cut = repeats.without_repeats(spark, docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.where(F.length(F.trim("text")) > 0)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold nothing of the benchmark."""
    return decontamination.remove_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many copies of each; sources weigh 1, 2, 3 in turn.

    A column ``copies`` that the documents bring along is replaced; further
    columns stay as they are.
    """
    keyed = docs.select("doc_id", "text", "source", content_digest().alias("content"))
    mixed = mixing.mix_sources(spark, keyed, keys=("doc_id", "content")).where("copies > 0")
    # Rows alike in id and text share their copies.
    shares = mixed.groupBy(F.col("doc_id").alias("_mixed_id"), F.col("content").alias("_mixed_content")).agg(F.sum("copies").alias("_copies"))
    kept = docs.drop("copies")
    return (kept.withColumn("_content", content_digest()).dropDuplicates(["doc_id", "_content"])
            .join(shares, F.col("doc_id").eqNullSafe(F.col("_mixed_id")) & (F.col("_content") == F.col("_mixed_content")))
            .select(*kept.columns, F.col("_copies").alias("copies")))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("repeated passages", unrepeated_text),
    ("benchmark decontamination", clean_documents),
    ("source mixture", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of the training mix with their number of copies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
