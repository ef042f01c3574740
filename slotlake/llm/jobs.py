"""The text operators applied to a folder of Parquet tables.

Every job takes a session and the folder, reads the whole table it is meant
for and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm import (
    conversations, credentials, decontamination, filter_audit, mixing, quality, repeats, scoring, simhash, token_alignment, token_counts,
    toxicity)
from slotlake.llm.text import content_digest, id_remainder, small_batches
from slotlake.session import new_run_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                          cache_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, and whether they exceed 4,096.

    ``cache_dir`` keeps counts from one run to the next; without it the run
    has a cache of its own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(
        spark, table(spark, source_dir, "documents").select("doc_id", "text"),
        f"{folder}/piece_bpe_32k.model", cache_dir or new_run_dir(spark, "token-counts"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with sources weighing 1, 2, 3 in turn."""
    return mixing.mix_sources(spark, table(spark, source_dir, "documents")).drop("source")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of every document, and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(spark, table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _classified(docs: DataFrame, held_out, score) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = id_remainder("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    return _classified(docs, held_out, quality.quality_score(model))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from three quarters of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    model = toxicity.fit_toxicity(spark, docs, labels.where(~held_out))
    return _classified(docs, held_out, toxicity.toxicity_score(model))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and a digest of which items."""
    found = decontamination.find_contamination(
        spark, table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    named = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", named.alias("items_sha256"), "contaminated")


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training text of every conversation that no longer one starts with."""
    return conversations.render_conversations(table(spark, source_dir, "conversations"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    docs = table(spark, source_dir, "documents")
    cut = repeats.remove_repeats(spark, docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return docs.select("doc_id", content_digest().alias("content")).join(cut, "content").drop("content")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document, learned from four fifths of them, beside that by word frequencies."""
    docs = table(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 1
    found = scoring.score_texts(spark, docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source at every step of every order."""
    return filter_audit.audit_filters(spark, table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found, _ = token_alignment.align_tokenizers(spark, table(spark, source_dir, "documents"),
                                                f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in every document, with the weaker parts of credentials that stand together."""
    found = credentials.find_credentials(table(spark, source_dir, "documents"))
    counts = [F.size(credentials.of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.BASE]
    base = F.sha2(credentials.written_spans(credentials.of_kinds(*credentials.BASE)).cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), credentials.written_spans().alias("spans"))
