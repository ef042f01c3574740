"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.text import whole_text


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, body, label) of at most ``most`` labelled documents, chosen by a hash of their ids.

    Rows without an id or a label of 0 or 1 don't take part.  As the ids are
    bounded, they travel to the documents and no text moves.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64(F.lit(11), "doc_id"), "doc_id", "label").limit(most))
    texts = docs.select("doc_id", whole_text().alias("body"))
    return texts.join(F.broadcast(chosen), "doc_id")
