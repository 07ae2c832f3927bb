"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """(text, label) of at most `rows` labelled documents for which `held_out` (of doc_id) is
    false. Which ones depends on a hash of their ids only, so a rerun takes the same. Rows without
    an id, a label or a text are passed over; of repeated labels one counts."""
    chosen = labels.where(f"doc_id IS NOT NULL AND `{label}` IS NOT NULL").where(~held_out).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")  # `rows` bounds what is sent
