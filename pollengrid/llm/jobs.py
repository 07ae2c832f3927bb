"""Ready-to-run jobs over the tables `documents`, `pages`, `embeddings`, `benchmark` and `labels`
of a folder: (spark, tables_folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid.llm import bpe_codec
from pollengrid.llm.decontaminate import find_leaks
from pollengrid.llm.html_text import extract_pages
from pollengrid.llm.language_model import score_texts
from pollengrid.llm.line_dedup import dedup_lines
from pollengrid.llm.ngram_join import similar_documents
from pollengrid.llm.quality import score_quality, train_quality
from pollengrid.llm.sentencepiece_codec import decode_documents, encode_documents
from pollengrid.llm.toxicity import score_toxicity, train_toxicity
from pollengrid.llm.vector_dedup import similar_vectors
from pollengrid.sources.session import read_table


def fold(parts: int) -> Column:
    """Held-out rows: those whose id falls in part 2 of `parts`; rows without an id don't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, exact or edited, and where."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's component of near copies by its four-word shingles."""
    return similar_documents(read_table(spark, sf_dir, "documents"), shingle_words=4, percent=85)


def sentencepiece_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text again."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, keep_text=True)
    return decode_documents(encoded).select("doc_id", "ids", "n_tokens", F.col("decoded").eqNullSafe(F.col("text")).alias("is_exact"))


def embedding_near_dups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's near-duplicate links and component."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of every document by the context-tree and the word count model."""
    return score_texts(read_table(spark, sf_dir, "documents"), fold(7))


def deduped_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_toxicity(documents, read_table(spark, sf_dir, "labels"), fold(4))
    scored = score_toxicity(documents, model).withColumn("held_out", fold(4))
    first = ["doc_id", "held_out", "score", "predicted"]
    return scored.select(*first, *(c for c in scored.columns if c not in first))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    network = train_quality(documents, read_table(spark, sf_dir, "labels"), fold(4))
    return score_quality(documents, network).select("doc_id", fold(4).alias("held_out"), "score", "predicted")


def bpe_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and the digest of the text that they decode to."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = bpe_codec.decode_documents(bpe_codec.encode_documents(documents))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
