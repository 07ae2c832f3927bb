"""Prepares training documents: drops low-quality texts, repeated lines, near copies and
benchmark leaks, then encodes what is left.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's docs. All but the last return the columns of `documents`.

docs needs doc_id and text; its other columns pass through whatever they are called. Stages work row by row or by doc_id, so
rows that repeat a doc_id stay or go together, and rows without a doc_id only go for what they say themselves. An empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid.llm.decontaminate import find_leaks
from pollengrid.llm.jobs import fold
from pollengrid.llm.line_dedup import dedup_lines
from pollengrid.llm.ngram_join import similar_documents
from pollengrid.llm.quality import score_quality, train_quality
from pollengrid.llm.sentencepiece_codec import encode_documents
from pollengrid.llm.storage import stored
from pollengrid.sources.session import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and `rest`, which holds all other columns, so that none is taken for one that an operator adds."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(rest or [F.lit(True).alias("_")])).alias("rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labelled ones. A null text is judged as an empty one."""
    network = train_quality(docs, read_table(spark, sf_dir, "labels"), fold(4))
    return _unpacked(score_quality(_packed(docs), network).where("predicted = 1"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those that this leaves without any text go, those that had none
    stay. A column n_chars is brought up to date."""
    clean = dedup_lines(_packed(docs), keep=("doc_id", "text", "rest")).where("n_removed = 0 OR trim(text) <> ''")
    clean = _unpacked(clean, docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Rows without an id or a text stay."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item. Rows without an id or a text stay."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the documents as SentencePiece ids."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
