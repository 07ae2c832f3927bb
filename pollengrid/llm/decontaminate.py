"""Benchmark decontamination: finds passages of training documents that copy a test item.

Rare word trigrams of the items are seeds. A trigram is rare unless two of its words are
among the most common of the corpus. Each item's rarest trigrams are seeds in any case, so items in
plain words are found too. A document's runs of text around seed hits become
passages, passages and items meet in a join on the seeds they share, and a Smith-Waterman
alignment of their words scores each pair. It finds a copy inside other text, with words
replaced, left out or added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.key_filter import KeyFilter
from pollengrid.llm.rarity import bucket_counts, bucket_of
from pollengrid.llm.storage import stored
from pollengrid.llm.text import blocks, mix, words_of
from pollengrid.operators.joins import lookup_join

SEED_WORDS = 3
COMMON_SHARE = 1000  # a word is common if it makes up more than 1 in this many words,
COMMON_TIMES = 100  # and occurs more often than this
LEAST_SEEDS = 8  # an item's rarest trigrams that are seeds however common their words are
MATCH, MISMATCH, GAP = 2, -1, -1


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, end_word) for each document (columns doc_id, text)
    and test item (columns item_id, text) where a passage aligns with the item: the best
    one, with its first and last word. A word is a run of letters and digits, A-Z lower-cased.

    similarity is the alignment's score over that of an exact copy: 1 for a copy, and lower by
    1.5 / words for each replaced word. Items of fewer than three words can't be told from
    chance and match nothing, nor do null texts. Repeated rows give one result."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = bucket_counts(texts.select("text"), lambda column: words_of(column, True)[0])
    common_from = max(counts.sum() / COMMON_SHARE, COMMON_TIMES)
    times = spark.sparkContext.broadcast(counts)

    def trigrams(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all trigrams within documents, and their fingerprints."""
        if len(words) < SEED_WORDS:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = np.ones(len(words) - SEED_WORDS + 1, bool)
        for k in range(1, SEED_WORDS):
            ends = offsets[1:-1] - k
            inside[ends[(ends >= 0) & (ends < len(inside))]] = False
        at = np.flatnonzero(inside)
        return at, mix(words[at] + mix(words[at + 1] + mix(words[at + 2]))).view(np.int64)

    def seeds(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the trigrams of items that are seeds, and their fingerprints."""
        at, found = trigrams(words, offsets)
        if not len(at):
            return at, found
        each = times.value[bucket_of(words)][at[:, None] + np.arange(SEED_WORDS)]
        owner = np.searchsorted(offsets, at, side="right") - 1
        order = np.lexsort((np.log1p(each).sum(axis=1), owner))
        rank = np.empty(len(at), np.int64)
        rank[order] = np.arange(len(at)) - np.searchsorted(owner, owner)
        chosen = ((each > common_from).sum(axis=1) < 2) | (rank < LEAST_SEEDS)
        return at[chosen], found[chosen]

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = words_of(batch.column(1), True)
            at, found = seeds(words, offsets)
            split = np.searchsorted(at, offsets).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets.astype(np.int32), words.view(np.int64)), pa.ListArray.from_arrays(split, found)], ["item_id", "words", "seeds"]
            )

    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    items = stored(items.mapInArrow(item_words, f"item_id {item_type}, words array<long>, seeds array<long>"), "items").where(F.size("words") >= SEED_WORDS)
    longest = items.agg(F.coalesce(F.max(F.size("words")), F.lit(0))).first()[0]
    seed_keys = items.select(F.explode("seeds").alias("key")).distinct()
    wanted = spark.sparkContext.broadcast([KeyFilter(seed_keys, 256, skip_bits) for skip_bits in (0, 32)])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                words, offsets = words_of(part.column(1), True)
                at, found = trigrams(words, offsets)
                for seed_filter in wanted.value:
                    hit = seed_filter.may_have(found)
                    at, found = at[hit], found[hit]
                if not len(at):
                    continue
                owner = np.searchsorted(offsets, at, side="right") - 1
                new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] - at[:-1] > longest)]))
                last = np.append(new[1:], len(at)) - 1
                begin = np.maximum(at[new] - longest, offsets[owner[new]])
                end = np.minimum(at[last] + SEED_WORDS + longest, offsets[owner[new] + 1])
                inside = pa.array([words[a:b].view(np.int64) for a, b in zip(begin, end)], pa.list_(pa.int64()))
                seeds_inside = pa.ListArray.from_arrays(np.append(new, len(at)).astype(np.int32), found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner[new])), pa.array(begin - offsets[owner[new]]), inside, seeds_inside], ["doc_id", "begin", "passage", "seeds"]
                )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for begin, passage, item in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                text, wanted_words = passage.values.to_numpy(), item.values.to_numpy()
                # No alignment scores more than a match for each word of the item that the passage has.
                may_match = np.isin(wanted_words, text).mean() >= min_similarity
                score, first, last = local_alignment(text, wanted_words) if may_match else (0, 0, 0)
                out.append((score / (MATCH * len(item)), begin + first, begin + last))
            similarity, first, last = (np.array([row[k] for row in out]) for k in range(3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similarity, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["doc_id", "item_id", "similarity", "start_word", "end_word"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    found = stored(texts.where("text IS NOT NULL").mapInArrow(passages, f"doc_id {doc_type}, begin long, passage array<long>, seeds array<long>"), "passages")
    found = found.withColumn("passage_key", F.xxhash64("doc_id", "begin", "passage"))
    pairs = (
        lookup_join(
            found.select("passage_key", F.explode(F.array_distinct("seeds")).alias("seed")),
            items.select("item_id", F.explode(F.array_distinct("seeds")).alias("seed")),
            ["seed"],
        )
        .select("passage_key", "item_id")
        .distinct()
    )
    meeting = pairs.join(found, "passage_key").join(items.select("item_id", F.col("words").alias("item")), "item_id")
    scored = meeting.select("doc_id", "item_id", "begin", "passage", "item").mapInArrow(align, f"doc_id {doc_type}, item_id {item_type}, similarity double, start_word long, end_word long")
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("early"), "end_word")).alias("best")
    scored = scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(best)
    return scored.select("doc_id", "item_id", "best.similarity", (-F.col("best.early")).alias("start_word"), "best.end_word")


def local_alignment(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best score of any run of `text` against any run of `item`, and
    the run's first word and the one after its last."""
    steps = np.arange(len(item) + 1)
    above, above_start = np.zeros(len(item) + 1, np.int64), np.zeros(len(item) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(text):
        diagonal = above[:-1] + np.where(item == word, MATCH, MISMATCH)
        score, start = np.zeros_like(above), np.full_like(above, row + 1)
        down = above[1:] + GAP
        score[1:] = np.maximum(0, np.maximum(diagonal, down))
        fresh = above[:-1] == 0
        start[1:] = np.where(score[1:] == 0, row + 1, np.where(diagonal >= down, np.where(fresh, row, above_start[:-1]), above_start[1:]))
        # Gaps along the item: the best earlier cell less its distance.
        reach = score - GAP * steps
        source = np.maximum.accumulate(np.where(reach == np.maximum.accumulate(reach), steps, 0))
        along = reach[source] + GAP * steps
        start = np.where(along > score, start[source], start)
        score = np.maximum(score, along)
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(start[top]), row + 1)
        above, above_start = score, start
    return best
