"""Scores texts with a byte-level context-tree model and with a smoothed word count model.

Both learn from the rows marked as training rows, all of them. A text is its words joined
by single blanks, A-Z lower-cased, then one end mark; both models score exactly that.

Word and context counts come from one distributed count. The tree keeps every context that
training meets; its subtrees are weighed where Spark brings their contexts together (see
`context_tree`). What every task must know is bounded whatever the corpus: only the most
frequent contexts and words are sent out. The scores and counts of all others are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.context_tree import DEPTH, NEAR, ByteModel, GramScores, climb, context_tables, descend, grams_of, parents, weigh_level
from pollengrid.llm.storage import stored
from pollengrid.llm.text import END, blocks, flat_bytes, in_words, word_bounds, word_hashes

SHARED_GRAMS = 1 << 21  # the scores of at most this many grams are sent to all tasks
WORD_SHARE = 1 << 22  # words are sent to all tasks from 1 in this many training words on, so at most this many are
END_WORD = 0  # stands for the end mark among word fingerprints
_FLUSH = 2 << 20  # distinct keys that a task counts before it passes them on
_SUBTREE = (1 << 8 * (NEAR + 1)) - 1  # the bytes before a gram's last one that tell its subtree


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The byte sequences that the tree model reads, each after DEPTH end marks; where each
    begins, with the total length last; fingerprints of all words; and the offsets that
    split them by document."""
    flat, bounds = flat_bytes(column, DEPTH)
    starts, ends = word_bounds(flat)
    words, offsets = word_hashes(flat, starts, ends).view(np.int64), np.searchsorted(starts, bounds)
    with_words = np.diff(offsets) > 0
    keep = in_words(flat)
    flat[ends] = 32
    flat[ends[offsets[1:][with_words] - 1]] = END
    keep[ends] = True
    closing = np.append(bounds[1:-1] - DEPTH, len(flat)) - 1
    keep[closing[~with_words]] = True
    for k in range(1, DEPTH + 1):
        keep[bounds[:-1] - k] = True
    sizes = np.add.reduceat(keep, bounds[:-1] - DEPTH, dtype=np.int64)
    return flat[keep], np.concatenate([[0], np.cumsum(sizes)]), words, offsets


def _document_grams(sequence: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grams that end at each scored byte, and the offsets that split them by document."""
    grams = grams_of(sequence)
    keep = np.ones(len(grams), bool)
    for k in range(DEPTH):
        keep[begins[1:-1] - DEPTH + k] = False
    return grams[keep], begins - DEPTH * np.arange(len(begins))


class _Counts:
    """Adds up occurrences by key with bounded memory."""

    def __init__(self) -> None:
        self.keys, self.times, self.pending = [], [], 0

    def add(self, keys: np.ndarray, weight: int = 1) -> None:
        unique, times = np.unique(keys, return_counts=True)
        self.keys.append(unique)
        self.times.append(times * weight)
        self.pending += len(unique)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, where = np.unique(np.concatenate(self.keys), return_inverse=True)
        times = np.bincount(where, np.concatenate(self.times)).astype(np.int64)
        self.keys, self.times, self.pending = [keys], [times], len(keys)
        return keys, times


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often training rows hold each word and gram. Grams of held-out rows are listed too, since they need a score."""
    counts = {"gram": _Counts(), "word": _Counts()}

    def rows(kind: str) -> pa.RecordBatch:
        keys, times = counts[kind].merged()
        counts[kind] = _Counts()
        return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(kind == "word"), len(keys)), pa.array(keys), pa.array(times)], ["is_word", "key", "n"])

    parts = ((batch.filter(pc.equal(batch.column(0), held_out)).column(1), held_out) for batch in batches for held_out in (False, True))
    for texts, held_out in parts:
        for start, stop in blocks(texts):
            sequence, begins, words, offsets = _sequence(texts.slice(start, stop - start))
            counts["gram"].add(_document_grams(sequence, begins)[0], int(not held_out))
            if not held_out:
                counts["word"].add(np.concatenate([words, np.full(len(offsets) - 1, END_WORD)]))
            for kind, own in counts.items():
                if own.pending > 2 * _FLUSH:
                    own.merged()
                if own.pending > _FLUSH:
                    yield rows(kind)
    for kind, own in counts.items():
        if own.keys:
            yield rows(kind)


def _table(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a table of bounded size, sorted by key."""
    arrow = df.toArrow()
    keys, values = (arrow.column(k).combine_chunks().to_numpy(zero_copy_only=False) for k in (0, 1))
    order = np.argsort(keys)
    return keys[order], values[order]


def _subtrees(batches: Iterator[pa.RecordBatch], size: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts, about `size` at a time, from rows that are sorted by subtree. No subtree is split."""
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= size:
            grams, counts = (np.concatenate([old, *(b.column(k) for b in waiting)]) for k, old in enumerate((grams, counts)))
            waiting = []
            subtree = grams >> 8 & _SUBTREE
            cut = int(np.flatnonzero(subtree != subtree[-1])[-1]) + 1 if subtree[0] != subtree[-1] else 0
            if cut:
                yield grams[:cut], counts[:cut]
                grams, counts = grams[cut:], counts[cut:]
    grams, counts = (np.concatenate([old, *(b.column(k) for b in waiting)]) for k, old in enumerate((grams, counts)))
    if len(grams):
        yield grams, counts


def score_grams(gram_counts: DataFrame) -> DataFrame:
    """The tree model's log10 probability of every gram's last byte (columns key, n, score), from the counts of grams
    in training (columns key, n). Grams with a count of 0 are only scored."""
    spark = gram_counts.sparkSession
    far = range(NEAR + 1, DEPTH + 1)
    subtree = F.shiftright("key", 8).bitwiseAND(_SUBTREE)
    by_subtree = gram_counts.select("key", "n").repartition(subtree).sortWithinPartitions(subtree)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _subtrees(batches):
            tables = context_tables(grams, counts, far)
            for level in range(8):
                levels, _, weighted = climb(tables, level, far[0])
                node, where = np.unique(parents(levels[0][0], far[0], level), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(level), len(node)), pa.array(node), pa.array(np.bincount(where, weighted, len(node)))], ["level", "node", "below"])

    trained = gram_counts.where("n > 0")
    below = stored(by_subtree.where("n > 0").mapInArrow(sums, "level long, node long, below double").groupBy("level", "node").agg(F.sum("below").alias("below")), "contexts")
    # There are at most 65,536 contexts of two bytes, so the tree's upper part has a bounded size.
    near_tables = context_tables(*_table(trained.groupBy(F.col("key").bitwiseAND(_SUBTREE)).agg(F.sum("n"))), range(NEAR + 1))
    near = []
    for level in range(8):
        beyond = _table(below.where(F.col("level") == level).select("node", "below"))[1]
        levels, own_weight, _ = climb(near_tables, level, beyond=beyond)
        near.append(descend(levels, own_weight, level))
    upper = spark.sparkContext.broadcast(near)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _subtrees(batches):
            learned = counts > 0
            tables = context_tables(grams[learned], counts[learned], far)
            model = ByteModel([result + weigh_level(tables, level, far[0], above) for level, (result, above) in enumerate(upper.value)], tables[-1][0])
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts), pa.array(model.score(grams))], ["key", "n", "score"])

    return stored(by_subtree.mapInArrow(score, "key long, n long, score double"), "gram-scores")


def _shared_from(scores: DataFrame) -> int:
    """The least magnitude (see `_magnitude`) of counts from which on at most SHARED_GRAMS grams are left."""
    sizes = sorted(scores.groupBy(_magnitude().alias("size")).count().collect(), reverse=True)  # a few hundred rows
    total, least = 0, 1 << 10
    for size, count in sizes:
        total += count
        if total > SHARED_GRAMS:
            break
        least = size
    return least


def _magnitude() -> Column:
    return F.floor(8 * F.log2(F.col("n") + 1))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of `documents` (columns doc_id and text are read): doc_id, held_out,
    n_tokens (words and the end mark), n_known (tokens seen in training), train_tokens,
    base_score and score. Rows for which `held_out` is true are only scored; all others
    are also learned from.

    base_score sums log10((c + 1) / (N + V + 1)) over the tokens, where c is a token's count
    among the N training tokens, of which V are distinct. score is the tree model's log10
    probability of the text. A null text is an empty one, which has its end mark only."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    counts = stored(texts.select("held_out", "text").mapInArrow(_count, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n")), "counts")
    word_counts, gram_counts = counts.where("is_word").select("key", "n"), counts.where("NOT is_word").select("key", "n")
    n_train, distinct, n_ends = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.expr(f"if(key = {END_WORD}, n, 0)")), F.lit(0))).first()
    frequent = max(1, n_train // WORD_SHARE)
    gram_scores = score_grams(gram_counts)
    is_shared = _magnitude() >= _shared_from(gram_scores)
    shared = spark.sparkContext.broadcast((GramScores(*_table(gram_scores.where(is_shared).select("key", "score"))), *_table(word_counts.where(F.col("n") >= frequent))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known, times = shared.value
        logs = np.log10(times + 1.0)
        for batch in batches:
            for start, stop in blocks(batch.column(3)):
                part = batch.slice(start, stop - start)
                sequence, begins, words, offsets = _sequence(part.column(3))
                grams, at = _document_grams(sequence, begins)
                owner = np.repeat(np.arange(len(part)), np.diff(offsets))
                found, where = np.zeros(len(words), bool), np.searchsorted(known, words)
                inside = where < len(known)
                found[inside] = known[where[inside]] == words[inside]
                by_document = lambda rows, weights=None: np.bincount(owner[rows], weights, len(part))
                ends = np.concatenate([[0], np.cumsum(by_document(~found))]).astype(np.int32)
                byte_scores, unscored = scores.find(grams)
                columns = {
                    "n_tokens": pa.array(np.diff(offsets) + 1),
                    "known": pa.array(by_document(found)),
                    "logs": pa.array(by_document(found, logs[where[found]]).astype(np.float64)),
                    "score": pa.array(np.add.reduceat(byte_scores, at[:-1])),
                    "rare": pa.ListArray.from_arrays(ends, words[~found]),
                    "rare_grams": pa.ListArray.from_arrays(np.searchsorted(unscored, at).astype(np.int32), grams[unscored]),
                }
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns.values()], ["doc_id", "held_out", "row", *columns])

    # Rows are numbered once and written, so the two uses below agree.
    numbered = texts.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(numbered.mapInArrow(score, f"doc_id {id_type}, held_out boolean, row long, n_tokens long, known long, logs double, score double, rare array<long>, rare_grams array<long>"), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(word_counts.where(F.col("n") < frequent), "key")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known"))
    )
    rare_grams = (
        scored.select("row", F.explode("rare_grams").alias("key"))
        .join(gram_scores.where(~is_shared).select("key", F.col("score").alias("gram_score")), "key")
        .groupBy("row")
        .agg(F.sum("gram_score").alias("rare_score"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(n_ends + 1.0))
    return scored.join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(n_ends > 0)).cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_train + distinct + 1.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
