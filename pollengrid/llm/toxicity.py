"""Toxicity scores from a learned lexicon with tolerance for misspellings.

The lexicon holds the words that labelled toxic texts use far more often than others, counted by
distinct contexts so that copies of one text count once. It is kept as a trie. A Levenshtein
automaton for each word of a text runs along the trie and accepts terms within one edit.

Each match is weighed by the window of text around it: quotation marks on both sides or a
reporting verb just before make it a quotation, which counts apart from abuse. A logistic model
of the four sums (exact or misspelled, quoted or not) gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.labelled import labelled_sample
from pollengrid.llm.storage import stored
from pollengrid.llm.text import blocks, flat_bytes, word_bounds, word_hashes

SAMPLE_ROWS = 12_000
MAX_TERMS = 5000
MIN_FUZZY = 5  # letters of the shortest term that is also found misspelled
WINDOW = 60  # bytes on either side of a match
THRESHOLD = 0.3
QUOTES = (b'"', "“".encode(), "”".encode(), "„".encode(), "«".encode(), "»".encode())
REPORTING = (b"said", b"says", b"wrote", b"writes", b"called", b"quote", b"quoted", b"the word", b"the term")
PRIOR = np.array([-3.0, 2.0, 0.5, 1.0, 0.2])  # what the logistic model believes before it sees data


class Lexicon:
    """Terms with weights, as a trie."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.trie: dict = {}
        self.halves: dict[int, tuple[set[str], set[str]]] = {}
        for term in weights:
            if len(term) < MIN_FUZZY:
                continue
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            half = len(term) // 2
            heads, tails = self.halves.setdefault(len(term), (set(), set()))
            heads.add(term[:half])
            tails.add(term[half:])

    def match(self, word: str) -> tuple[float, bool] | None:
        """The weight of the term that `word` stands for, and whether it is misspelled."""
        if word in self.weights:
            return self.weights[word], False
        # One edit leaves one half of the term as it is.
        if any(word[: n // 2] in heads or word[-(n - n // 2) :] in tails for n, (heads, tails) in self.halves.items() if abs(n - len(word)) <= 1):
            near = self._within_one_edit(word)
            if near:
                return max(self.weights[t] for t in near), True
        return None

    def _within_one_edit(self, word: str) -> list[str]:
        """Terms that the word's Levenshtein automaton accepts. A state is the row of edit
        distances between the letters read so far and each start of the word."""
        found, stack = [], [(self.trie, tuple(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            for letter, below in node.items():
                if not letter:
                    if row[-1] <= 1:
                        found.append(below)
                    continue
                state = [row[0] + 1]
                for k, own in enumerate(word):
                    state.append(min(state[-1] + 1, row[k + 1] + 1, row[k] + (own != letter)))
                if min(state) <= 1:
                    stack.append((below, tuple(state)))
        return found


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Terms from a sample (text, label): words whose share of toxic contexts is too large to be chance."""
    words = F.expr(r"regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\\x{80}-\\x{10FFFF}]+', 0)")
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.get("words", i - 1).alias("before")))
    contexts = sample.select("label", words.alias("words")).select("label", F.explode(pairs).alias("pair")).select("label", "pair.*").distinct()
    counted = contexts.groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    counted = stored(counted, "terms")
    terms, total, toxic = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    usual = min(max((toxic + 1) / (total + 2), 1e-6), 0.5)
    share, odds = F.col("toxic") / F.col("n"), (F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)
    # Chernoff's bound on seeing such a share by chance, for all terms together.
    surprise = F.col("n") * (share * F.log(share / usual) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    found = counted.where((F.length("term") >= 3) & (share > 0.5) & (surprise > float(np.log(20.0 * max(terms, 1)))))
    rows = found.select("term", F.log(odds * (1 - usual) / usual).alias("weight")).orderBy(F.desc("weight"), "term").limit(MAX_TERMS).collect()
    return Lexicon({r["term"]: r["weight"] for r in rows})


def _is_quoted(flat: bytes, start: int, end: int, low: int, high: int) -> bool:
    before, after = flat[max(low, start - WINDOW) : start], flat[end : min(high, end + WINDOW)]
    return any(q in before for q in QUOTES) and any(q in after for q in QUOTES) or any(v in before[-24:] for v in REPORTING)


def _features(texts: pa.Array, lexicon: Lexicon, known: dict[int, tuple[float, bool]], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four sums of each text. `known` and `seen` remember words between blocks."""
    flat, bounds = flat_bytes(texts)
    starts, ends = word_bounds(flat, True)
    hashes = word_hashes(flat, starts, ends)
    sums = np.zeros((len(texts), 4))
    unique, first = np.unique(hashes, return_index=True)
    fresh = ~np.isin(unique, seen, assume_unique=True)
    content = flat.tobytes()
    for key, at in zip(unique[fresh].tolist(), first[fresh].tolist()):
        hit = lexicon.match(content[starts[at] : ends[at]].decode(errors="replace"))
        if hit:
            known[key] = hit
    for at in np.flatnonzero(np.isin(hashes, np.fromiter(known, np.uint64, len(known)))).tolist() if known else ():
        row = int(np.searchsorted(bounds, starts[at], side="right")) - 1
        weight, misspelled = known[int(hashes[at])]
        quoted = _is_quoted(content, int(starts[at]), int(ends[at]), int(bounds[row]), int(bounds[row + 1]))
        sums[row, 2 * misspelled + quoted] += weight
    return np.log1p(sums), unique[fresh]


def _feature_blocks(column: pa.Array, lexicon: Lexicon, known: dict, seen: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    for start, stop in blocks(column):
        if len(seen[0]) > 1 << 21:
            seen[0] = seen[0][:0]
        features, fresh = _features(column.slice(start, stop - start), lexicon, known, seen[0])
        seen[0] = np.concatenate([seen[0], fresh])
        yield start, stop, features


def train_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> tuple[Lexicon, np.ndarray]:
    """The lexicon and the logistic model's weights, from `toxic` (0 or 1) of at most `sample_rows`
    labelled documents. Without labelled documents the lexicon is empty and every text scores low."""
    sample = stored(labelled_sample(documents, labels, "toxic", held_out, sample_rows), "labelled")
    lexicon = learn_lexicon(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = {}, [np.zeros(0, np.uint64)]
        for batch in batches:
            for start, stop, found in _feature_blocks(batch.column(0), lexicon, known, seen):
                yield pa.RecordBatch.from_arrays([*(pa.array(found[:, k].copy()) for k in range(4)), batch.column(1).slice(start, stop - start)], [*"abcd", "label"])

    rows = sample.mapInArrow(measure, "a double, b double, c double, d double, label int").toArrow()
    table = np.array([np.asarray(c.combine_chunks()) if rows.num_rows else [] for c in rows.columns], np.float64).T
    table = table[np.lexsort(table.T)]
    return lexicon, _fit_logistic(np.c_[np.ones(len(table)), table[:, :4]], table[:, 4])


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method on the log loss, with a pull towards PRIOR."""
    weights, pull = PRIOR.copy(), np.diag([0.1, 1.0, 1.0, 1.0, 1.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - y) + pull @ (weights - PRIOR)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + pull, slope)
        weights = weights - np.clip(step, -2, 2)
    return weights


def score_toxicity(documents: DataFrame, model: tuple[Lexicon, np.ndarray]) -> DataFrame:
    """(doc_id, score, predicted, abuse, quoted): score is the probability that a text is toxic, predicted
    is 1 from 0.3 on, abuse and quoted are the log weights of its exact matches. One row per row of
    `documents` (columns doc_id and text), whole texts; a null text is an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = shared.value
        known, seen = {}, [np.zeros(0, np.uint64)]
        for batch in batches:
            for start, stop, found in _feature_blocks(batch.column(1), lexicon, known, seen):
                chance = 1 / (1 + np.exp(-np.clip(weights[0] + found @ weights[1:], -50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(chance), pa.array((chance >= THRESHOLD).astype(np.int32)), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())],
                    ["doc_id", "score", "predicted", "abuse", "quoted"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {id_type}, score double, predicted int, abuse double, quoted double")
