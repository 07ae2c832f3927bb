"""Byte-pair encoding and decoding over documents by a table of distinct words.

Merges never cross words, so a word has the same ids wherever it stands. The texts are split into words,
every distinct word is encoded once, and its ids are joined back to the places where it occurs.
Frequent words make up nearly all text; they are encoded first, and their ids go to every task in a table of
bounded size. The places of all other words are brought together by word, and then go back to their texts with
the word's ids. Which words count as frequent is judged on a sample; it decides where a word is encoded, never how.

Decoding joins ids with the vocabulary's pieces.

Words are those of the byte-level split pattern: an English contraction ending, or letters, digits or other marks
with the blank before them, or white space up to the last one before a word. A document is
split in vectorised steps, on the classes of its characters.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from pollengrid.llm.storage import free_shuffle_files
from pollengrid.llm.text import blocks, mix

VOCABULARY_FILE = "byte_bpe_50k.json"
FREQUENT_WORDS = 1 << 19  # words whose ids every task gets, at most
FREQUENT_CHARS = 32  # longer words are never among them
SAMPLE_TEXTS = 60_000  # texts that frequent words are taken from
BLOCK_BYTES = 2 << 20

_LETTER, _DIGIT, _SPACE, _MARK, _BREAK = range(5)
_FIRST_BREAK = 0x110000  # beyond Unicode: the end of a text, and from the next one on special tokens
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
_CODED = "doc_id {id_type}, text_key long, codes binary, others array<string>"


class Vocabulary:
    """Pieces, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        merges = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        pairs = np.array([[ids[a], ids[b], ids[a + b]] for a, b in merges], np.int64)
        keys = (pairs[:, 0] << 32) | pairs[:, 1]
        order = np.argsort(keys)
        self.pairs, self.ranks, self.merged = keys[order], order, pairs[:, 2]
        signs = _byte_signs()
        self.byte_ids = np.array([ids[sign] for sign in signs])
        byte_of = {sign: value for value, sign in enumerate(signs)}
        self.pieces = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for piece, i in ids.items():
            if piece not in self.special:
                self.pieces[i] = bytes(byte_of[sign] for sign in piece)
        for piece, i in self.special.items():
            self.pieces[i] = piece.encode()

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Every round merges the best-ranked neighbours of all words at once, leftmost first,
        and sets those words aside that have none left to merge."""
        words = words.cast(pa.large_string())
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ids, owner = self.byte_ids[raw], np.repeat(np.arange(len(words)), np.diff(ends))
        done = []
        while len(ids):
            pairs = (ids[:-1] << 32) | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            merges = (self.pairs[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(merges, self.ranks[at], len(self.pairs)), len(self.pairs))
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            ended = best == len(self.pairs)
            done.append((owner[ended], ids[ended]))
            chosen = (rank == best) & ~ended
            # In a row of overlapping pairs every second one merges.
            position = np.arange(len(ids))
            row = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), position, 0))
            chosen &= (position - row) % 2 == 0
            ids = np.where(chosen, self.merged[np.minimum(rank, len(self.pairs) - 1)], ids)
            stay = ~ended & ~np.append(False, chosen[:-1])
            ids, owner = ids[stay], owner[stay]
        owner, ids = (np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in (list(zip(*done)) or [(), ()]))
        order = np.argsort(owner, kind="stable")
        offsets = np.searchsorted(owner[order], np.arange(len(words) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[order].astype(np.int32)))


def _byte_signs() -> list[str]:
    """The character that stands for each byte in piece names: printable Latin-1 ones for themselves, the others
    by the characters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


@cache
def character_classes() -> np.ndarray:
    """Whether each character is a letter, a digit, white space or another mark to the tokenizer library, which parts a
    character from one before it unless both are of the same class. So words are the same whatever Unicode
    version either side knows."""
    points = np.array([*range(32), *range(33, 0xD800), *range(0xE000, _FIRST_BREAK)])
    every = "".join(map(chr, points.tolist()))
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.full(_FIRST_BREAK, _SPACE, np.uint8)
    for _, (start, stop) in split(every):
        for kind, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_MARK, "!")):
            if len(split(sample + every[start])) == 1:
                classes[points[start:stop]] = kind
    return classes


class Splitter:
    """Splits texts into words, and at special tokens."""

    def __init__(self, specials: list[str], classes: np.ndarray):
        self.specials = specials
        self.classes = np.append(classes, np.full(1 + len(specials), _BREAK, np.uint8))
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None

    def characters(self, texts: pa.Array) -> np.ndarray:
        """Code points of all texts, each closed by a break; special tokens are breaks of their own."""
        parts = []
        for text in texts.to_pylist():
            at = 0
            for found in self.special.finditer(text) if text and self.special else ():
                parts += [text[at : found.start()].encode("utf-32-le"), int(_FIRST_BREAK + 1 + self.specials.index(found[0])).to_bytes(4, "little")]
                at = found.end()
            parts += [(text or "")[at:].encode("utf-32-le"), _FIRST_BREAK.to_bytes(4, "little")]
        return np.frombuffer(b"".join(parts), np.uint32)

    def starts(self, points: np.ndarray) -> np.ndarray:
        """Where words start; each break is one too."""
        kind = self.classes[points]
        first = np.ones(len(points), bool)
        first[1:] = kind[1:] != kind[:-1]
        first |= kind == _BREAK
        # White space leaves its last character to the word after it, which takes only a blank in.
        word = (kind != _SPACE) & (kind != _BREAK)
        after_space = np.flatnonzero(word[1:] & (kind[:-1] == _SPACE))
        first[after_space] = True
        first[after_space[points[after_space] == 32] + 1] = False
        # A contraction is an apostrophe at the start of a word and the letters after it.
        marks = np.flatnonzero((points[:-1] == 39) & first[:-1] & (kind[1:] == _LETTER))
        following = np.concatenate([points[1:], np.zeros(2, np.uint32)])
        for ending in _CONTRACTIONS:
            fits = marks[np.all([following[marks + k] == ord(c) for k, c in enumerate(ending)], axis=0)]
            first[fits + 1] = False
            ends = fits + 1 + len(ending)
            first[ends[kind[ends] == _LETTER]] = True
        return np.flatnonzero(first)


def _fingerprints(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, from its characters and their places in it."""
    place = np.arange(len(points), dtype=np.uint64) - np.repeat(starts.astype(np.uint64), np.diff(np.append(starts, len(points))))
    spread = (points + (place << np.uint64(21)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    spread *= np.uint64(0xBF58476D1CE4E5B9)
    return mix(np.add.reduceat(spread ^ (spread >> np.uint64(32)), starts))


def _words(points: np.ndarray, starts: np.ndarray, which: np.ndarray) -> list[str]:
    raw, ends = points.tobytes(), np.append(starts, len(points))
    return [raw[4 * a : 4 * b].decode("utf-32-le") for a, b in zip(starts[which].tolist(), ends[which + 1].tolist())]


def _vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_documents(documents: DataFrame, vocabulary_file: str | None = None, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """(doc_id, ids) for each row of `documents` (columns doc_id and text). A null text has null ids, an
    empty one none; a special token in a text becomes its id. `vocabulary_file` is read where this is called; by
    default it is the byte-level vocabulary in the folder TOKENIZER_DIR. The ids of the `frequent_words` most
    frequent words are sent to all tasks; those of the others are joined."""
    spark = documents.sparkSession
    vocabulary = _vocabulary(vocabulary_file)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    splitter = spark.sparkContext.broadcast(Splitter(list(vocabulary.special), character_classes()))
    merges = spark.sparkContext.broadcast(vocabulary)
    frequent = _frequent_words(texts, splitter, frequent_words)
    free_shuffle_files(spark)
    frequent = spark.sparkContext.broadcast(WordTable(frequent, vocabulary))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *_code_block(part.column(1), splitter.value, frequent.value)], ["doc_id", "text_key", "codes", "others"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by word."""
        for batch in batches:
            words = pc.run_end_encode(batch.column(3))
            ids = merges.value.encode_words(words.values)
            own = ids.take(pa.array(np.repeat(np.arange(len(ids)), np.diff(np.asarray(words.run_ends), prepend=0))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], own], ["in_doc", "in_text", "nth", "own"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                yield pa.RecordBatch.from_arrays([part.column(0), frequent.value.spell(part.column(1), part.column(2))], ["doc_id", "ids"])

    coded = texts.mapInArrow(code, _CODED.format(id_type=id_type))  # made twice, which is cheaper than to store it
    places = coded.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), F.posexplode("others").alias("nth", "word"))
    encoded = places.repartition("word").sortWithinPartitions("word").mapInArrow(encode, f"in_doc {id_type}, in_text long, nth int, own array<int>")
    others = encoded.groupBy("in_doc", "in_text").agg(F.sort_array(F.collect_set(F.struct("nth", "own"))).alias("others"))
    whole = coded.drop("others").join(others, F.expr("doc_id <=> in_doc AND text_key = in_text"), "left")
    return whole.select("doc_id", "codes", "others").mapInArrow(spell, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """`encoded` with a column decoded: the pieces of its ids, joined by id with the vocabulary's pieces, whose
    number is fixed. Null ids give a null text, and bytes that are no text a replacement mark."""
    pieces = encoded.sparkSession.sparkContext.broadcast(np.array([*_vocabulary(vocabulary_file).pieces, None], object)[:-1])

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda own: None if own is None else b"".join(pieces.value[own]).decode(errors="replace"))

    return encoded.withColumn("decoded", decode("ids"))


def _frequent_words(texts: DataFrame, splitter: Broadcast, size: int) -> pa.Array:
    sample = texts.sample(min(1.0, SAMPLE_TEXTS / max(1, texts.count())), seed=1)
    counts = _word_counts(sample, splitter).where(F.length("word") <= FREQUENT_CHARS)
    return counts.orderBy(F.col("n").desc(), "word").limit(size).toArrow()["word"].combine_chunks()


def _word_counts(texts: DataFrame, splitter: Broadcast) -> DataFrame:
    """(word, n): the distinct words of `texts` and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(0), BLOCK_BYTES):
                points = splitter.value.characters(batch.column(0).slice(start, stop - start))
                starts = splitter.value.starts(points)
                words = np.flatnonzero(points[starts] < _FIRST_BREAK)
                _, which, times = np.unique(_fingerprints(points, starts)[words], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(_words(points, starts, words[which]), pa.string()), pa.array(times, pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordTable:
    """The ids of frequent words and special tokens. Each has a code, smaller the more frequent it is; code 0 stands for
    any other word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        raw = [w.encode("utf-32-le") for w in words.to_pylist()]
        ids, special_ids = vocabulary.encode_words(words), list(vocabulary.special.values())
        self.bounds = np.concatenate([[0], ids.offsets.to_numpy(), len(ids.values) + 1 + np.arange(len(special_ids))])
        self.ids = np.concatenate([ids.values.to_numpy(), special_ids]).astype(np.int32)
        self.first_special = len(raw) + 1
        starts = np.cumsum([0, *(len(r) // 4 for r in raw)])[:-1]
        keys = _fingerprints(np.frombuffer(b"".join(raw), np.uint32), starts) if raw else np.zeros(0, np.uint64)
        self.codes = np.append(np.argsort(keys) + 1, 0).astype(np.uint32)
        self.keys = np.append(np.sort(keys), np.uint64((1 << 64) - 1))
        self.shift = np.uint64(64 - max(1, len(raw).bit_length()))
        self.near = np.searchsorted(self.keys[:-1], np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift)

    def codes_of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Keys are spread evenly, so each is a few steps from where its highest bits lead."""
        at = self.near[fingerprints >> self.shift]
        behind = np.flatnonzero(self.keys[at] < fingerprints)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < fingerprints[behind]]
        return np.where(self.keys[at] == fingerprints, self.codes[at], 0).astype(np.uint32)

    def spell(self, coded: pa.Array, others: pa.Array) -> pa.Array:
        """Lists of ids from codes and the ids of the other words in order."""
        rows = [np.frombuffer(zlib.decompress(c) if c else b"", np.uint8).reshape(4, -1) for c in coded.to_pylist()]
        starts = np.concatenate([[0], np.cumsum([c.shape[1] for c in rows])])
        codes = np.concatenate([c.T.ravel() for c in rows]).view(np.uint32).astype(np.int64)
        own = others.flatten().field("own")
        lengths, begin = np.diff(self.bounds)[codes], self.bounds[codes]
        gaps = np.flatnonzero(codes == 0)
        lengths[gaps] = np.asarray(pc.list_value_length(own))
        begin[gaps] = len(self.ids) + own.offsets.to_numpy()[:-1] - (own.offsets[0].as_py() if len(own) else 0)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.concatenate([self.ids, own.flatten().to_numpy()]) if len(gaps) else self.ids
        ids = source[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[starts].astype(np.int32), mask=np.append(np.asarray(coded.is_null()), False)), pa.array(ids))


def _code_block(texts: pa.Array, splitter: Splitter, frequent: WordTable) -> list[pa.Array]:
    """For each text: a key of its content, the codes of its words, and the words of code 0. Codes are numbers of four bytes; all first
    bytes come first, then all second ones and so on, and are packed."""
    points = splitter.characters(texts)
    starts = splitter.starts(points)
    prints, heads = _fingerprints(points, starts), points[starts].astype(np.int64)
    codes = np.where(heads > _FIRST_BREAK, heads - _FIRST_BREAK - 1 + frequent.first_special, frequent.codes_of(prints)).astype(np.uint32)
    ends = np.flatnonzero(heads == _FIRST_BREAK)
    first = np.concatenate([[0], ends[:-1] + 1])
    nth = np.arange(len(prints)) - np.repeat(first, ends + 1 - first)
    text_keys = np.add.reduceat(mix(prints + nth.astype(np.uint64)), first)
    others = np.flatnonzero((codes == 0) & (heads != _FIRST_BREAK))
    planes = codes.view(np.uint8).reshape(-1, 4)
    coded = [zlib.compress(planes[a:b].T.tobytes(), 1) if known else None for a, b, known in zip(first.tolist(), ends.tolist(), texts.is_valid().to_pylist())]
    return [
        pa.array(text_keys.view(np.int64)),
        pa.array(coded, pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(others, np.append(first, len(prints))).astype(np.int32)), pa.array(_words(points, starts, others), pa.string())),
    ]
