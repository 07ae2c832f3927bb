"""SentencePiece encoding and decoding over documents.

Encoding finds the segmentation into vocabulary pieces with the highest sum of piece scores.
An Aho-Corasick automaton over the pieces reads the text once; at each position it reports
every piece that ends there (following its output links), and each relaxes the best
score known for that position.

No piece holds a blank after another character, so a text is cut before its blanks and every
distinct chunk of a batch is segmented once.

Any text comes back unchanged from its ids: blanks become the vocabulary's blank mark, one
mark is put in front, and characters that no piece covers (and blank marks in the text
itself) are spelled in byte pieces.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.text import blocks

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BYTE_PENALTY = 10.0  # how much worse than the worst piece a spelled-out byte is


class Vocabulary:
    """Pieces, scores and byte pieces of a model; builds its automaton on first use in a process."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte pieces, so it can't spell every text")
        plain = (i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
        self.pieces = {i: model.id_to_piece(i) for i in plain}
        self.scores = {i: model.get_score(i) for i in self.pieces}
        self.single = {p for p in self.pieces.values() if len(p) == 1}
        self.byte_score = min(self.scores.values()) - BYTE_PENALTY
        self.joined = any(BLANK in p.lstrip(BLANK) for p in self.pieces.values())

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def __getattr__(self, name: str):
        if name != "automaton":
            raise AttributeError(name)
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), self.scores[i], i))
        self.automaton.make_automaton()
        return self.automaton

    def spell(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]

    def _spell_gap(self, chunk: str, at: int, best: list, back: list) -> None:
        spelled = best[at] + self.byte_score * len(chunk[at].encode())
        if spelled > best[at + 1]:
            best[at + 1], back[at + 1] = spelled, (1, -1)

    def encode(self, chunk: str) -> list[int]:
        """Ids of the best segmentation of `chunk`, in which blanks are already marks.
        Of equal scores, the one with the longer last piece wins."""
        size = len(chunk)
        best, back = [0.0] + [-np.inf] * size, [(0, -1)] * (size + 1)
        # Spelling loses to any piece, so only characters that are no piece are spelled.
        gaps = deque(() if self.single.issuperset(chunk) else (k for k, c in enumerate(chunk) if c not in self.single))
        for last, (length, score, piece) in self.automaton.iter(chunk):
            while gaps and gaps[0] <= last - length:
                self._spell_gap(chunk, gaps.popleft(), best, back)
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (length, piece)
        for gap in gaps:
            self._spell_gap(chunk, gap, best, back)
        ids, end = [], size
        while end:
            length, piece = back[end]
            ids.extend([piece] if piece >= 0 else reversed(self.spell(chunk[end - 1])))
            end -= length
        return ids[::-1]

    def encode_text(self, text: str) -> list[int]:
        """Ids of any text; an empty one has none."""
        ids = []
        for k, part in enumerate(text.split(BLANK) if text else []):
            ids += self.spell(BLANK) if k else []
            ids += self.encode((BLANK if not k else "") + part.replace(" ", BLANK))
        return ids

    @cache
    def piece_bytes(self) -> np.ndarray:
        """What each id stands for in a text."""
        out = np.full(max([*self.pieces, *self.byte_ids.values()]) + 1, b"", object)
        for i, piece in self.pieces.items():
            out[i] = piece.replace(BLANK, " ").encode()
        for value, i in self.byte_ids.items():
            out[i] = bytes([value])
        return out


def _vocabulary(model_file: str | None) -> Vocabulary:
    return Vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_documents(documents: DataFrame, model_file: str | None = None, keep_text: bool = False) -> DataFrame:
    """(doc_id, ids, n_tokens) for each row of `documents` (columns doc_id and text), and its text with
    `keep_text`. A null text has null ids and no tokens; an empty one has no ids. `model_file` is read
    where this is called; by default it is the piece model in the folder TOKENIZER_DIR."""
    shared = documents.sparkSession.sparkContext.broadcast(_vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        known: dict[str, bytes] = {}  # ids of words met so far
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                if len(known) > 1 << 19:
                    known.clear()
                texts = [part.column(1)] if keep_text else []
                yield pa.RecordBatch.from_arrays([part.column(0), _encode_block(part.column(1), vocabulary, known), *texts], ["doc_id", "ids", "text"][: 2 + keep_text])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids array<int>" + ", text string" * keep_text
    encoded = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)
    return encoded.withColumn("n_tokens", F.coalesce(F.size("ids"), F.lit(0)))


def _encode_block(texts: pa.Array, vocabulary: Vocabulary, known: dict[str, bytes]) -> pa.Array:
    whole = vocabulary.joined
    words = pa.array([[t] if t else [] for t in texts.to_pylist()], pa.list_(pa.string())) if whole else pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = words.flatten().dictionary_encode()
    codes, offsets = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
    pieces = []
    for word in coded.dictionary.to_pylist():
        ids = known.get(word)
        if ids is None:
            ids = known[word] = array("i", vocabulary.encode_text(word) if whole else _encode_word(word, vocabulary)).tobytes()
        pieces.append(ids)
    sizes = np.array([len(p) for p in pieces], np.int64) // 4
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.frombuffer(b"".join(pieces), np.int32)
    lengths = sizes[codes]
    empty = np.asarray(pc.equal(pc.fill_null(texts, ""), ""))
    lengths[offsets[:-1][empty & (np.diff(offsets) > 0)]] = 0
    ends = np.concatenate([[0], np.cumsum(lengths)])
    ids = flat[np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
    bounds = pa.array(ends[offsets].astype(np.int32), mask=np.append(np.asarray(texts.is_null()), False))
    return pa.ListArray.from_arrays(bounds, ids)


def _encode_word(word: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of a blank and the word after it."""
    first, *rest = word.split(BLANK)
    ids = vocabulary.encode(BLANK + first)
    for part in rest:
        ids += vocabulary.spell(BLANK) + vocabulary.encode(part)
    return ids


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """`encoded` with a column decoded: the texts that `encode_documents` was given. Null ids give a null
    text, control ids nothing, and bytes that are no text a replacement mark."""
    shared = encoded.sparkSession.sparkContext.broadcast(_vocabulary(model_file))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        spelled = shared.value.piece_bytes()
        return ids.map(lambda own: None if own is None else b"".join(spelled[own])[1:].decode(errors="replace"))

    return encoded.withColumn("decoded", decode("ids"))
