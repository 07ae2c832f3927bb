"""Vectorised text kernels for Arrow batches: whole batches of documents become flat
NumPy arrays of bytes, words and shingle fingerprints, so no step loops over words.

Words are runs of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return; A-Z are lower-cased and everything else is left as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # documents are handled in blocks of about this many bytes
END = 10  # line feed: closes each document in a block; never part of a word

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_MARKS = _SPACES.copy()  # anything in ASCII but letters and digits
_MARKS[[c for c in range(128) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of `texts` (start, stop) that hold about `size` bytes each; a longer
    text is a range of its own."""
    ends = np.frombuffer(_large(texts).buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
        stop = min(len(texts), max(stop, start + 1))
        yield start, stop
        start = stop


def _large(texts: pa.Array) -> pa.Array:
    return texts if pa.types.is_large_string(texts.type) else texts.cast(pa.large_string())


def flat_bytes(texts: pa.Array, pad: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each after `pad` END bytes and closed by one more, A-Z lower-cased;
    and where each document starts (after its padding), with the total length last.
    A null text is an empty one."""
    texts = _large(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    raw = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    sizes = np.diff(ends)
    if texts.null_count:
        sizes = np.where(np.asarray(texts.is_valid()), sizes, 0)
    starts = np.concatenate([[0], np.cumsum(sizes + pad + 1)])
    out = np.full(starts[-1], END, np.uint8)
    for at, source, n in zip((starts[:-1] + pad).tolist(), ends[:-1].tolist(), sizes.tolist()):
        out[at : at + n] = raw[source : source + n]
    return _LOWER[out], np.append(starts[:-1] + pad, starts[-1])


def in_words(flat: np.ndarray, marks_part: bool = False) -> np.ndarray:
    """Whether each byte is part of a word."""
    return ~(_MARKS if marks_part else _SPACES)[flat]


def word_bounds(flat: np.ndarray, marks_part: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word of a flat byte array. With `marks_part`, ASCII
    punctuation parts words just as blanks do."""
    inside = in_words(flat, marks_part)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    if len(edges) % 2:
        edges = np.append(edges, len(flat))
    return edges[::2], edges[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _powers.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + (1 << 16))
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        have = _powers[0] = (np.multiply.accumulate(up), np.multiply.accumulate(down))
    return have


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word: equal words have equal fingerprints in every
    block, and different words differ but for a chance of about 2^-64 a pair."""
    up, down = _power_tables(len(flat) + 1)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[flat] * up[: len(flat)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words_of(texts: pa.Array, marks_part: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of `texts` in order, and the offsets that split them by
    document (one more than there are documents)."""
    flat, bounds = flat_bytes(texts)
    starts, ends = word_bounds(flat, marks_part)
    return word_hashes(flat, starts, ends), np.searchsorted(starts, bounds)


def shingles_of(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of `size` words within a document, and offsets by
    document. A document of fewer words has its whole sequence as one shingle; one
    without words has none."""
    counts = np.diff(offsets)
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate([[0], np.cumsum(out_counts)])
    begin = np.repeat(offsets[:-1] - out_offsets[:-1], out_counts) + np.arange(out_offsets[-1])
    room = np.repeat(offsets[1:], out_counts) - begin
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(begin), np.uint64)
    for k in range(size):
        total = (total + np.where(room > k, padded[begin + k], np.uint64(0))) * _BASE + np.uint64(k + 1)
    return mix(total), out_offsets
