"""How common words or shingles are over a whole corpus, in a table of fixed size.

Fingerprints fall into BUCKETS buckets by their lowest bits, and each bucket counts every
occurrence in every document. The table has the same size for any corpus, so it can
be sent to all tasks. A rare item that shares a bucket with others looks slightly more
common than it is; an item far more common than the rest of its bucket always shows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pollengrid.llm.text import blocks

BUCKETS = 1 << 18
_PART = 1 << 12  # buckets sent in one row


def bucket_of(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints & np.uint64(BUCKETS - 1)).astype(np.int64)


def bucket_counts(texts: DataFrame, fingerprints: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Occurrences per bucket over `texts` (one string column). `fingerprints` turns a
    block of texts into an array of 64-bit fingerprints."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            column = batch.column(0)
            for start, stop in blocks(column):
                total += np.bincount(bucket_of(fingerprints(column.slice(start, stop - start))), minlength=BUCKETS)
        if total.any():
            yield _rows({part: total[part * _PART : (part + 1) * _PART] for part in range(BUCKETS // _PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield _rows(sums)

    schema = "part int, counts binary"
    partial = texts.mapInArrow(count, schema)
    rows = partial.repartition(BUCKETS // _PART, "part").mapInArrow(add, schema).collect()
    result = np.zeros(BUCKETS, np.int64)
    for part, counts in rows:
        result[part * _PART : (part + 1) * _PART] += np.frombuffer(counts, np.int64)
    return result


def _rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()), pa.array([c.tobytes() for c in parts.values()], pa.binary())], ["part", "counts"]
    )
