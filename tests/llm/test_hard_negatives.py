"""Hard-negative mining against scores of all pairs. All vectors here are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollengrid.llm import hard_negatives as mining

VECTORS = "vec_id long, label int, embedding array<float>"


def brute_force(rows, scale=256):
    usable = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(scale * x) for x in vector]))
    found = set()
    for a, (label, anchor) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in usable.items() if i != a and len(v) == len(anchor))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("size", [3, 12])
def test_finds_the_hardest(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "SLAB_ROWS", 150)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6, size))
    rows = [(k, int(rng.integers(0, 4)), (centres[k % 6] + 0.3 * rng.normal(size=size)).astype(np.float32).tolist()) for k in range(500)]
    rows += [(500 + k, k % 2, rows[10][2]) for k in range(30)]  # ties
    rows += [(600, 1, None), (601, None, rows[0][2]), (602, 1, [None] * size), (603, 1, [float("nan")] * size), (604, 1, []), (610, 1, [1.0, 2.0]), (None, 1, rows[0][2])]
    found = mining.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == brute_force(rows)


def test_large_components_stay_exact(spark):
    rows = [(k, k % 2, [3.0e6 + k, 1.0 + k, -2.0e6]) for k in range(40)]
    found = mining.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()} == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(10, 1, [1.0], 5), (11, 1, [1.0], 5), (12, 2, [1.0], 5)], VECTORS + ", slab int")
    assert [tuple(r)[:4] for r in mining.hard_negatives(rows, F.col("vec_id") == 10).collect()] == [(10, 11, 1, 12)]
    assert mining.hard_negatives(rows.limit(0), F.col("vec_id") == 10).collect() == []
