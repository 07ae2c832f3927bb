"""Mines hard negatives: vectors of another label that score nearly as high with an anchor as its positives do.

The vectors are cut into slabs, and each slab is packed into an R-tree by sort-tile-recursive: sorted by one
coordinate and cut into tiles, which are sorted by the next one, until a tile is a leaf. The box around a node
gives an interval for each coordinate, and so for the inner product of an anchor with anything inside. A
best-first queue opens the box with the highest bound; boxes outside the wanted scores are passed over, and the
search ends once all others are strictly below the last hit that counts.

Blocks of anchors meet every slab, so no task holds more than one slab and one block. Every slab gives its
best few hits, and the best of those are kept for each anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.llm.storage import stored

SLAB_ROWS = 8192
ANCHOR_ROWS = 2048  # anchors in one block
LEAF_ROWS, FAN = 64, 8
_VECTOR = "vec_id long, label long, is_anchor boolean, size int, point array<double>"


def hard_negatives(
    vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of `vectors` (columns vec_id,
    label and embedding) for which `anchors` is true.

    Scores are inner products of vectors whose components x are taken as floor(scale * x). An anchor's positives are
    the `n_positives` other vectors of its label with the highest scores. The negatives of a positive are the `n_negatives`
    highest-scoring vectors of other labels that score no higher than the positive and at least `percent` percent
    of its score. Ties go to the smaller vec_id; fewer are returned where there are fewer.

    Rows without a vec_id, label or vector, or with a null or non-finite component, take no part; of a repeated
    vec_id one row counts; vectors of different lengths never meet. A score beyond 64 bits is an error."""
    spark = vectors.sparkSession
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), anchors.alias("is_anchor"))
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    point = F.transform("row.embedding", lambda x: F.expr("0D") + x * scale)
    rows = rows.select("vec_id", "row.label", "row.is_anchor", F.size("row.embedding").alias("size"), point.alias("point"))
    rows = stored(rows, "points")
    slabs = max(1, -(-rows.count() // SLAB_ROWS))
    index = rows.repartitionByRange(slabs, "size", F.get("point", F.lit(0)), "vec_id").mapInArrow(_floor, _VECTOR)
    index = stored(index.withColumn("slab", F.spark_partition_id()), "slabs")
    asked = stored(index.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "size", "point"), "anchors")
    turns = max(1, -(-asked.count() // ANCHOR_ROWS))

    def meet(asked: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """Every block of `asked` with every slab."""
        keys = ["slab", "size", "turn"]
        left = index.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).groupBy(*keys)
        turn = F.pmod(F.xxhash64("anchor_id"), F.lit(turns)).cast("int")
        right = asked.withColumn("turn", turn).withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1)))).groupBy(*keys)
        return left.cogroup(right).applyInPandas(search, schema)

    def best(hits: DataFrame, of: list[str], found: str, score: str, size: int) -> DataFrame:
        first = Window.partitionBy(*of).orderBy(F.col(score).desc(), found)
        return hits.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= size)

    def search_positives(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, tree in _searches(data, asked):
            allowed = tree.labels == anchor.label
            allowed &= tree.ids != anchor.anchor_id
            found += [(anchor.anchor_id, i, s) for s, i in tree.best(allowed, n_positives)]
        return _frame(found, 3)

    def search_negatives(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, tree in _searches(data, asked):
            allowed = tree.labels != anchor.label
            for positive in anchor.positives:
                score = positive["positive_score"]
                hits = tree.best(allowed, n_negatives, -(-percent * score // 100), score)
                found += [(anchor.anchor_id, positive["positive_id"], score, i, s) for s, i in hits]
        return _frame(found, 5)

    positives = best(meet(asked, search_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_id", "positive_score", n_positives)
    positives = stored(positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    negatives = best(meet(asked.join(positives, "anchor_id"), search_negatives, schema), ["anchor_id", "positive_id"], "negative_id", "negative_score", n_negatives)
    return negatives.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = batch.column("point")
        whole = pa.ListArray.from_arrays(points.offsets, np.floor(points.values.to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], whole], batch.schema.names)


def _frame(rows: list[tuple], width: int) -> pd.DataFrame:
    return pd.DataFrame([[int(x) for x in row] for row in rows], columns=range(width), dtype="int64")


def _searches(data: pd.DataFrame, asked: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with the tree, ready to search for it."""
    if not len(data) or not len(asked):
        return
    points, anchors = np.stack(data["point"]), np.stack(asked["point"])
    if 100 * points.shape[1] * np.abs(points).max() * np.abs(anchors).max() >= 2.0**53:  # too large for exact doubles
        points, anchors = (np.array([[int(x) for x in row] for row in m], object) for m in (points, anchors))
    tree = RTree(points, data["vec_id"].to_numpy(), data["label"].to_numpy())
    for start in range(0, len(asked), 256):
        part = anchors[start : start + 256]
        bounds = tree.bounds(part)
        for k, anchor in enumerate(asked[start : start + 256].itertuples()):
            tree.aim(part[k], bounds[0][k], bounds[1][k])
            yield anchor, tree


class RTree:
    """Boxes of boxes around at most LEAF_ROWS points; node 0 is the first leaf and the last node the root."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        spread = points.max(axis=0) - points.min(axis=0)
        order = _tiles(points, np.arange(len(points)), np.argsort(-spread, kind="stable").tolist())
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        starts = np.arange(0, len(points), LEAF_ROWS)
        low, high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)
        self.leaves, self.children, lows, highs, first = len(starts), {}, [low], [high], 0
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN)
            for k, start in enumerate(starts.tolist()):
                self.children[first + len(low) + k] = range(first + start, first + min(start + FAN, len(low)))
            first += len(low)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each anchor with anything in each node's box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def aim(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
        self.anchor, self.least, self.most, self.scored = anchor, least.tolist(), most.tolist(), {}

    def _scores(self, leaf: int) -> np.ndarray:
        if leaf not in self.scored:
            self.scored[leaf] = self.points[leaf * LEAF_ROWS : (leaf + 1) * LEAF_ROWS] @ self.anchor
        return self.scored[leaf]

    def best(self, allowed: np.ndarray, size: int, low: int | None = None, high: int | None = None) -> list[tuple[int, int]]:
        """The first `size` allowed points with scores from `low` to `high`, as (score, id): higher scores first, then smaller ids."""
        hits, root = [], len(self.most) - 1  # hits: (-score, id)
        queue = [(-self.most[root], root)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(hits) == size and bound > hits[-1][0]:
                break
            if node >= self.leaves:
                for child in self.children[node]:
                    if (low is None or self.most[child] >= low) and (high is None or self.least[child] <= high):
                        heapq.heappush(queue, (-self.most[child], child))
                continue
            scores, at = self._scores(node), node * LEAF_ROWS
            fits = allowed[at : at + len(scores)]
            if low is not None:
                fits = fits & (scores >= low) & (scores <= high)
            if len(hits) == size:
                fits = fits & (scores >= -hits[-1][0])
            new = np.flatnonzero(fits)
            if len(new):
                hits = sorted(hits + list(zip((-scores[new]).tolist(), self.ids[at + new].tolist())))[:size]
        return [(-s, i) for s, i in hits]


def _tiles(points: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """`rows` in the order of their leaves: cut into tiles along the first axis, and each tile along the others."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not axes:
        return rows
    tiles = int(np.ceil(leaves ** (1 / len(axes))))
    tile_rows = LEAF_ROWS * -(-leaves // tiles)
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    return np.concatenate([_tiles(points, rows[k : k + tile_rows], axes[1:]) for k in range(0, len(rows), tile_rows)])
