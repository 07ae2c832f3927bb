"""Near-duplicate search over embeddings with a flat, robust-pruned neighbour graph.

Vectors are spread over cells around centroids, each into its few nearest cells, so cells
overlap; large cells are split into parts of bounded size. Every part links each vector to
near ones that lie in different directions (robust pruning), and the lists that a vector gets in its cells are
united. Each vector then searches its own cell: greedily from the medoids that are nearest,
then onwards from all that lie within range until no new one turns up. Every hit is verified
by its exact cosine. The share of true links found is audited against brute force, and
the overlap is widened until it suffices; if the widest one doesn't, the search fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.components import connected_components
from pollengrid.llm.storage import stored

SAMPLE_ROWS = 16_384  # vectors that centroids are fitted on
CELL_ROWS = 1024  # vectors a cell should hold
PART_ROWS = 4096  # vectors that one task indexes
QUERY_ROWS = 4096  # searches in one task
AUDIT_ROWS = 1024  # vectors whose links are also found by brute force
FEW_LINKS = 16  # vectors with more links than this are audited apart
MIN_RECALL = 0.95
DEGREE, CANDIDATES, MEDOIDS, BEAM = 24, 48, 64, 12
_UNIT = "vec_id long, size int, unit array<double>"


def similar_vectors(embeddings: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `embeddings` (columns vec_id and
    embedding): how many other vectors have a cosine of at least `min_cosine` with it, the smallest vec_id
    reachable by such links (its own included), and whether that is its own.

    Vectors that are null, zero or empty, or hold null or non-finite values, link with nothing, and
    vectors link only with others of their length. Of a repeated vec_id one vector counts."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("unit"))
    usable = "vec_id IS NOT NULL AND size(unit) > 0 AND NOT exists(unit, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')) AND exists(unit, x -> x <> 0)"
    units = stored(rows.where(usable).groupBy("vec_id").agg(F.min("unit").alias("unit")).mapInArrow(_normalise, _UNIT), "vectors")
    overlap = 3
    while True:
        counts, links = _search(units, min_cosine, overlap)
        recall = _recall(units, counts, min_cosine)
        if recall >= MIN_RECALL:
            break
        if overlap > 24:
            raise RuntimeError(f"only {recall:.0%} of the links between vectors were found with {overlap} cells for each vector")
        overlap *= 2
    found = counts.join(connected_components(links).withColumnRenamed("id", "vec_id"), "vec_id", "left")
    result = rows.select("vec_id").join(found, "vec_id", "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for row in batch.column(1):
            x = row.values.to_numpy()
            x = x / np.abs(x).max()
            units.append(x / np.sqrt(x @ x))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(u) for u in units], pa.int32()), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "size", "unit"])


def _centroids(units: DataFrame) -> dict[int, np.ndarray]:
    """Cell centres for each vector length: k-means on a bounded sample of the vectors."""
    sizes = {r["size"]: r["count"] for r in units.groupBy("size").count().collect()}
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    out = {}
    for size, rows in sizes.items():
        mask = np.asarray(sample["size"]) == size
        points = _matrix(sample["unit"].combine_chunks().filter(pa.array(mask))) if mask.any() else np.zeros((1, size))
        cells = max(1, min(len(points) // 4, rows // CELL_ROWS))
        centres = points[:cells].copy()
        for _ in range(6):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            length = np.sqrt((sums**2).sum(axis=1, keepdims=True))
            centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        out[size] = centres
    return out


def _search(units: DataFrame, min_cosine: float, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Link counts by vector, and enough links (a, b) to connect all that are linked."""
    spark = units.sparkSession
    centres = spark.sparkContext.broadcast(_centroids(units))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column(1)):
                part = batch.filter(pa.array(np.asarray(batch.column(1)) == size))
                closeness = _matrix(part.column(2)) @ centres.value[int(size)].T
                near = np.argsort(-closeness, axis=1, kind="stable")[:, :overlap]
                taken = part.take(pa.array(np.repeat(np.arange(len(part)), near.shape[1])))
                is_home = np.tile(np.arange(near.shape[1]) == 0, len(part))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(near.ravel().astype(np.int32)), pa.array(is_home)], ["vec_id", "size", "unit", "cell", "is_home"])

    placed = stored(units.mapInArrow(place, _UNIT + ", cell int, is_home boolean"), "cells")
    sizes = placed.groupBy("size", "cell").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"), F.ceil(F.sum(F.col("is_home").cast("int")) / QUERY_ROWS).alias("turns"))
    placed = placed.join(F.broadcast(sizes), ["size", "cell"])  # at most a quarter of the sample's size
    members = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

    listed = members.groupBy("size", "cell", "part").applyInPandas(_graph, "vec_id long, near array<long>")
    united = listed.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    indexed = members.join(united, "vec_id").withColumn("turn", F.explode(F.expr("sequence(1L, greatest(turns, 1L))")))
    queries = placed.where("is_home").withColumn("turn", F.pmod(F.xxhash64("vec_id", F.lit(1)), "turns") + 1).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _range_search(data, asked, min_cosine)

    keys = ["size", "cell", "part", "turn"]
    found = (
        indexed.select(*keys, "vec_id", "unit", "near").groupBy(*keys)
        .cogroup(queries.select(*(F.col(c).alias(c) for c in [*keys, "vec_id", "unit"])).groupBy(*keys))
        .applyInPandas(search, "vec_id long, n_links long, root long")
    )
    found = stored(found, "vector-links")
    counts = found.where("n_links IS NOT NULL").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return counts, found.where("root IS NOT NULL").select(F.col("vec_id").alias("a"), F.col("root").alias("b"))


def _graph(data: pd.DataFrame) -> pd.DataFrame:
    """Robust-pruned neighbour lists within one part: of the nearest candidates, one is dropped if a
    kept one is clearly nearer to it than the vector itself is."""
    ids, points = data["vec_id"].to_numpy(), np.stack(data["unit"])
    width, near = min(CANDIDATES, len(ids) - 1), []
    for start in range(0, len(ids) if width > 0 else 0, 256):
        rows = np.arange(start, min(start + 256, len(ids)))
        closeness = points[rows] @ points.T
        closeness[np.arange(len(rows)), rows] = -np.inf
        some = np.argpartition(-closeness, width - 1, axis=1)[:, :width]
        some = np.take_along_axis(some, np.argsort(-np.take_along_axis(closeness, some, 1), axis=1), 1)
        away = 1 - np.take_along_axis(closeness, some, 1)
        between = 1 - points[some] @ points[some].transpose(0, 2, 1)
        alive, kept = np.ones(some.shape, bool), np.zeros(some.shape, bool)
        for k in range(width):
            take = alive[:, k] & (kept.sum(axis=1) < DEGREE)
            kept[:, k] = take
            alive &= ~(take[:, None] & (1.2 * between[:, k] <= away))
        near.extend(ids[some[i][kept[i]]] for i in range(len(rows)))
    return pd.DataFrame({"vec_id": ids, "near": near or [np.zeros(0, np.int64)] * len(ids)})


def _medoids(points: np.ndarray) -> np.ndarray:
    """Rows that together lie near all others: each next one is the row farthest from those chosen."""
    chosen = [int((points @ points.mean(axis=0)).argmax())]
    closest = points @ points[chosen[0]]
    while len(chosen) < min(MEDOIDS, len(points)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, points @ points[chosen[-1]])
    return np.array(chosen)


def _range_search(data: pd.DataFrame, asked: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector asked for, its number of links in `data`; and for each linked vector
    one that its links lead to here."""
    if not len(data) or not len(asked):
        return pd.DataFrame({"vec_id": [], "n_links": [], "root": []}).astype("Int64")
    data = data.sort_values("vec_id")
    ids, points = data["vec_id"].to_numpy(), np.stack(data["unit"])
    sources = np.repeat(np.arange(len(ids)), data["near"].map(len))
    targets = np.concatenate(data["near"].to_list()).astype(np.int64) if len(sources) else np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(ids, targets), len(ids) - 1)
    inside = ids[at] == targets
    edges = np.unique(np.r_[np.c_[sources[inside], at[inside]], np.c_[at[inside], sources[inside]]], axis=0)
    bounds, ends = np.searchsorted(edges[:, 0], np.arange(len(ids) + 1)), edges[:, 1]
    lists = [ends[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    medoids = _medoids(points)
    root = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = root[x]
        return x

    counts = []
    for own, query in zip(asked["vec_id"].to_numpy().tolist(), np.stack(asked["unit"])):
        closeness = np.full(len(ids), np.nan)
        closeness[medoids] = points[medoids] @ query
        waiting = medoids
        for _ in range(len(ids)):
            order = waiting[np.argsort(-closeness[waiting])]
            # All within reach of the range go on; before any is, the best few do.
            reach = int((closeness[order] >= 2 * min_cosine - 1).sum())
            now = order[: max(reach, BEAM if _ < 6 else 0)]
            if not len(now):
                break
            waiting = order[len(now) :]
            new = np.unique(np.concatenate([lists[k] for k in now]))
            new = new[np.isnan(closeness[new])]
            closeness[new] = points[new] @ query
            waiting = np.concatenate([waiting, new])
        hits = ids[np.flatnonzero(closeness >= min_cosine)]
        hits = hits[hits != own]
        counts.append(len(hits))
        for hit in hits.tolist():
            a, b = top(own), top(hit)
            if a != b:
                root[max(a, b)] = min(a, b)
    linked = [(x, top(x)) for x in list(root)]
    out = {"vec_id": [*asked["vec_id"], *(x for x, _ in linked)], "n_links": counts + [None] * len(linked), "root": [None] * len(counts) + [r for _, r in linked]}
    return pd.DataFrame(out).astype("Int64")


def _recall(units: DataFrame, counts: DataFrame, min_cosine: float) -> float:
    """The mean share of a vector's true links that were found, over a random sample; for vectors with few
    links or for those with many, whichever is lower. So a large group can't hide that rare pairs are missed."""
    order = [F.xxhash64("vec_id", F.lit(2)), F.col("vec_id")]
    few, many = counts.where(F.col("n_links") <= FEW_LINKS), counts.where(F.col("n_links") > FEW_LINKS)
    picked = few.orderBy(*order).limit(AUDIT_ROWS * 3 // 4).unionByName(many.orderBy(*order).limit(AUDIT_ROWS // 4))
    sample = units.join(F.broadcast(picked), "vec_id").select("vec_id", "size", "unit", "n_links").toPandas()
    shared = units.sparkSession.sparkContext.broadcast({s: (g["vec_id"].to_numpy(), np.stack(g["unit"])) for s, g in sample.groupby("size")})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (ids, points) in shared.value.items():
                part = batch.filter(pa.array(np.asarray(batch.column(1)) == size))
                if len(part):
                    near = (_matrix(part.column(2)) @ points.T >= min_cosine) & (np.asarray(part.column(0))[:, None] != ids)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(axis=0))], ["vec_id", "n"])

    true = {r["vec_id"]: r["n"] for r in units.mapInArrow(compare, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")).collect()}
    shares: dict[bool, list[float]] = {}
    for vector, found in zip(sample["vec_id"], sample["n_links"]):
        if expected := true.get(vector, 0):
            shares.setdefault(expected > FEW_LINKS, []).append(min(found, expected) / expected)
    return min((sum(own) / len(own) for own in shares.values()), default=1.0)
