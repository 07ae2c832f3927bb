"""N-gram Jaccard join: which documents share most of their word n-grams.

Documents are sets of word shingles. Two documents link when the Jaccard similarity of
their sets reaches a threshold; the result is each document's component under those links.

Grouped prefix join. Shingles are ordered by how rare they are in the corpus. Two sets
that link must share one of their first few shingles in that order (the prefix), so only
those are joined. Equal sets are handled as one, sets with the same prefix and size form
one group, and groups, not documents, meet in the join. Pairs of groups are filtered by
size and by the position of the shared shingle, then expanded to their members. Small sketches
of the members' sets rule out most pairs that differ too much; the whole sets of the others are
compared exactly.

Passages that many documents share would pair all of these. Rarity is known by buckets only, which says little in a
large corpus, so prefixes are taken twice: shingles that many first prefixes hold are put last in the order, and
the second prefixes avoid them.

Large families of near copies would make every pair of their members a candidate. Since
only reachability is asked for, a first round compares each group with the one neighbour
that shares most with it. A second round compares all remaining candidates that the first
one left in different components, so no link between components is lost. From then on components are
joined, not documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.llm.components import connected_components
from pollengrid.llm.key_filter import KeyFilter
from pollengrid.llm.rarity import bucket_counts, bucket_of
from pollengrid.llm.storage import WorkTables, stored
from pollengrid.llm.text import blocks, mix, shingles_of, words_of

MANY_HOLDERS = 24  # a shingle in more prefixes than this counts as common
COMMON_SHINGLES = 1 << 20  # how many of those, the most common first, are put last in the order
_HASH_BITS = 56
_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, prefix_key long, sketch binary, prefix array<long>"


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `documents` (columns doc_id and text are read): doc_id, n_shingles
    (size of its set) and component_id (smallest doc_id reachable by links, its own included).

    Two documents link when 100 * shared shingles >= percent * all their shingles. A text with fewer
    than `shingle_words` words is one shingle; one without words, or a null text, has none and
    links with nothing. Rows without a doc_id link with nothing and have no component."""
    spark = documents.sparkSession
    tables = WorkTables()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def fingerprints(column: pa.Array) -> np.ndarray:
        return shingles_of(*words_of(column), shingle_words)[0]

    ranks = spark.sparkContext.broadcast(_rank(bucket_counts(texts.select("text"), fingerprints)))

    def sets(column: pa.Array, common: KeyFilter | None = None) -> Iterator[np.ndarray]:
        """Each text's distinct shingles, rarest first."""
        shingles, offsets = shingles_of(*words_of(column), shingle_words)
        rank, shingles = ranks.value[bucket_of(shingles)], shingles >> np.uint64(64 - _HASH_BITS)
        if common:
            rank = rank + np.uint64(128) * common.may_have(shingles.view(np.int64))
        ordered = (rank << np.uint64(_HASH_BITS)) | shingles
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield np.unique(ordered[start:stop])

    def prefix_of(own: np.ndarray) -> np.ndarray:
        return own[: len(own) - -(-len(own) * percent // 100) + 1] if len(own) else own

    def first_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(0)):
                held = np.concatenate([prefix_of(own) for own in sets(batch.column(0).slice(start, stop - start))])
                keys, holders = np.unique(held & np.uint64((1 << _HASH_BITS) - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(holders)], ["key", "holders"])

    holders = texts.select("text").mapInArrow(first_prefixes, "key long, holders long").groupBy("key").agg(F.sum("holders").alias("holders"))
    common_keys = holders.where(F.col("holders") > MANY_HOLDERS).orderBy(F.col("holders").desc(), "key").limit(COMMON_SHINGLES)
    common = spark.sparkContext.broadcast(KeyFilter(tables.stored(common_keys.select("key"), "common-shingles")))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                sizes, keys, sketches, prefixes = [], [], [], []
                for own in sets(part.column(1), common.value):
                    n = len(own)
                    prefix = prefix_of(own)
                    mixed = mix(own)
                    sizes.append(n)
                    keys.append((mixed.sum(), mix(mixed ^ np.uint64(0x5851F42D4C957F2D)).sum(), mix(prefix).sum()))
                    sketches.append(_sketch(own))
                    prefixes.append(prefix.view(np.int64))
                keyed = np.array(keys, np.uint64).view(np.int64).reshape(-1, 3)
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), *(pa.array(keyed[:, k].copy()) for k in range(3)), pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(prefixes))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "prefix_key", "sketch", "prefix"],
                )

    profiles = tables.stored(texts.mapInArrow(profile, _PROFILE), "prefixes")
    set_key = ["n_shingles", "set_a", "set_b"]
    same_prefix = Window.partitionBy("n_shingles", "prefix_key")
    units = (
        profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*set_key, "prefix_key")
        .agg(F.min("doc_id").alias("unit"))
        .withColumn("group", F.min("unit").over(same_prefix))
        .withColumn("members", F.count("*").over(same_prefix))
    )
    units = stored(units, "units")
    group_members = units.select("group", "unit")

    by_shingle = Window.partitionBy("shingle")
    shared = (
        units.where("unit = group")
        .join(profiles.select(F.col("doc_id").alias("unit"), *set_key, "prefix"), ["unit", *set_key])
        .select("group", "members", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("at", "shingle"))
        .withColumn("holders", F.sum("members").over(by_shingle))
        .withColumn("near", F.lag(F.struct("group", "n", "at")).over(by_shingle.orderBy("n", "group")))
        .where("holders > 1")
        .drop("holders", "members")
    )
    shared = tables.stored(shared, "shared-shingles")
    prefixes, profiles = profiles, stored(profiles.drop("prefix_key", "prefix"), "profiles")
    tables.drop(prefixes)

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of `pairs` (a, b) whose whole sets reach the threshold."""

        def with_both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
            for end in ("a", "b"):
                pairs = pairs.join(facts.toDF(end, f"of_{end}"), end)
            return pairs.select("a", "b", "of_a", "of_b")

        def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch.column(2).field("n_shingles").to_numpy() + batch.column(3).field("n_shingles").to_numpy()
                least = [_least_difference(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2).field("sketch"), batch.column(3).field("sketch"))]
                may_reach = (100 + percent) * np.array(least, np.int64) <= (100 - percent) * sizes
                yield batch.select(["a", "b"]).filter(pa.array(may_reach))

        def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(wanted.value.may_have(batch.column(0).to_numpy())))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in blocks(batch.column(2)):
                    part = batch.slice(start, stop - start)
                    keep = []
                    for x, y in zip(sets(part.column(2)), sets(part.column(3))):
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        keep.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
                    yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        sketches = profiles.where("doc_id IS NOT NULL").select("doc_id", F.struct("n_shingles", "sketch"))
        pairs = tables.stored(with_both(pairs, sketches).mapInArrow(alike, "a long, b long").distinct(), "pairs")
        wanted = spark.sparkContext.broadcast(KeyFilter(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()))
        members = tables.stored(texts.where("doc_id IS NOT NULL").mapInArrow(involved, "doc_id long, text string"), "members")
        links = stored(with_both(pairs, members).mapInArrow(compare, "a long, b long"), "links")
        tables.drop(pairs, members)
        return links

    def may_link(small_n: str, small_at: str, large_n: str, large_at: str) -> str:
        """Size and position filter: the shingles still to come must suffice."""
        room = f"1 + least({small_n} - {small_at}, {large_n} - {large_at}) - 1 + least({small_at}, {large_at})"
        fits = f"100 * least({small_n}, {large_n}) >= {percent} * greatest({small_n}, {large_n})"
        return f"{fits} AND (100 + {percent}) * ({room}) >= {percent} * ({small_n} + {large_n})"

    neighbours = (
        shared.where(may_link("near.n", "near.at", "n", "at"))
        .groupBy(F.col("group").alias("a"), F.col("near.group").alias("b"))
        .count()
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    to_group = group_members.where("unit <> group").select(F.col("unit").alias("a"), F.col("group").alias("b"))
    first_links = verified(neighbours.unionByName(to_group))
    reached = connected_components(first_links).withColumnRenamed("id", "unit")

    held = shared.select("shingle", "group", "n", "at").join(group_members, "group").join(reached, "unit", "left")
    held = held.select("shingle", "unit", "n", "at", F.coalesce("component", "unit").alias("component"))
    parts = held.groupBy("shingle", "component").count().groupBy("shingle")
    split = parts.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    held = tables.stored(held.join(split.select("shingle", "main"), "shingle"), "open-shingles")
    tables.drop(shared)
    apart = held.where("component <> main").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("unit", "n", "at", "component")))
    open_pairs = (
        apart.join(held, "shingle")
        .where("other_component <> component")
        .where(may_link("other_n", "other_at", "n", "at"))
        .select(F.greatest("unit", "other_unit").alias("a"), F.least("unit", "other_unit").alias("b"))
        .distinct()
    )
    second_links = verified(open_pairs)
    tables.drop(held)
    for end in ("a", "b"):
        part = reached.select(F.col("unit").alias(end), F.col("component").alias("part"))
        second_links = second_links.join(part, end, "left").withColumn(end, F.coalesce("part", end)).drop("part")
    joined_parts = connected_components(second_links.distinct()).select(F.col("id").alias("part"), "component")

    parts = units.join(reached, "unit", "left").select(*set_key, F.coalesce("component", "unit").alias("part"))
    unit_components = parts.join(joined_parts, "part", "left").select(*set_key, F.coalesce("component", "part").alias("component_id"))
    return profiles.join(unit_components, set_key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _rank(counts: np.ndarray) -> np.ndarray:
    """Occurrences on a logarithmic scale of 0 to 127, a quarter of a doubling a step."""
    return np.minimum(4 * np.log2(counts + 1.0), 127).astype(np.uint64)


def _sketch(shingles: np.ndarray) -> bytes:
    """One bit a slot: whether an odd number of the set's shingles fall into it. There are two to four slots a shingle."""
    slots = max(64, 1 << int(2 * len(shingles)).bit_length())
    at = (shingles >> np.uint64(20)).astype(np.int64) & (slots - 1)
    return np.packbits(np.bincount(at, minlength=slots) & 1, bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """The least number of shingles that only one of two sets has, by their sketches. The larger sketch is folded
    to the size of the smaller one."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())
