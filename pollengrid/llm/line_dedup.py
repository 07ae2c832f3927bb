"""Line dedup: removes lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join written in DataFrame functions. A line is the set of its words,
ordered by how rare they are in the corpus. Two lines that match must share two words that
follow each other in both orders among their rarest ones (the prefix), so only lines with such a pair in common
meet. Pairs of words are far rarer than words, of which every large corpus repeats most. Lines that meet
are filtered by length and by the position of the shared pair, and those left are verified on their whole sets.
The later line of a match goes.

Repeated lines come in families of thousands, so pairs within a family are never listed:
each line is first compared with the earliest line that shares a pair of words, and only lines that
this doesn't settle meet all their earlier candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.llm.storage import WorkTables, stored
from pollengrid.sources.session import broadcast_within

MIN_CHARS = 25
_BUCKETS = 1 << 16
_PARTS = 8  # pairs of words are joined in up to this many turns, so that only one part of them is on disk at a time
_LINES_A_PART = 250_000  # small tables take fewer turns
_PAIRS_A_TURN = 50_000  # pairs of lines are compared in up to _PARTS turns as well
_BROADCAST_BYTES = 64 << 20  # keys up to this size go to all tasks, so that the lines themselves aren't shuffled
_SKETCH = "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, cast(token & 63 as int)))"


def dedup_lines(documents: DataFrame, percent: int = 80, keep: Sequence[str] = ("doc_id", "text"), min_chars: int = MIN_CHARS) -> DataFrame:
    """The columns `keep` of `documents`, its text without the lines that match an earlier one, and
    n_lines and n_removed. One row per row of the input.

    Lines are parted by line feeds. Earlier means a smaller doc_id, then a smaller line
    number. Lines match when 100 * shared words >= `percent` * all their words, in lower case and each counted once;
    `percent` is at least 75. Lines of fewer than `min_chars` characters are too short to tell a copy from chance;
    they and blank lines always stay. A null text stays null and has no lines; rows without a doc_id are left as they are and match
    nothing; rows that repeat a doc_id count as one document at each line that they share."""
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    tables = WorkTables()
    line, facts = ["doc_id", "line_no"], ["doc_id", "line_no", "n", "sketch"]
    place = F.struct(*line)
    split_lines = (
        texts.where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where((F.length("line") >= min_chars) & F.col("line").rlike(r"\S"))
        .select(*line, F.xxhash64("line").alias("line_key"), "line")
    )
    split_lines = tables.stored(split_lines, "split-lines", "zstd")
    copied = split_lines.groupBy("line_key").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    copied = broadcast_within(tables.stored(copied, "copied-lines"), _BROADCAST_BYTES)
    repeats = tables.stored(split_lines.select(*line, "line_key").join(copied, "line_key").where(place > F.col("first")).select(*line, "line_key"), "repeats")
    distinct = split_lines.join(copied, "line_key", "left").where(F.col("first").isNull() | (place == F.col("first"))).drop("first")
    distinct = tables.stored(distinct, "distinct-lines", "zstd")
    tables.drop(split_lines)

    # Each list of words comes out of a generator, so that Spark makes it once and not again in every expression that reads it.
    ordered = distinct.select("line_key", F.explode(F.array(F.sort_array(_by_rarity(distinct)))).alias("tokens"))
    rarest = F.slice("tokens", F.lit(1), _prefix_size(F.size("tokens"), percent))
    prefixes = ordered.select("line_key", F.size("tokens").alias("n"), F.expr(_SKETCH).alias("sketch"), F.explode(F.array(rarest)).alias("tokens"))
    prefixes = tables.stored(prefixes.select("line_key", "n", "sketch", _pairs("tokens").alias("pairs")), "prefixes")
    turns = min(_PARTS, 1 + prefixes.count() // _LINES_A_PART)
    parts = [_with_match(prefixes, part, turns, percent, tables) for part in range(turns)]
    tables.drop(prefixes)
    held = reduce(DataFrame.unionByName, parts)
    met_keys = broadcast_within(tables.stored(held.select("line_key").distinct(), "met-keys"), _BROADCAST_BYTES)
    met_lines = tables.stored(distinct.join(met_keys, "line_key", "left_semi").select(*line, "line_key", "line"), "met-lines", "zstd")
    tables.drop(distinct)
    shared = tables.stored(held.join(met_lines.drop("line"), "line_key"), "shared-pairs")
    tables.drop(*parts)

    def verified(pairs: DataFrame) -> DataFrame:
        """The lines of `pairs` (line_key, other_key) whose whole word set matches that of the other line."""
        pairs = tables.stored(pairs.distinct(), "line-pairs")
        ends = tables.stored(pairs.select("line_key").union(pairs.select("other_key")).distinct(), "candidate-keys")
        ends = broadcast_within(ends, _BROADCAST_BYTES)
        sets = tables.stored(met_lines.join(ends, "line_key", "left_semi").select(*line, "line_key", F.array_distinct(_words("line")).alias("words")), "candidate-lines", "zstd")
        others = sets.select(F.col("line_key").alias("other_key"), F.col("words").alias("other_words"))
        both = F.size(F.array_intersect("words", "other_words"))
        similar = 100 * both >= percent * (F.size("words") + F.size("other_words") - both)
        turns = min(_PARTS, 1 + pairs.count() // _PAIRS_A_TURN)
        in_turn = F.pmod("line_key", F.lit(turns))
        matched = []
        for turn in range(turns):  # every pair carries the words of both lines, so only a part of them is on disk at a time
            own = pairs.where(in_turn == turn)
            wanted = broadcast_within(own.select("other_key").distinct(), _BROADCAST_BYTES)
            met = own.join(sets.where(in_turn == turn), "line_key").join(others.join(wanted, "other_key", "left_semi"), "other_key")
            matched.append(tables.stored(met.where(similar).select(*line, "line_key").distinct(), "matched-lines"))
        tables.drop(pairs, sets)
        return reduce(DataFrame.unionByName, matched)

    other = {c: f"other_{c}" for c in [*facts, "at"]} | {"line_key": "other_key"}
    first = shared.groupBy("pair").agg(F.min(F.struct(*facts, "at", "line_key")).alias("first"))
    first = first.select("pair", *(F.col(f"first.{c}").alias(o) for c, o in other.items()))
    is_later = F.struct(*(other[c] for c in line)) < place
    settled = verified(shared.join(first, "pair").where(is_later).where(_may_match(percent)).select("line_key", "other_key"))

    open_lines = shared.join(settled.select("line_key"), "line_key", "left_anti")
    met = open_lines.join(shared.withColumnsRenamed(other), "pair").where(is_later).where(_may_match(percent)).select("line_key", "other_key")
    removed = repeats.unionByName(settled).unionByName(verified(met))
    removed = stored(removed.groupBy("doc_id").agg(F.collect_set(F.struct("line_no", "line_key")).alias("removed")), "removed-lines")
    tables.drop_all()

    def stays(line: Column, at: Column) -> Column:
        return ~F.array_contains("removed", F.struct(at.alias("line_no"), F.xxhash64(line).alias("line_key")))

    split = F.split("text", "\n")
    others = F.struct(*(F.col(f"`{c}`") for c in keep if c != "text"), F.lit(None).alias("_"))
    joined = documents.select("doc_id", F.col("text").cast("string").alias("text"), others.alias("row")).join(removed, "doc_id", "left")
    joined = joined.withColumn("left", F.when(F.col("removed").isNotNull(), F.filter(split, stays)))
    text = F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("text")
    return joined.select(
        *(text if c == "text" else F.col(f"row.`{c}`") for c in keep),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(split) - F.size("left"), F.lit(0)).alias("n_removed"),
    )


def _words(line: str) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[ \t\x0B\f\r]+"), "")


def _tokens(line: str) -> Column:
    """A line's distinct words as 64-bit numbers."""
    return F.array_distinct(F.transform(_words(line), lambda word: F.xxhash64(word)))


def _by_rarity(lines: DataFrame) -> Column:
    """A line's distinct words as numbers that sort by rarity: common words last, by doublings of their
    count. The numbers serve to find pairs of lines only: they hold 58 bits of a word's hash. Occurrences are
    counted in a fixed number of buckets over all lines; a word is common if its bucket holds more than twice the average."""
    words = lines.select(F.explode(F.split(F.lower("line"), r"[ \t\x0B\f\r]+")).alias("word"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(_BUCKETS))
    counts = words.groupBy(bucket.alias("bucket")).count().collect()
    usual = 2 * sum(row["count"] for row in counts) // _BUCKETS + 1
    steps = ["0"] * _BUCKETS
    for row in counts:
        steps[row["bucket"]] = str((row["count"] // usual).bit_length())
    table = F.split(F.lit(",".join(steps)), ",").cast("array<long>")
    return F.transform(_tokens("line"), lambda t: F.shiftleft(F.get(table, F.pmod(t, F.lit(_BUCKETS))), 58) + F.shiftrightunsigned(t, 6))


def _prefix_size(n: Column, percent: int) -> Column:
    """How many of a line's n rarest words hold a pair that follows each other in every line that matches.

    Of the words that two matching lines share, two neighbours are parted only by a word that one line lacks. With
    a such words in this line and b in the other, a pair is left among the first 2a + b + 2 words. That is most if a
    is as large as the threshold allows, and then b."""
    own = F.floor(n * (100 - percent) / 100)
    return F.least(n.cast("long"), own + F.floor((n - own) * (100 - percent) / percent) + 2).cast("int")


def _pairs(tokens: str) -> Column:
    """Each token with the next one, hashed; a token that is alone, by itself."""
    n = F.size(tokens)
    firsts, seconds = F.slice(tokens, F.lit(1), F.greatest(n - 1, F.lit(1))), F.slice(tokens, F.lit(2), F.greatest(n - 1, F.lit(0)))
    return F.zip_with(firsts, seconds, lambda a, b: F.xxhash64(a, b))


def _with_match(prefixes: DataFrame, part: int, parts: int, percent: int, tables: WorkTables) -> DataFrame:
    """Of the pairs of words that fall into `part` of `parts`, those that a line shares with another one that it may match: pair,
    line_key, n, at and sketch. Most pairs that lines share by chance end here."""
    held = prefixes.select("line_key", F.col("n").cast("long"), "sketch", F.posexplode("pairs").alias("at", "pair")).where(F.pmod("pair", F.lit(parts)) == part)
    held = tables.stored(_with_partners(held.select("pair", "line_key", "sketch", (F.shiftleft("n", 32) + F.col("at")).alias("size_at")), percent), "word-pairs")
    others = held.toDF(*(f"other_{c}" for c in held.columns))
    is_other = (F.col("pair") == F.col("other_pair")) & (F.col("line_key") != F.col("other_line_key"))
    matched = tables.stored(held.join(others, is_other & F.expr(_may_match(percent)), "left_semi"), "shared-pairs")
    tables.drop(held)
    return matched


def _with_partners(held: DataFrame, percent: int) -> DataFrame:
    """The rows of `held` whose pair of words is also in a line of a size that can match. If any line has such a size,
    so has the next smaller or the next larger one. Size and position share a column, which keeps the sorted rows small."""
    by_size = Window.partitionBy("pair").orderBy("size_at")
    n = F.shiftright("size_at", 32)
    sized = held.withColumn("n", n).withColumn("below", F.lag(n).over(by_size)).withColumn("above", F.lead(n).over(by_size))
    near = (100 * F.col("below") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("above"))
    at = F.col("size_at").bitwiseAND((1 << 32) - 1).cast("int")
    return sized.where(near).select("pair", "line_key", F.col("n").cast("int").alias("n"), at.alias("at"), "sketch")


def _may_match(percent: int) -> str:
    """Filters on pairs of lines. Length: the smaller set must suffice. Position: so must the words from the
    shared pair on. Sketch: each bit that differs stands for a word that only one line has."""
    room = "(least(n - at, other_n - other_at) + least(at, other_at))"
    return f"""100 * least(n, other_n) >= {percent} * greatest(n, other_n)
        AND {100 + percent} * {room} >= {percent} * (n + other_n)
        AND {100 + percent} * bit_count(sketch ^ other_sketch) <= {100 - percent} * (n + other_n)"""
