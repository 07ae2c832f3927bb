r"""Place search with wildcards: % stands for any characters, _ for exactly one, and a backslash makes the next
character an ordinary one.

Names are indexed by their pieces of up to three characters, with a mark in front of the first. Whatever matches
a pattern holds every piece of its ordinary text, so a pattern is compared only with names that hold its rarest
piece. A pattern without ordinary text has only the mark in common with names; there is one such pattern for each
number of characters that it asks for.

A query without wildcards and backslashes asks for names that start with it. Such queries, which are nearly all, are
looked up among the prefixes of names instead of being compared with any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.functions.text import clean_query, name_key
from pollengrid.operators.geo import top_per_key
from pollengrid.operators.joins import lookup_join
from pollengrid.operators.search import MIN_PREFIX, prefix_matches
from pollengrid.sources.session import materialize

_PIECE = 3
_START, _GAP = "\u0002", "\u0003"  # control characters: the start of a name, and where a wildcard stands


def _tokens(text: Column) -> Column:
    r"""A pattern's characters, an escaped one together with its backslash."""
    return F.regexp_extract_all(text, F.lit(r"(?s)(\\.|.)"), F.lit(1))


def like_pattern(text: Column) -> Column:
    r"""The pattern in the form that LIKE takes: it allows a backslash only before %, _ and itself."""
    bare = F.array(*map(F.lit, ["%", "_", "\\"]))
    return F.array_join(
        F.transform(_tokens(text), lambda t: F.when((F.length(t) == 2) & ~F.array_contains(bare, F.substring(t, 2, 1)), F.substring(t, 2, 1)).otherwise(t)), ""
    )


def _pieces(text: Column) -> Column:
    """Distinct runs of one to three characters of `text`, none of which spans a gap."""
    at = F.sequence(F.lit(1), F.length(text))
    pieces = F.flatten(F.transform(at, lambda k: F.array(*(F.substring(text, k, n) for n in range(1, _PIECE + 1)))))
    return F.filter(F.array_distinct(pieces), lambda p: ~F.contains(p, F.lit(_GAP)))


def _literal_text(pattern: Column) -> Column:
    """The pattern's ordinary text behind the start mark, with a gap for each wildcard."""
    wild = F.transform(_tokens(pattern), lambda t: F.when(t.isin("%", "_"), F.lit(_GAP)).otherwise(F.substring(t, -1, 1)))
    return F.concat(F.lit(_START), F.array_join(wild, ""))


def pattern_matches(requests: DataFrame, places: DataFrame, limit: int = 10, min_len: int = MIN_PREFIX) -> DataFrame:
    """For every request, the `limit` most populous places whose whole ASCII name matches the trimmed query followed by %
    (null population last, ties by smaller geoname_id): request_id, rank, geoname_id, name, ascii_name, country_code. Case
    is folded and accents count. Queries shorter than `min_len` characters match nothing."""
    asked = requests.withColumn("q", clean_query(F.col("query"))).where(F.length("q") >= min_len)
    asked = asked.select("request_id", name_key(F.col("q")).alias("key"))
    special = F.col("key").rlike(r"[%_\\]")
    plain = asked.where(~special)
    starts = materialize(prefix_matches(plain.select("key").distinct(), places, limit, min_len))
    asked = asked.where(special).select("request_id", F.concat("key", F.lit("%")).alias("pattern"))
    # Runs of wildcards that mean the same are written the same, so that they are looked up once.
    run = F.regexp_replace("pattern", r"(?<!\\)((?:\\\\)*)%+", "$1%")
    asked = asked.select("request_id", run.alias("pattern"))

    names = places.select("geoname_id", "name", "ascii_name", "country_code", "population", name_key(F.col("ascii_name")).alias("folded"))
    held = names.select("geoname_id", F.explode(_pieces(F.concat(F.lit(_START), F.col("folded")))).alias("piece"))
    patterns = asked.select("pattern").distinct()
    needed = patterns.select("pattern", F.explode(_pieces(_literal_text(F.col("pattern")))).alias("piece"))
    held = held.join(needed.select("piece").distinct(), "piece", "left_semi")
    frequency = held.groupBy("piece").count()
    # A piece that no name holds has no count: its pattern matches nothing and goes.
    rarest = needed.join(frequency, "piece", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "piece")).alias("rarest"))
    keyed = rarest.where("rarest.n > 0").select("rarest.piece", "pattern", like_pattern(F.col("pattern")).alias("like"))
    pairs = lookup_join(held, keyed, ["piece"]).select("geoname_id", "pattern", "like")
    matches = lookup_join(pairs, names, ["geoname_id"]).where(F.expr(r"folded LIKE `like`"))
    best = top_per_key(matches, ["pattern"], [F.col("population").desc_nulls_last(), F.col("geoname_id").asc()], k=limit, rank_col="rank")
    columns = ["request_id", F.col("rank").cast("int").alias("rank"), "geoname_id", "name", "ascii_name", "country_code"]
    best = materialize(best.drop("like", "folded", "population"))
    found = lookup_join(asked, best, ["pattern"]).select(*columns)
    return found.unionByName(lookup_join(plain, starts, ["key"]).select(*columns))
