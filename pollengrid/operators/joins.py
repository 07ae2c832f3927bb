"""Joins where one side is a per-key lookup and the other may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollengrid.sources.session import MAX_BROADCAST_BYTES, bounded_broadcast, fits_broadcast

# Keys holding more rows than this on the big side are split over salts.
HOT_ROWS = 1_000_000
SALTS = 32
# At most this many hot keys are expected (each hot key holds HOT_ROWS rows or more).
MAX_HOT_KEYS = 100_000


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                hot_rows: int | None = None, salts: int | None = None) -> DataFrame:
    """Equi-join `big` to `small` on `keys` when a few keys may hold a large share of
    `big`. Keys of `big` with more than `hot_rows` rows (found by a count that
    combines map-side) are spread over `salts` sub-keys by a hash of the whole row, so
    a retried task salts its rows the same way; the `small` rows of those keys are
    copied once per sub-key. Rows with a null key match nothing and are spread too. Other keys join as usual. A streaming `big` salts every
    key, since its key counts cannot be measured ahead. `how` is 'inner' or 'left'."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    salts = SALTS if salts is None else salts
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    if big.isStreaming:
        # A stream's key counts are not known before each micro-batch arrives, so every
        # key is spread: rows over `salts` sub-keys, each lookup row copied to all.
        b = big.withColumn("_salt", F.pmod(row_hash, F.lit(salts)))
        s = small.withColumn("_salt", F.explode(every_salt))
        return b.join(s, [*keys, "_salt"], how).drop("_salt")
    hot = (
        big.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > F.lit(hot_rows))
        .select(*keys, F.lit(True).alias("_hot"))
    )
    hot = bounded_broadcast(hot, MAX_HOT_KEYS)
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    b = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot") | no_key, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0).cast("long"))
    ).drop("_hot")
    copies = F.when(F.col("_hot"), every_salt).otherwise(F.array(F.lit(0).cast("long")))
    s = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return b.join(s, [*keys, "_salt"], how).drop("_salt")


def lookup_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                max_broadcast_bytes: int | None = None, hot_rows: int | None = None,
                salts: int | None = None) -> DataFrame:
    """Join a large, possibly skewed `big` to a per-key lookup `small`. When `small`
    takes at most `max_broadcast_bytes` (its rows are measured first) it is broadcast and `big`
    never moves; otherwise hot keys are salted (see `salted_join`)."""
    if fits_broadcast(small, MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes):
        return big.join(F.broadcast(small), keys, how)
    return salted_join(big, small, keys, how, hot_rows, salts)
