import datetime as dt

from pyspark.sql import functions as F

from pollengrid.model import species_dimension
from pollengrid.operators import joins
from pollengrid.sources.session import fits_broadcast


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_salted_join_equals_plain_join_under_skew(spark):
    big = spark.range(0, 3000).select(
        F.col("id").alias("rid"), F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("k")
    )
    small = spark.createDataFrame([(k, i) for k in (1, 2, 3, 9) for i in range(3)], "k long, v int")
    for how in ("inner", "left"):
        plain = big.join(small, ["k"], how)
        salted = joins.salted_join(big, small, ["k"], how, hot_rows=100, salts=8)
        assert _rows(salted, ["rid", "k", "v"]) == _rows(plain, ["rid", "k", "v"])


def test_salted_join_spreads_the_hot_key(spark):
    # With tiny inputs adaptive execution would merge partitions or broadcast; turn
    # both off here so the placement of the hot key's rows is visible.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 2000).select(F.col("id").alias("rid"), F.lit(1).alias("k"))
        small = spark.createDataFrame([(1, 0)], "k long, v int")
        out = joins.salted_join(big, small, ["k"], "inner", hot_rows=10, salts=16)
        parts = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert sum(r["count"] for r in parts) == 2000 and len(parts) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_wide_lookups_are_shuffled(spark):
    big = spark.range(0, 100).select((F.col("id") % 50).alias("k"))
    narrow = spark.range(0, 50).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    wide = narrow.withColumn("v", F.array(F.struct(F.repeat(F.lit("x"), 10_000).alias("text"))))
    limit = 100_000
    for small, is_broadcast in ((narrow, True), (wide, False)):
        joined = joins.lookup_join(big, small, ["k"], max_broadcast_bytes=limit)
        assert ("ResolvedHint (strategy=broadcast)" in joined._jdf.queryExecution().analyzed().toString()) or not is_broadcast
        assert joined.count() == 100
    assert fits_broadcast(narrow, limit) and not fits_broadcast(wide, limit) and fits_broadcast(wide, 600_000)
