from pyspark.sql import functions as F

from pollengrid.operators.ids import number_rows


def test_numbers_are_consecutive_and_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    out = number_rows(df, [F.col("k").asc()], name="n", start=1, partitions=7).collect()
    pairs = sorted((r["n"], r["k"]) for r in out)
    assert [n for n, _ in pairs] == list(range(1, 5001))
    ks = [k for _, k in pairs]
    assert ks == sorted(ks)


def test_repeats_take_consecutive_numbers(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k int")
    out = sorted((r["n"], r["k"]) for r in number_rows(df, [F.col("k")], name="n").collect())
    assert out == [(1, 1), (2, 2), (3, 2), (4, 3)]
