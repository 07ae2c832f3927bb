"""Consecutive numbering of rows without funnelling them through one task.

A window without a partition key would number rows in a single task. Instead the rows
are range-partitioned and sorted on the order key, written once (so the partitioning,
which depends on sampling, is fixed), and each row's number is its partition's offset
plus its position inside the partition. Only one row per partition reaches the
offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.sources.session import materialize

_POS_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "id", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add `name` = start, start+1, ... following `order` (which should be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = materialize(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    with_part = fixed.select(
        "*",
        F.shiftright(F.col("_mid"), _POS_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over it is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    out = with_part.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long")
    )
    return out.drop("_mid", "_part", "_pos", "_offset")
