import os

from pyspark.sql import types as T

from pollengrid.sources.files import file_stats
from pollengrid.sources.snapshot import VersionedTable

SCHEMA = T.StructType([T.StructField("v", T.LongType())])


def _publish(table, n, passes=True):
    return table.publish(table.spark.range(n).toDF("v"), lambda staged: (passes, None if passes else "no", staged.count()))


def test_replaced_version_stays_until_the_next_publication(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    assert table.current().count() == 0
    _publish(table, 1)
    first = table.current()
    _publish(table, 2)
    assert (first.count(), table.current().count()) == (1, 2)
    _publish(table, 9, passes=False)
    assert (first.count(), table.current().count()) == (1, 2)
    assert table.expired().count() == 0
    second = table.current()
    _publish(table, 3)
    assert (second.count(), table.current().count()) == (2, 3)
    gone = [r["path"] for r in table.expired().collect()]
    assert len(gone) == 1 and not os.path.exists(gone[0])
    assert len(os.listdir(f"{scratch}/t/versions")) == 2


def test_another_process_lists_what_earlier_ones_left(spark, scratch):
    for n in (1, 2, 3, 4):
        _publish(VersionedTable(spark, f"{scratch}/t", SCHEMA), n)  # each knows only its own version
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    assert [spark.read.parquet(r["path"]).count() for r in table.expired().collect()] == [2, 1]
    assert table.current().count() == 4


def test_file_stats_count_and_size_the_parquet_files(spark, scratch):
    spark.range(100).repartition(3).write.parquet(f"{scratch}/files")
    sizes = [os.path.getsize(f"{scratch}/files/{f}") for f in os.listdir(f"{scratch}/files") if f.endswith(".parquet")]
    stats = file_stats(spark, f"{scratch}/files").first()
    assert stats[0] == len(sizes) == 3
    assert abs(stats[1] - sum(sizes) / 2**20) < 0.01 and abs(stats[2] - sum(sizes) / 3 / 2**10) < 0.01
