"""Intermediate tables of the operators, kept in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from pollengrid.sources.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder under `spark.checkpoint.dir` and read it back. Later
    steps then start from the files, also after an executor is lost."""
    return _written(df, new_work_dir(df.sparkSession, purpose))


class WorkTables:
    """The intermediate tables of one operator call. Those that no later step reads can be dropped
    early, so that an operator of many steps needs disk for a few of them at a time."""

    def __init__(self) -> None:
        self._paths: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
        """Like the function `stored`, for a table that `drop` may remove. The codec zstd suits long texts."""
        path = new_work_dir(df.sparkSession, purpose)
        table = _written(df, path, codec)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote. Whatever was derived from them must have been stored."""
        for table, path in [p for p in self._paths if any(p[0] is t for t in tables)]:
            jvm = table.sparkSession.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        self._paths = [p for p in self._paths if not any(p[0] is t for t in tables)]

    def drop_all(self) -> None:
        self.drop(*(table for table, _ in self._paths))


def _written(df: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    free_shuffle_files(df.sparkSession)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Spark deletes a shuffle's files once the driver's JVM has collected the plan that made them, which
    can take half an hour. Operators of many steps would fill the executors' disks by then."""
    gc.collect()  # Python's handles keep plans alive in the JVM
    spark.sparkContext._jvm.System.gc()
