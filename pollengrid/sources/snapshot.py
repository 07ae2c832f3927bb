"""Versioned tables with atomic publication.

A table lives in a folder:

* `versions/<version>/`: immutable Parquet data of each staged version;
* `manifest/`: one small JSON record per publication attempt (version, sequence
  number, verdict, reason, row count, path).

Publishing stages the new data as a new version, validates the staged copy as read
back, and only then appends the manifest record that makes it current. Readers take
the passed record with the greatest sequence number, so they see either the old or
the new version, never a mixture, and a failed validation leaves the current version
as it was. The replaced version stays readable until the next publication. Versions before
it have expired: publishing deletes those that this object staged itself, and
`expired` lists the others, so that whoever owns the folder can clear what earlier processes left.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder, fs = _hadoop_path(spark, path)
    return fs.exists(folder)


def write_parquet_once(df: DataFrame, path: str, *partition_by: str) -> bool:
    """Write `df` as Parquet to `path`, parted by `partition_by`, unless an earlier attempt already finished
    there (its success marker exists); returns whether it wrote. A replayed
    micro-batch thus adds nothing twice, and nothing is deleted: an unfinished
    attempt leaves only temporary files, which readers skip."""
    marker, fs = _hadoop_path(df.sparkSession, f"{path}/_SUCCESS")
    if fs.exists(marker):
        return False
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return True


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str
    schema: T.StructType
    staged_here: set = field(default_factory=set)

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _manifest(self) -> DataFrame:
        p, fs = _hadoop_path(self.spark, self.manifest_path)
        if not fs.exists(p):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)

    def history(self) -> DataFrame:
        """Every publication attempt, oldest first."""
        return self._manifest().orderBy("seq")

    def _current_record(self):
        rows = (
            self._manifest().filter(F.col("passed")).orderBy(F.col("seq").desc()).limit(1).collect()
        )
        return rows[0] if rows else None

    def current_version(self) -> str | None:
        rec = self._current_record()
        return rec["version"] if rec else None

    def current(self) -> DataFrame:
        """The published version (empty with the table's schema before the first)."""
        rec = self._current_record()
        if rec is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(rec["path"])

    def stage(self, df: DataFrame) -> tuple[str, str]:
        """Write `df` as a new, not yet visible version; returns (version, path)."""
        version = uuid.uuid4().hex
        path = f"{self.root}/versions/{version}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        self.staged_here.add(path)
        return version, path

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _next_seq(self) -> int:
        row = self._manifest().agg(F.max("seq").alias("m")).collect()[0]
        return (row["m"] or 0) + 1

    def record(self, version: str, path: str, passed: bool, reason: str | None, rows: int | None,
               note: str = "") -> None:
        """Append one manifest record. A passed record is the atomic switch: it is a
        single small file that becomes visible whole when its write commits."""
        rec = [(self._next_seq(), version, path, bool(passed), reason, rows, note)]
        (
            self.spark.createDataFrame(rec, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self.manifest_path)
        )

    def drop(self, path: str) -> bool:
        """Delete a version folder, but only one that this object staged."""
        if path not in self.staged_here:
            return False
        p, fs = _hadoop_path(self.spark, path)
        fs.delete(p, True)
        self.staged_here.discard(path)
        return True

    def expired(self) -> DataFrame:
        """Manifest records of published versions older than the current one and the one before it, newest first. A
        path stays listed after its folder is gone."""
        kept = F.row_number().over(Window.orderBy(F.col("seq").desc()))  # one row a publication
        published = self._manifest().where("passed AND path <> ''").withColumn("nth", kept)
        return published.where("nth > 2").drop("nth").orderBy(F.col("seq").desc())

    def publish(self, df: DataFrame, validate, note: str = "") -> dict:
        """Stage `df`, run `validate(staged_df) -> (passed, reason, rows)` on the
        read-back copy, and switch to it only when it passes. Returns the verdict. The version that was
        current until now stays readable; older ones staged here are deleted."""
        version, path = self.stage(df)
        passed, reason, rows = validate(self.read_version(path))
        self.record(version, path, passed, reason, rows, note)
        if not passed:
            self.drop(path)
        elif len(self.staged_here) > 2:  # the current version, the one before it, and more
            for row in self.expired().where(F.col("path").isin(*self.staged_here)).collect():
                self.drop(row["path"])
        return {"version": version, "passed": passed, "reason": reason, "rows": rows}
