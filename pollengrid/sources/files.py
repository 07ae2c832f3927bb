"""File sinks and sources: silver Parquet, CSV extracts, clustered layouts, file
statistics and JDBC."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollengrid.model import SILVER_SCHEMA


# ---------------------------------------------------------------- silver Parquet

_SILVER_MANIFEST = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


def write_silver(df: DataFrame, root: str, run_id: str) -> str:
    """Write one run's silver rows to its own directory, `<root>/run_id=<id>/<attempt>`,
    and record the attempt in `<root>/_runs`. A rerun of the same run writes a new
    attempt that replaces the earlier one for readers; other runs are untouched and
    nothing is deleted."""
    attempt = uuid.uuid4().hex
    path = f"{root}/run_id={run_id}/{attempt}"
    df.write.mode("errorifexists").parquet(path)
    rec = [(run_id, attempt, path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
    spark = df.sparkSession
    spark.createDataFrame(rec, _SILVER_MANIFEST).coalesce(1).write.mode("append").json(f"{root}/_runs")
    return path


def silver_runs(spark: SparkSession, root: str) -> DataFrame:
    """The current attempt of every run written under `root`."""
    runs = spark.read.schema(_SILVER_MANIFEST).json(f"{root}/_runs")
    return runs.groupBy("run_id").agg(F.max_by("path", "written_at").alias("path"))


def read_silver(spark: SparkSession, root: str, run_id: str | None = None,
                schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Read the current attempt of one run (or of every run) under `root`."""
    runs = silver_runs(spark, root)
    if run_id is not None:
        runs = runs.filter(F.col("run_id") == F.lit(run_id))
    paths = [r["path"] for r in runs.collect()]  # one row per run
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def file_stats(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Count, total size in MB and mean size in KB (1024-based) of the files under
    `path` matching `glob`. File contents are never read, only their lengths."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("length")
    )
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.round(F.coalesce(F.sum("length"), F.lit(0)) / (1024.0 * 1024.0), 3).alias("total_mb"),
        F.round(F.coalesce(F.avg("length"), F.lit(0.0)) / 1024.0, 3).alias("mean_kb"),
    )


# ---------------------------------------------------------------- clustered layout

def write_clustered(df: DataFrame, path: str, cols: list[str], partitions: int | None = None) -> str:
    """Write `df` range-partitioned and sorted by `cols`: each file covers a disjoint
    key range and is sorted inside, so Parquet min/max statistics let point and range
    filters on `cols` skip most files and row groups."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in cols]
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return path


# ---------------------------------------------------------------- CSV extracts

# Backslash, line feed and carriage return, and how CSV files spell them.
_SPELLED = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")]
_CSV_FORMAT = {
    "header": True,
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _csv_safe(df: DataFrame) -> DataFrame:
    # Doubles are written through their shortest exact text so that they read back
    # bit for bit; NaN and infinities keep Spark's spelling. Line breaks in text are
    # spelled out, so that files can be split at line ends.
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            out.append(F.col(f.name).cast("string").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            text = F.col(f.name)
            for plain, spelled in _SPELLED:
                text = F.replace(text, F.lit(plain), F.lit(spelled))
            out.append(text.alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def _csv_text(name: str) -> Column:
    """The text that `_csv_safe` spelled."""
    parts = F.split(F.col(name), r"\\\\")
    for plain, spelled in _SPELLED[1:]:
        parts = _replaced(parts, spelled, plain)
    return F.array_join(parts, "\\").alias(name)


def _replaced(parts: Column, old: str, new: str) -> Column:
    return F.transform(parts, lambda p: F.replace(p, F.lit(old), F.lit(new)))


def export_csv(df: DataFrame, path: str, order_by: list[Column] | None = None) -> str:
    r"""Write `df` as CSV files with a header line. With `order_by` the files hold
    the rows in that global order (part files follow the order). Null is written as
    `\N` and the empty string as a quoted empty field; backslashes and line breaks in
    text are written as `\\`, `\n` and `\r`."""
    out = _csv_safe(df)
    if order_by:
        out = out.orderBy(*order_by)
    out.write.mode("errorifexists").options(**_CSV_FORMAT, emptyValue='""').csv(path)
    return path


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of `export_csv` using the declared `schema`, text exactly as it was,
    failing on any row that does not parse."""
    rows = spark.read.schema(schema).options(**_CSV_FORMAT, emptyValue="", mode="FAILFAST", enforceSchema=False).csv(path)
    return rows.select(*(_csv_text(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields))


# ---------------------------------------------------------------- JDBC

def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a database table, or a query that the database evaluates (text starting
    with SELECT). A table read can be split into `partitions` parallel range reads on
    a numeric `partition_column`."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table_or_query.lstrip().lower().startswith("select"):
        return reader.option("query", table_or_query).load()
    reader = reader.option("dbtable", table_or_query)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions or 8)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 50_000, writers: int = 2,
               properties: dict | None = None, column_types: str | None = None) -> int:
    """Append `df` to a database table in batches of `batch_size` rows over `writers`
    connections; returns the number of rows appended."""
    out = df.coalesce(writers)
    n = out.count()
    w = (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", writers)
        .option("isolationLevel", "READ_UNCOMMITTED")
    )
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode("append").save()
    return n
