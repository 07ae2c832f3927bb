"""Where jobs keep intermediate and output tables, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`, one of the service's tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables
    (`spark.checkpoint.dir`). Jobs that write need it set."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        base = current if current else None
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/pollengrid/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the written copy.
    This cuts lineage, so a lost executor recomputes from the files, and fixes any
    partition assignment that depends on sampling."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# What one task is given of rows that it has to sort.
TASK_ROWS = 1 << 20


def tasks_for(spark: SparkSession, rows: int | None) -> int:
    """Over how many tasks to spread `rows`, so that the memory of each stays the same however many rows there are."""
    return max(spark.sparkContext.defaultParallelism, -(-(rows or 0) // TASK_ROWS))


# What a table may hold, as Spark keeps rows in memory, to be sent to every executor.
MAX_BROADCAST_BYTES = 256 << 20


def _stored_bytes(column: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in a row besides its own eight."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
    if isinstance(kind, T.StructType):
        return sum((_stored_bytes(column[f.name], f.dataType) + 8 for f in kind.fields), F.lit(8).cast("long"))
    if isinstance(kind, T.ArrayType):
        def add(total: Column, x: Column) -> Column:
            return total + _stored_bytes(x, kind.elementType) + 8

        return F.coalesce(F.aggregate(column, F.lit(16).cast("long"), add), F.lit(0).cast("long"))
    if isinstance(kind, T.MapType):
        return _stored_bytes(F.map_entries(column), T.ArrayType(T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)])))
    return F.lit(0).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """The size of a row of `df` in memory: eight bytes a column, and what strings and arrays hold."""
    return sum((_stored_bytes(F.col(f"`{f.name}`"), f.dataType) + 8 for f in df.schema.fields), F.lit(16).cast("long"))


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether all rows of `df` together take at most `max_bytes`, measured on the rows themselves."""
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_bytes


def broadcast_within(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark `df` for broadcast if it fits; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for broadcast only after counting that it holds at most `max_rows`
    rows; otherwise leave it to a shuffle join. Meant for dimension-sized inputs, where
    the check reads little."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
