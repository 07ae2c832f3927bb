"""The daily report: forecast series of a list of named points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollengrid.functions.time import valid_time
from pollengrid.functions.values import nan_to_null

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("constituent_type", T.StringType()),
        T.StructField("valid_time", T.TimestampNTZType()),
        T.StructField("constituent_value", T.DoubleType()),
        T.StructField("ord", T.IntegerType()),
    ]
)


def location_series(points: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per named point, the distinct forecast rows at exactly its coordinates (no
    nearest search), in UTC and unclipped, numbered by valid time then species."""
    # Few points are asked for, so their rows are picked before repeats are dropped.
    j = forecast.join(points, ["latitude", "longitude"]).distinct()
    w = Window.partitionBy("name").orderBy(
        "valid_time", "constituent_type", F.col("constituent_value").asc_nulls_first(), "load_timestamp", "start_date"
    )
    return (
        j.select(
            "name",
            "constituent_type",
            valid_time(F.col("start_date"), F.col("forecast_time")).alias("valid_time"),
            nan_to_null(F.col("constituent_value")).alias("constituent_value"),
            "load_timestamp",
            "start_date",
        )
        .withColumn("ord", F.row_number().over(w).cast("int"))
        .select(*REPORT_SCHEMA.fieldNames())
    )


def locations_report(points: DataFrame, forecast: DataFrame, out_dir: str) -> DataFrame:
    """Write the series for the static report page as JSON lines, each point's rows
    together in one file and in chart order, and return the rows as written."""
    series = location_series(points, forecast)
    series.repartition("name").sortWithinPartitions("name", "ord").write.mode("errorifexists").json(out_dir)
    return series.sparkSession.read.schema(REPORT_SCHEMA).json(out_dir)
