"""The daily report of named points and the regional replica sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid import model as M
from pollengrid.jobs import inputs
from pollengrid.jobs.sql_parts import SAMPLES, nan_safe, valid_time as vt_sql, with_ctes
from pollengrid.plans import sync as SY
from pollengrid.sources.session import new_work_dir
from pollengrid.sources.snapshot import VersionedTable


def cell_series(spark: SparkSession, root: str) -> DataFrame:
    w, f = inputs.watch_points(spark, root), inputs.live_forecast(spark, root)
    j = w.join(f, (w["latitude"] == f["latitude"]) & (w["longitude"] == f["longitude"]))
    return j.select(
        "name", "start_date", "forecast_time", "constituent_type",
        F.nanvl(F.col("constituent_value"), F.lit(None).cast("double")).alias("constituent_value"),
    )


CELL_SERIES_SQL = nan_safe(
    f"""
        SELECT w.name, f.start_date, f.forecast_time, f.constituent_type,
          CASE WHEN isnan(f.constituent_value) THEN NULL ELSE f.constituent_value END AS constituent_value
        FROM watch_points w JOIN live_forecast f ON f.latitude = w.latitude AND f.longitude = w.longitude"""
)


def locations_report(spark: SparkSession, root: str) -> DataFrame:
    from pollengrid.plans.report import locations_report as report

    return report(inputs.watch_points(spark, root), inputs.live_forecast(spark, root), new_work_dir(spark, "report"))


LOCATIONS_REPORT_SQL = nan_safe(
    with_ctes(SAMPLES) + f"""
        SELECT w.name, s.constituent_type, {vt_sql('s.start_date', 's.forecast_time')} AS valid_time,
          CASE WHEN isnan(s.constituent_value) THEN NULL ELSE s.constituent_value END AS constituent_value,
          CAST(row_number() OVER (PARTITION BY w.name ORDER BY {vt_sql('s.start_date', 's.forecast_time')},
            s.constituent_type, CASE WHEN isnan(s.constituent_value) THEN NULL ELSE s.constituent_value END NULLS FIRST,
            s.load_timestamp, s.start_date) AS INTEGER) AS ord
        FROM watch_points w JOIN samples s ON s.latitude = w.latitude AND s.longitude = w.longitude"""
)


def regional_sync(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "replica")
    return SY.sync_region(
        inputs.live_forecast(spark, root), inputs.places(spark, root), f"{work}/extracts",
        VersionedTable(spark, f"{work}/forecast", M.FORECAST_SCHEMA),
        VersionedTable(spark, f"{work}/places", M.PLACES_SCHEMA),
    )
