"""Queries over the live (served) forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid import model as M
from pollengrid.jobs import inputs
from pollengrid.jobs.sql_parts import (
    CLIPPED,
    RANKED,
    SAMPLES,
    SPECIES,
    VALUE_OR_NULL,
    nan_safe,
    valid_time as vt_sql,
    with_ctes,
)
from pollengrid.operators import geo, quality
from pollengrid.operators import series as S
from pollengrid.plans import sync as SY
from pollengrid.sources.files import write_clustered
from pollengrid.sources.session import new_work_dir
from pollengrid.sources.snapshot import VersionedTable


def distinct_grid(spark: SparkSession, root: str) -> DataFrame:
    return geo.grid_points(inputs.live_forecast(spark, root))


DISTINCT_GRID_SQL = nan_safe(
    "SELECT DISTINCT latitude, longitude FROM live_forecast"
)


def distinct_species(spark: SparkSession, root: str) -> DataFrame:
    return quality.species_count(inputs.live_forecast(spark, root))


DISTINCT_SPECIES_SQL = nan_safe(
    "SELECT CAST(count(DISTINCT constituent_type) AS BIGINT) AS species, "
                        "CAST(count(*) AS BIGINT) AS rows FROM live_forecast"
)


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(inputs.live_forecast(spark, root))


CONSTRAINT_CHECK_SQL = nan_safe(
    """
        SELECT rule, CAST(v AS BIGINT) AS violations FROM (
          SELECT 'null_start_date' AS rule, count(*) FILTER (WHERE start_date IS NULL) AS v FROM live_forecast
          UNION ALL SELECT 'null_load_timestamp', count(*) FILTER (WHERE load_timestamp IS NULL) FROM live_forecast
          UNION ALL SELECT 'null_constituent_type', count(*) FILTER (WHERE constituent_type IS NULL) FROM live_forecast
          UNION ALL SELECT 'null_latitude', count(*) FILTER (WHERE latitude IS NULL) FROM live_forecast
          UNION ALL SELECT 'null_longitude', count(*) FILTER (WHERE longitude IS NULL) FROM live_forecast
          UNION ALL SELECT 'null_constituent_value', count(*) FILTER (WHERE constituent_value IS NULL) FROM live_forecast
          UNION ALL SELECT 'null_forecast_time', count(*) FILTER (WHERE forecast_time IS NULL) FROM live_forecast
          UNION ALL SELECT 'nan_constituent_value', count(*) FILTER (WHERE isnan(constituent_value)) FROM live_forecast
          UNION ALL SELECT 'long_constituent_type', count(*) FILTER (WHERE length(constituent_type) > 50) FROM live_forecast)"""
)


def species_lookup(spark: SparkSession, root: str) -> DataFrame:
    return S.species_lookup(inputs.live_forecast(spark, root), inputs.species(spark))


SPECIES_LOOKUP_SQL = nan_safe(
    with_ctes(SPECIES) + """
        SELECT k.constituent_type, coalesce(d.display_name, k.constituent_type) AS display_name,
          d.low, d.medium, d.high, d.display_name IS NOT NULL AS known
        FROM (SELECT DISTINCT constituent_type FROM live_forecast) k LEFT JOIN species d USING (constituent_type)"""
)


def species_peak(spark: SparkSession, root: str) -> DataFrame:
    return S.species_peak(inputs.live_forecast(spark, root), inputs.species(spark))


SPECIES_PEAK_SQL = nan_safe(
    with_ctes(SPECIES) + f"""
        SELECT latitude, longitude, constituent_type, peak,
          CAST(greatest(ceil(log10(5.0 * coalesce(d.high, 200))), coalesce(ceil(log10(peak)), 0)) AS INTEGER) AS log_bound
        FROM (SELECT latitude, longitude, constituent_type, max({CLIPPED}) AS peak FROM live_forecast GROUP BY ALL) p
        LEFT JOIN species d USING (constituent_type)"""
)


def species_activity(spark: SparkSession, root: str) -> DataFrame:
    return S.species_activity(S.cell_samples(inputs.live_forecast(spark, root)))


SPECIES_ACTIVITY_SQL = nan_safe(
    with_ctes(SAMPLES) + """
        SELECT latitude, longitude, constituent_type,
          CAST(count(*) FILTER (WHERE NOT isnan(constituent_value) AND constituent_value > 1) AS BIGINT) AS hours_above,
          count(*) FILTER (WHERE NOT isnan(constituent_value) AND constituent_value > 1) >= 10 AS active
        FROM samples GROUP BY ALL"""
)


def species_ranking(spark: SparkSession, root: str) -> DataFrame:
    summary = S.species_summary(S.cell_samples(inputs.live_forecast(spark, root)), inputs.species(spark))
    return summary.select(*S.CELL_SPECIES, "display_name", "active", F.col("rank").cast("int").alias("rank"))


SPECIES_RANKING_SQL = nan_safe(
    with_ctes(SPECIES, SAMPLES, RANKED) +
        " SELECT latitude, longitude, constituent_type, display_name, active, rank FROM ranked"
)


def series_collect(spark: SparkSession, root: str) -> DataFrame:
    return S.series_collect(S.cell_samples(inputs.live_forecast(spark, root)))


SERIES_COLLECT_SQL = nan_safe(
    with_ctes(SAMPLES) + f"""
        SELECT latitude, longitude, constituent_type,
          list({{'valid_time': {vt_sql()}, 'value': {VALUE_OR_NULL}}} ORDER BY {vt_sql()}, {VALUE_OR_NULL} NULLS FIRST) AS points
        FROM samples GROUP BY ALL"""
)


def cell_activity_map(spark: SparkSession, root: str) -> DataFrame:
    return S.cell_activity_map(S.species_summary(S.cell_samples(inputs.live_forecast(spark, root)), inputs.species(spark)))


CELL_ACTIVITY_MAP_SQL = nan_safe(
    with_ctes(SPECIES, SAMPLES, RANKED) + """
        SELECT latitude, longitude, CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_species,
          arg_min(constituent_type, rank) AS leading_type, arg_min(display_name, rank) AS leading_name,
          arg_min(peak, rank) AS leading_peak, arg_min(band, rank) AS leading_band
        FROM ranked GROUP BY ALL"""
)


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    return S.forecast_bands(inputs.live_forecast(spark, root), inputs.species(spark))


FORECAST_BANDS_SQL = nan_safe(
    with_ctes(SPECIES) + """
        SELECT constituent_type, band, CAST(count(*) AS BIGINT) AS rows FROM (
          SELECT f.constituent_type, CASE
            WHEN f.constituent_value IS NULL OR isnan(f.constituent_value) OR d.low IS NULL THEN NULL
            WHEN f.constituent_value <= d.low THEN 'Low' WHEN f.constituent_value <= d.medium THEN 'Medium'
            WHEN f.constituent_value <= d.high THEN 'High' ELSE 'Very High' END AS band
          FROM live_forecast f LEFT JOIN species d USING (constituent_type)) GROUP BY ALL"""
)


def ordered_extract(spark: SparkSession, root: str) -> DataFrame:
    return SY.ordered_extract(inputs.live_forecast(spark, root))


ORDERED_EXTRACT_SQL = nan_safe(
    """
        SELECT CAST(row_number() OVER (ORDER BY start_date, forecast_time, constituent_type, latitude, longitude,
            constituent_value NULLS FIRST) AS BIGINT) AS ord, *
        FROM live_forecast"""
)


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return SY.csv_roundtrip(inputs.live_forecast(spark, root), new_work_dir(spark, "csv-extract"))


CSV_ROUNDTRIP_SQL = nan_safe(
    "SELECT * FROM live_forecast"
)


def cluster_by_location(spark: SparkSession, root: str) -> DataFrame:
    path = write_clustered(inputs.live_forecast(spark, root), new_work_dir(spark, "clustered"), ["latitude", "longitude"])
    return spark.read.schema(M.FORECAST_SCHEMA).parquet(path)


CLUSTER_BY_LOCATION_SQL = nan_safe(
    "SELECT * FROM live_forecast"
)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the live forecast as a new version of a versioned table after the
    constraint check; returns the table's publication history."""
    table = VersionedTable(spark, new_work_dir(spark, "snapshot"), M.FORECAST_SCHEMA)

    def validate(staged):
        v = quality.constraint_violations(staged).agg(F.sum("violations").alias("bad")).collect()[0]
        return v["bad"] == 0, None if v["bad"] == 0 else "constraints", staged.count()

    table.publish(inputs.live_forecast(spark, root), validate, note="snapshot")
    return table.history()
