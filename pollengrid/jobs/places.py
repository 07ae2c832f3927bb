"""Queries over the gazetteer and the geocoded places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid.functions.time import utc_offset_label, valid_time
from pollengrid import model as M
from pollengrid.jobs import inputs
from pollengrid.jobs.sql_parts import (
    COUNTRY_LIST,
    NOW_SQL,
    PARSED,
    PLACES,
    RANKED,
    SAMPLES,
    SPECIES,
    ZONES,
    local_time,
    nan_safe,
    offset_label,
    valid_time as vt_sql,
    with_ctes,
)
from pollengrid.operators import geo, search
from pollengrid.operators import series as S
from pollengrid.plans import alerts as A
from pollengrid.plans import geocode as GC
from pollengrid.plans import outlook as O
from pollengrid.sources import gazetteer as gz
from pollengrid.sources.session import materialize, new_work_dir
from pollengrid.sources.snapshot import VersionedTable


def gazetteer_scan(spark: SparkSession, root: str) -> DataFrame:
    lines = inputs.gazetteer_lines(spark, root)
    gz.per_line_rejects(lines).write.mode("errorifexists").parquet(new_work_dir(spark, "gazetteer-quarantine"))
    return gz.scan_lines(lines)


GAZETTEER_SCAN_SQL = nan_safe(
    with_ctes(PARSED) + """
        SELECT line_no, geonameid, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code,
          country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem,
          timezone, modification_date FROM g_scan"""
)


def gazetteer_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return gz.quarantine(inputs.gazetteer_lines(spark, root))


GAZETTEER_QUARANTINE_SQL = nan_safe(
    with_ctes(PARSED) + """
        SELECT line_no, reason FROM g_reason WHERE reason IS NOT NULL
        UNION ALL
        SELECT line_no, 'duplicate_id' FROM g_scan WHERE geonameid IN (
          SELECT geonameid FROM g_scan GROUP BY geonameid HAVING count(DISTINCT line) > 1)"""
)


def country_filter(spark: SparkSession, root: str) -> DataFrame:
    return geo.filter_countries(gz.scan_lines(inputs.gazetteer_lines(spark, root))).select(
        "line_no", "geonameid", "name", "country_code"
    )


COUNTRY_FILTER_SQL = nan_safe(
    with_ctes(PARSED) + f"""
        SELECT line_no, geonameid, name, country_code FROM g_scan WHERE country_code IN ({COUNTRY_LIST})"""
)


def bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    return geo.filter_box(gz.scan_lines(inputs.gazetteer_lines(spark, root))).select("line_no", "geonameid", "latitude", "longitude")


BBOX_FILTER_SQL = nan_safe(
    with_ctes(PARSED) + """
        SELECT line_no, geonameid, latitude, longitude FROM g_scan
        WHERE latitude BETWEEN 53.0 AND 70.05 AND longitude BETWEEN 10.0 AND 31.4"""
)


def geocode_places(spark: SparkSession, root: str) -> DataFrame:
    return inputs.places(spark, root)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return GC.stage_counts(inputs.gazetteer_lines(spark, root), inputs.places(spark, root))


STAGE_COUNTS_SQL = nan_safe(
    with_ctes(PLACES) + """
        SELECT stage, CAST(n AS BIGINT) AS row_count FROM (
          SELECT 'lines' AS stage, (SELECT count(*) FROM gazetteer_lines) AS n
          UNION ALL SELECT 'parsed', (SELECT count(*) FROM g_scan)
          UNION ALL SELECT 'unique', (SELECT count(*) FROM g_unique)
          UNION ALL SELECT 'in_country', (SELECT count(*) FROM g_country)
          UNION ALL SELECT 'in_box', (SELECT count(*) FROM g_box)
          UNION ALL SELECT 'loaded', (SELECT count(*) FROM places))"""
)


def places_per_country(spark: SparkSession, root: str) -> DataFrame:
    out = geo.places_per_country(inputs.places(spark, root))
    return out.select(F.col("rank").cast("int").alias("rank"), "country_code", "places")


PLACES_PER_COUNTRY_SQL = nan_safe(
    with_ctes(PLACES) + """
        SELECT CAST(row_number() OVER (ORDER BY places DESC, country_code) AS INTEGER) AS rank, country_code, places
        FROM (SELECT country_code, CAST(count(*) AS BIGINT) AS places FROM places GROUP BY ALL)
        ORDER BY places DESC, country_code LIMIT 20"""
)


def utc_offset_label_by_zone(spark: SparkSession, root: str) -> DataFrame:
    zones = gz.scan_lines(inputs.gazetteer_lines(spark, root)).select("timezone").distinct()
    now = F.lit(inputs.NOW).cast("timestamp_ntz")
    return zones.select("timezone", utc_offset_label(F.col("timezone"), now).alias("offset_label"))


UTC_OFFSET_LABEL_SQL = nan_safe(
    with_ctes(PARSED, ZONES) + f"""
        SELECT timezone, {offset_label('timezone', NOW_SQL)} AS offset_label FROM (SELECT DISTINCT timezone FROM g_scan)"""
)


def zone_local_times(spark: SparkSession, root: str) -> DataFrame:
    zones = gz.scan_lines(inputs.gazetteer_lines(spark, root)).select("timezone").distinct()
    times = inputs.live_forecast(spark, root).select(
        valid_time(F.col("start_date"), F.col("forecast_time")).alias("valid_time")
    ).distinct()
    return S.zone_times(zones, times)


ZONE_LOCAL_TIMES_SQL = nan_safe(
    with_ctes(PARSED, ZONES) + f"""
        SELECT z.timezone, t.valid_time, {local_time('t.valid_time', 'z.timezone')} AS local_time
        FROM (SELECT DISTINCT timezone FROM g_scan) z
        CROSS JOIN (SELECT DISTINCT {vt_sql()} AS valid_time FROM live_forecast) t"""
)


def place_forecast(spark: SparkSession, root: str) -> DataFrame:
    return O.place_forecast(inputs.places(spark, root), inputs.live_forecast(spark, root))


PLACE_FORECAST_SQL = nan_safe(
    with_ctes(PLACES) + """
        SELECT p.id, p.geoname_id, f.start_date, f.forecast_time, f.constituent_type,
          CASE WHEN isnan(f.constituent_value) THEN NULL ELSE f.constituent_value END AS constituent_value
        FROM places p JOIN live_forecast f ON f.latitude = p.grid_latitude AND f.longitude = p.grid_longitude"""
)


def place_labels(spark: SparkSession, root: str) -> DataFrame:
    return O.place_labels(inputs.places(spark, root), inputs.NOW)


PLACE_LABELS_SQL = nan_safe(
    with_ctes(PLACES, ZONES) + f"""
        SELECT geoname_id, name || ', ' || country_code AS suggestion_label,
          name || ' Local Time (' || {offset_label("coalesce(nullif(timezone, ''), 'UTC')", NOW_SQL)} || ')' AS time_label
        FROM places"""
)


def all_places_outlook(spark: SparkSession, root: str) -> DataFrame:
    return O.all_places_outlook(inputs.places(spark, root), inputs.live_forecast(spark, root), inputs.species(spark), inputs.NOW)


ALL_PLACES_OUTLOOK_SQL = nan_safe(
    with_ctes(SPECIES, PLACES, ZONES, SAMPLES, RANKED) + f"""
        SELECT p.geoname_id, r.rank, r.constituent_type, r.display_name, r.active, r.hours_above, r.peak, r.band,
          r.log_bound, {offset_label("coalesce(nullif(p.timezone, ''), 'UTC')", NOW_SQL)} AS offset_label
        FROM places p JOIN ranked r ON r.latitude = p.grid_latitude AND r.longitude = p.grid_longitude"""
)


def nearest_cell(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate place (allowed country, inside the box, repeats resolved) with
    its great-circle nearest grid point of the live forecast and the distance."""
    from pollengrid.plans.geocode import gazetteer_stages

    cand = gazetteer_stages(inputs.gazetteer_lines(spark, root))["in_box"].select("geonameid", "latitude", "longitude")
    out = geo.nearest_cell(cand, geo.grid_points(inputs.live_forecast(spark, root)), key="geonameid")
    return out.select("geonameid", "grid_latitude", "grid_longitude", "distance_km")


NEAREST_CELL_SQL = nan_safe(
    with_ctes(PLACES) + """
        SELECT geonameid, glat AS grid_latitude, glon AS grid_longitude, dist AS distance_km FROM g_near"""
)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten of the gazetteer places that geocoding goes on with, for a look before matching."""
    return geo.preview_places(gz.scan_lines(inputs.gazetteer_lines(spark, root)))


PREVIEW_SQL = nan_safe(
    with_ctes(PARSED) + f"""
        SELECT CAST(row_number() OVER (ORDER BY geonameid, line_no) AS INTEGER) AS ord, name, country_code, population, latitude, longitude
        FROM g_scan WHERE country_code IN ({COUNTRY_LIST}) AND latitude BETWEEN 53.0 AND 70.05 AND longitude BETWEEN 10.0 AND 31.4
        ORDER BY geonameid, line_no LIMIT 10"""
)


def replace_or_append(spark: SparkSession, root: str) -> DataFrame:
    """A places table after three deliveries: Finland's places replace all, the others are appended, and a second
    delivery of Finland's is refused because they are stored already."""
    places = materialize(inputs.places(spark, root))
    finland = F.col("country_code") == "FI"
    table = VersionedTable(spark, new_work_dir(spark, "places"), M.PLACES_SCHEMA)
    GC.load_deliveries(table, [(places, "replace"), (places.where(finland), "replace"), (places.where(~finland), "append"), (places.where(finland), "append")])
    return table.current()


REPLACE_OR_APPEND_SQL = nan_safe(
    with_ctes(PLACES) + f"""
        SELECT CAST(row_number() OVER (ORDER BY country_code <> 'FI', geoname_id) AS INTEGER) AS id, geoname_id, name, ascii_name,
          country_code, admin1_code, population, timezone, latitude, longitude, grid_latitude, grid_longitude, {NOW_SQL} AS created_at
        FROM places"""
)


def alert_periods(spark: SparkSession, root: str) -> DataFrame:
    """The unbroken periods in which a species is forecast at High or above, for every place."""
    return A.alert_periods(inputs.places(spark, root), inputs.live_forecast(spark, root), inputs.species(spark))


_BAND = "CASE WHEN {v} IS NULL OR low IS NULL THEN NULL WHEN {v} <= low THEN 'Low' WHEN {v} <= medium THEN 'Medium' WHEN {v} <= high THEN 'High' ELSE 'Very High' END"

ALERT_PERIODS_SQL = nan_safe(
    with_ctes(SPECIES, PLACES) + f""",
        severe AS (
          SELECT latitude, longitude, constituent_type, {vt_sql()} AS valid_time, max(constituent_value) AS v, low, medium, high
          FROM live_forecast JOIN species USING (constituent_type)
          WHERE NOT isnan(constituent_value) AND constituent_value > medium GROUP BY ALL),
        marked AS (
          SELECT s.*, NOT EXISTS (SELECT 1 FROM severe b WHERE b.latitude = s.latitude AND b.longitude = s.longitude
            AND b.constituent_type = s.constituent_type AND b.valid_time = s.valid_time - INTERVAL 1 HOUR) AS opens FROM severe s),
        numbered AS (
          SELECT *, sum(opens::INTEGER) OVER (PARTITION BY latitude, longitude, constituent_type, minute(valid_time) ORDER BY valid_time) AS period FROM marked),
        periods AS (
          SELECT latitude, longitude, constituent_type, min(valid_time) AS first_time, max(valid_time) AS last_time, count(*) AS hours,
            max(v) AS peak, low, medium, high
          FROM numbered GROUP BY latitude, longitude, constituent_type, minute(valid_time), period, low, medium, high)
        SELECT geoname_id, constituent_type, first_time, last_time, hours, peak, {_BAND.format(v='peak')} AS band
        FROM places JOIN periods p ON p.latitude = grid_latitude AND p.longitude = grid_longitude"""
)


def population_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How many places and residents face each severity band, by country, local day and species."""
    return A.population_exposure(inputs.places(spark, root), inputs.live_forecast(spark, root), inputs.species(spark))


POPULATION_EXPOSURE_SQL = nan_safe(
    with_ctes(SPECIES, PLACES, ZONES) + f""",
        per_place AS (
          SELECT p.geoname_id, p.country_code, p.population, f.constituent_type,
            CAST({local_time(vt_sql(), 'p.timezone')} AS DATE) AS day,
            max(CASE WHEN isnan(constituent_value) THEN NULL ELSE constituent_value END) AS v
          FROM places p JOIN live_forecast f ON f.latitude = p.grid_latitude AND f.longitude = p.grid_longitude GROUP BY ALL)
        SELECT country_code, day, constituent_type, {_BAND.format(v='v')} AS band, count(*) AS places,
          CAST(sum(coalesce(population, 0)) AS BIGINT) AS residents
        FROM per_place LEFT JOIN species USING (constituent_type) GROUP BY ALL"""
)


def alert_areas(spark: SparkSession, root: str) -> DataFrame:
    """Connected warning areas by day and species, with the people who live there."""
    return A.alert_areas(inputs.places(spark, root), inputs.live_forecast(spark, root), inputs.species(spark))


ALERT_AREAS_SQL = nan_safe(
    with_ctes(SPECIES, PLACES).replace("WITH ", "WITH RECURSIVE ", 1) + f""",
        severe AS (
          SELECT CAST({vt_sql()} AS DATE) AS day, constituent_type, latitude, longitude, max(constituent_value) AS v, low, medium, high
          FROM live_forecast JOIN species USING (constituent_type)
          WHERE NOT isnan(constituent_value) AND constituent_value > medium GROUP BY ALL),
        reach AS (
          SELECT day, constituent_type, latitude, longitude, latitude AS to_latitude, longitude AS to_longitude FROM severe
          UNION
          SELECT r.day, r.constituent_type, r.latitude, r.longitude, s.latitude, s.longitude FROM reach r JOIN severe s
            ON s.day = r.day AND s.constituent_type = r.constituent_type
            AND abs(s.latitude - r.to_latitude) <= 0.1 AND abs(s.longitude - r.to_longitude) <= 0.1),
        member AS (
          SELECT day, constituent_type, latitude, longitude, min((to_latitude, to_longitude)) AS area FROM reach GROUP BY ALL),
        living AS (SELECT grid_latitude, grid_longitude, count(*) AS n, sum(coalesce(population, 0)) AS people FROM places GROUP BY ALL),
        areas AS (
          SELECT day, constituent_type, area, count(*) AS cells, max(v) AS peak, low, medium, high,
            CAST(coalesce(sum(n), 0) AS BIGINT) AS places, CAST(coalesce(sum(people), 0) AS BIGINT) AS residents
          FROM member JOIN severe USING (day, constituent_type, latitude, longitude)
            LEFT JOIN living ON grid_latitude = latitude AND grid_longitude = longitude
          GROUP BY ALL)
        SELECT day, constituent_type, area[1] AS latitude, area[2] AS longitude, cells, peak, {_BAND.format(v='peak')} AS band, places, residents
        FROM areas"""
)


def unreachable_places(spark: SparkSession, root: str) -> DataFrame:
    """Places that no typed name leads to, and whether users get another place's forecast for them."""
    return search.unreachable_places(materialize(inputs.places(spark, root)))


UNREACHABLE_PLACES_SQL = nan_safe(
    with_ctes(PLACES) + r""",
        keys AS (SELECT geoname_id, lower(name) AS key FROM places UNION SELECT geoname_id, lower(ascii_name) FROM places),
        answers AS (
          SELECT key, p.* FROM keys JOIN places p USING (geoname_id) WHERE NOT regexp_matches(key, '^\s|\s$')
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY population DESC NULLS LAST, geoname_id) = 1)
        SELECT p.geoname_id, p.name, p.country_code, p.population, a.geoname_id AS served_by,
          a.grid_latitude = p.grid_latitude AND a.grid_longitude = p.grid_longitude AS same_forecast
        FROM places p LEFT JOIN answers a ON a.key = lower(p.ascii_name)
        WHERE p.geoname_id NOT IN (SELECT geoname_id FROM answers)"""
)
