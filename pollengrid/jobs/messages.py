"""Queries over landed grid messages: flattening, inventory, validation and the refresh that publishes a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid import model as M
from pollengrid.jobs import inputs
from pollengrid.jobs.sql_parts import MESSAGES, NOW_SQL, PLACES, SILVER_NEWEST, SPECIES, ZONES, local_time, nan_safe, with_ctes
from pollengrid.operators import grid, history, quality
from pollengrid.plans import alerts as A
from pollengrid.plans import refresh as R
from pollengrid.sources.session import materialize, new_work_dir
from pollengrid.sources.snapshot import VersionedTable


def grid_flatten(spark: SparkSession, root: str) -> DataFrame:
    return grid.flatten(grid.distinct_messages(inputs.grib_messages(spark, root)))


GRID_FLATTEN_SQL = nan_safe(
    with_ctes(MESSAGES) + """
        SELECT source_file, message_no, pos, constituent_type, date, hour, forecast_time, lat, lon, value FROM flat"""
)


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return grid.malformed_messages(inputs.grib_messages(spark, root))


MESSAGE_QUARANTINE_SQL = nan_safe(
    with_ctes(MESSAGES) + """
        SELECT source_file, message_no, constituent_type, forecast_time, CAST(len(lats) AS INTEGER) AS n_lats,
          CAST(len(lons) AS INTEGER) AS n_lons, CAST(len(values) AS INTEGER) AS n_values
        FROM dmsg WHERE NOT (len(lats) = len(lons) AND len(lons) = len(values))"""
)


def request_subset(spark: SparkSession, root: str) -> DataFrame:
    return grid.select_forecast(inputs.grib_messages(spark, root))


REQUEST_SUBSET_SQL = nan_safe(
    with_ctes(MESSAGES) + """
        SELECT source_file, message_no, pos, constituent_type, date, hour, forecast_time, lat, lon, value FROM flat
        WHERE date = (SELECT max(date) FROM grib_messages) AND hour = 0
          AND constituent_type IN ('Alnus', 'Betula', 'Poaceae', 'Ambrosia', 'Artemisia', '64002')
          AND forecast_time BETWEEN 0 AND 96 AND lat BETWEEN 53.0 AND 70.05 AND lon BETWEEN 10.0 AND 31.4"""
)


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return grid.latest_run(inputs.grib_messages(spark, root))


LATEST_RUN_SQL = nan_safe(
    with_ctes(MESSAGES) + """
        SELECT run_id, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS message_rows,
          min(make_timestamp(date // 10000, (date // 100) % 100, date % 100, hour, 0, 0)) AS start_date
        FROM msg WHERE run_id = (SELECT max(run_id) FROM msg) GROUP BY run_id"""
)


def run_inventory(spark: SparkSession, root: str) -> DataFrame:
    return grid.run_inventory(inputs.grib_messages(spark, root))


RUN_INVENTORY_SQL = nan_safe(
    """
        WITH m AS (SELECT *, regexp_extract(source_file, '([0-9]{8}_[0-9]{6})', 1) AS run_id,
                     len(lats) = len(lons) AND len(lons) = len(values) AS ok,
                     make_timestamp(date // 10000, (date // 100) % 100, date % 100, hour, 0, 0) AS sd
                   FROM grib_messages),
        rows_per AS (SELECT source_file, count(*) AS message_rows FROM m GROUP BY ALL),
        d AS (SELECT DISTINCT ON (source_file, message_no) * FROM m),
        per AS (
          SELECT source_file, any_value(run_id) AS run_id, min(sd) AS start_date, max(landed_at) AS landed_at,
            count(*) AS messages, count(*) FILTER (WHERE NOT ok) AS malformed,
            count(DISTINCT constituent_type) FILTER (WHERE ok) AS species,
            count(DISTINCT forecast_time) FILTER (WHERE ok) AS leads,
            coalesce(sum(len(values)) FILTER (WHERE ok), 0) AS cells,
            coalesce(sum(len(list_filter(values, lambda x: x IS NULL OR isnan(x)))) FILTER (WHERE ok), 0) AS missing_values
          FROM d GROUP BY source_file)
        SELECT p.source_file, run_id, start_date, landed_at, CAST(r.message_rows AS BIGINT) AS message_rows,
          CAST(messages AS BIGINT) AS messages, CAST(malformed AS BIGINT) AS malformed,
          CAST(species AS BIGINT) AS species, CAST(leads AS BIGINT) AS leads, CAST(cells AS BIGINT) AS cells,
          CAST(missing_values AS BIGINT) AS missing_values,
          species >= 6 AND cells >= 1000 AND missing_values = 0 AS passes
        FROM per p JOIN rows_per r USING (source_file)"""
)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    return grid.silver_rows(inputs.grib_messages(spark, root), dedupe=False)


UNION_BATCHES_SQL = nan_safe(
    """
        WITH m AS (SELECT *, regexp_extract(source_file, '([0-9]{8}_[0-9]{6})', 1) AS run_id FROM grib_messages
                   WHERE len(lats) = len(lons) AND len(lons) = len(values))
        SELECT run_id, constituent_type, lats[i] AS lat, lons[i] AS lon,
          CASE WHEN isnan(values[i]) THEN NULL ELSE values[i] END AS constituent_value, forecast_time,
          make_timestamp(date // 10000, (date // 100) % 100, date % 100, hour, 0, 0) AS start_date
        FROM m, range(1, len(values) + 1) t(i)"""
)


def _newest_silver(spark, root) -> DataFrame:
    return grid.silver_rows(grid.newest_stamp_rows(inputs.grib_messages(spark, root)))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate(_newest_silver(spark, root))


QUALITY_GATE_SQL = nan_safe(
    with_ctes(MESSAGES, SILVER_NEWEST) + """
        SELECT rows, species, species >= 6 AND rows >= 1000 AS passed,
          CASE WHEN species < 6 THEN 'species' WHEN rows < 1000 THEN 'rows' END AS reason
        FROM (SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT constituent_type) AS BIGINT) AS species
              FROM silver)"""
)


def conform_forecast(spark: SparkSession, root: str) -> DataFrame:
    return grid.conform_forecast(_newest_silver(spark, root), inputs.NOW)


CONFORM_FORECAST_SQL = nan_safe(
    with_ctes(MESSAGES, SILVER_NEWEST) + f"""
        SELECT start_date, {NOW_SQL} AS load_timestamp, constituent_type, round(lat, 6)::DECIMAL(9,6) AS latitude,
          round(lon, 6)::DECIMAL(9,6) AS longitude, constituent_value, forecast_time FROM silver"""
)


def transform_run(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "transform")
    out = R.transform_run(inputs.grib_messages(spark, root), f"{work}/silver", f"{work}/quarantine")
    return out["silver"].select(*M.SILVER_COLUMNS)


TRANSFORM_RUN_SQL = nan_safe(
    with_ctes(MESSAGES, SILVER_NEWEST) + " SELECT * FROM silver"
)


def file_stats(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "transform")
    out = R.transform_run(inputs.grib_messages(spark, root), f"{work}/silver")
    return out["stats"].withColumn("run_id", F.lit(out["run_id"]))


def _seeded_live(spark, root) -> VersionedTable:
    table = R.live_table(spark, new_work_dir(spark, "live"))
    R.seed_live(table, inputs.live_forecast(spark, root))
    return table


def load_run(spark: SparkSession, root: str) -> DataFrame:
    table = _seeded_live(spark, root)
    R.load_run(_newest_silver(spark, root), table, inputs.NOW, note="load_run")
    return table.current()


LOAD_RUN_SQL = nan_safe(
    with_ctes(MESSAGES, SILVER_NEWEST) + f""",
staged AS (SELECT start_date, {NOW_SQL} AS load_timestamp, constituent_type,
             TRY_CAST(round(lat, 6) AS DECIMAL(9,6)) AS latitude, TRY_CAST(round(lon, 6) AS DECIMAL(9,6)) AS longitude,
             constituent_value, forecast_time FROM silver),
verdict AS (SELECT count(*) >= 1000 AND count(DISTINCT constituent_type) >= 6
                AND count(*) FILTER (WHERE constituent_value IS NULL OR isnan(constituent_value)) = 0
                AND count(*) FILTER (WHERE length(constituent_type) > 50) = 0
                AND count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR start_date IS NULL
                                       OR constituent_type IS NULL OR forecast_time IS NULL) = 0 AS passed
            FROM staged)
SELECT * FROM staged WHERE (SELECT passed FROM verdict)
UNION ALL
SELECT * FROM live_forecast WHERE NOT (SELECT passed FROM verdict)"""
)
# The refresh publishes the newest run exactly as loading does.
REFRESH_FORECAST_SQL = LOAD_RUN_SQL


def refresh_forecast(spark: SparkSession, root: str) -> DataFrame:
    table = _seeded_live(spark, root)
    R.refresh_forecast(inputs.grib_messages(spark, root), table, new_work_dir(spark, "refresh"), inputs.NOW)
    return table.current()


def refresh_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    from pollengrid.streaming.refresh import refresh_on_arrival as run_stream

    table = _seeded_live(spark, root)
    work = new_work_dir(spark, "arrivals")
    run_stream(spark, f"{root}/grib_messages*.parquet", table, f"{work}/checkpoint", f"{work}/quarantine")
    return table.current()


def forecast_archive(spark: SparkSession, root: str) -> DataFrame:
    """The history of all landed runs: for each grid point, species and hour the value of the newest run that has one."""
    return history.forecast_archive(inputs.grib_messages(spark, root))


_READINGS = """
readings AS (
  SELECT round(lat, 6)::DECIMAL(9,6) AS latitude, round(lon, 6)::DECIMAL(9,6) AS longitude, constituent_type,
    start_date + forecast_time * INTERVAL 1 HOUR AS valid_time, start_date, forecast_time, value AS constituent_value,
    landed_at, source_file, message_no, pos
  FROM flat JOIN (SELECT DISTINCT source_file, message_no, landed_at FROM grib_messages) USING (source_file, message_no)
  WHERE value IS NOT NULL),
per_run AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY latitude, longitude, constituent_type, valid_time, start_date
    ORDER BY landed_at DESC, source_file DESC, message_no DESC, pos DESC) = 1),
archive AS (
  SELECT * FROM per_run QUALIFY row_number() OVER (PARTITION BY latitude, longitude, constituent_type, valid_time
    ORDER BY start_date DESC) = 1)"""

FORECAST_ARCHIVE_SQL = nan_safe(
    with_ctes(MESSAGES, _READINGS) + """
        SELECT latitude, longitude, constituent_type, valid_time, start_date, forecast_time, constituent_value FROM archive"""
)


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """How far earlier runs were off, by species and age of the run."""
    return history.forecast_skill(inputs.grib_messages(spark, root))


FORECAST_SKILL_SQL = nan_safe(
    with_ctes(MESSAGES, _READINGS) + """
        SELECT r.constituent_type, date_diff('hour', r.start_date, a.start_date) AS hours_older, count(*) AS pairs,
          avg(r.constituent_value - a.constituent_value) AS bias, avg(abs(r.constituent_value - a.constituent_value)) AS mean_abs_error
        FROM per_run r JOIN archive a USING (latitude, longitude, constituent_type, valid_time)
        WHERE r.start_date < a.start_date GROUP BY ALL"""
)


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Start, middle and end of each species' season at every grid point, by year."""
    return history.season_calendar(inputs.grib_messages(spark, root))


SEASON_CALENDAR_SQL = nan_safe(
    with_ctes(MESSAGES, _READINGS) + """,
        levels AS (
          SELECT latitude, longitude, constituent_type, CAST(valid_time AS DATE) AS day, avg(greatest(constituent_value, 0)) AS level
          FROM archive GROUP BY ALL),
        totals AS (
          SELECT latitude, longitude, constituent_type, year(day) AS year, count(*) AS days, sum(level) AS total FROM levels GROUP BY ALL),
        sums AS (
          SELECT t.*, a.day, (SELECT sum(level) FROM levels b WHERE b.latitude = a.latitude AND b.longitude = a.longitude
            AND b.constituent_type = a.constituent_type AND year(b.day) = year(a.day) AND b.day <= a.day) + 1e-9 * total AS so_far
          FROM levels a JOIN totals t ON t.latitude = a.latitude AND t.longitude = a.longitude
            AND t.constituent_type = a.constituent_type AND t.year = year(a.day))
        SELECT latitude, longitude, constituent_type, CAST(year AS INTEGER) AS year, days, total,
          min(day) FILTER (WHERE total > 0 AND so_far > 0.05 * total) AS start_day,
          min(day) FILTER (WHERE total > 0 AND so_far > 0.5 * total) AS middle_day,
          min(day) FILTER (WHERE total > 0 AND so_far > 0.95 * total) AS end_day
        FROM sums GROUP BY latitude, longitude, constituent_type, year, days, total"""
)


def alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that the refresh makes new, raises, lowers or cancels, for every place of the replaced forecast. A rejected
    run leaves the forecast as it was and so changes nothing."""
    before = inputs.live_forecast(spark, root)
    return A.alert_changes(inputs.places(spark, root), before, refresh_forecast(spark, root), inputs.species(spark))


def _periods(name: str, table: str) -> str:
    return f"""
{name}_hours AS (
  SELECT latitude, longitude, constituent_type, start_date + forecast_time * INTERVAL 1 HOUR AS t, max(constituent_value) AS v, medium, high
  FROM {table} JOIN species USING (constituent_type) WHERE NOT isnan(constituent_value) AND constituent_value > medium GROUP BY ALL),
{name}_marked AS (
  SELECT s.*, NOT EXISTS (SELECT 1 FROM {name}_hours b WHERE b.latitude = s.latitude AND b.longitude = s.longitude
    AND b.constituent_type = s.constituent_type AND b.t = s.t - INTERVAL 1 HOUR) AS opens FROM {name}_hours s),
{name}_numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY latitude, longitude, constituent_type, minute(t) ORDER BY t) AS period FROM {name}_marked),
{name}_periods AS (
  SELECT latitude, longitude, constituent_type, min(t) AS first_time, max(t) AS last_time, list(t) AS hours,
    CASE WHEN max(v) > high THEN 'Very High' ELSE 'High' END AS band
  FROM {name}_numbered GROUP BY latitude, longitude, constituent_type, minute(t), period, high)"""


ALERT_CHANGES_SQL = nan_safe(
    with_ctes(SPECIES, PLACES) + f""",
refreshed AS ({REFRESH_FORECAST_SQL}),
{_periods('old', 'live_forecast')},
{_periods('new', 'refreshed')},
met AS (
  SELECT n.*, o.first_time AS old_first_time, o.band AS old_band FROM new_periods n JOIN old_periods o
    ON o.latitude = n.latitude AND o.longitude = n.longitude AND o.constituent_type = n.constituent_type AND list_has_any(o.hours, n.hours)),
compared AS (
  SELECT n.latitude, n.longitude, n.constituent_type, n.first_time, n.last_time, n.band, max(m.old_band = 'Very High') AS was_very_high
  FROM new_periods n LEFT JOIN met m USING (latitude, longitude, constituent_type, first_time) GROUP BY ALL),
changes AS (
  SELECT latitude, longitude, constituent_type, first_time, last_time,
    CASE WHEN was_very_high IS NULL THEN 'new' WHEN was_very_high THEN 'lowered' ELSE 'raised' END AS change, band,
    CASE WHEN was_very_high THEN 'Very High' WHEN NOT was_very_high THEN 'High' END AS old_band
  FROM compared WHERE was_very_high IS NULL OR was_very_high <> (band = 'Very High')
  UNION ALL
  SELECT latitude, longitude, constituent_type, first_time, last_time, 'cancelled', band, band FROM old_periods o
  WHERE NOT EXISTS (SELECT 1 FROM met m WHERE m.latitude = o.latitude AND m.longitude = o.longitude
      AND m.constituent_type = o.constituent_type AND m.old_first_time = o.first_time)
    AND first_time <= (SELECT max(start_date + forecast_time * INTERVAL 1 HOUR) FROM refreshed)
    AND last_time >= (SELECT min(start_date + forecast_time * INTERVAL 1 HOUR) FROM refreshed))
SELECT geoname_id, constituent_type, first_time, last_time, change, band, old_band
FROM places JOIN changes c ON c.latitude = grid_latitude AND c.longitude = grid_longitude"""
)


def symptom_hours(spark: SparkSession, root: str) -> DataFrame:
    """For every place, the local hours of the day at which each species is usually high, from all landed runs."""
    archive = materialize(forecast_archive(spark, root))
    return A.symptom_hours(inputs.places(spark, root), archive, inputs.species(spark))


SYMPTOM_HOURS_SQL = nan_safe(
    with_ctes(MESSAGES, _READINGS, SPECIES, PLACES, ZONES) + f""",
        per_place AS (
          SELECT p.geoname_id, a.constituent_type, CAST(hour({local_time('a.valid_time', 'p.timezone')}) AS INTEGER) AS local_hour, a.constituent_value AS v
          FROM places p JOIN archive a ON a.latitude = p.grid_latitude AND a.longitude = p.grid_longitude)
        SELECT geoname_id, constituent_type, local_hour, count(*) AS samples, median(v) AS median_value,
          avg(CASE WHEN v > medium THEN 1 WHEN v <= medium THEN 0 END) AS severe_share
        FROM per_place LEFT JOIN species USING (constituent_type) GROUP BY ALL"""
)
