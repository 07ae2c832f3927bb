"""SQL fragments shared by the queries' reference statements.

Each query module keeps, beside its job, a DuckDB statement of what the job returns
(`<NAME>_SQL`). The statements are written independently of the Spark code (plain
joins, a brute-force nearest grid point, whole-table windows) and run over the same
tables registered as views under their names; tests compare the two. The fragments
here are common table expressions the statements share.
"""

import re

def nan_safe(sql: str) -> str:
    # DuckDB folds isnan() to false from Parquet min/max statistics, which do not
    # record NaN; testing the text form avoids that.
    return re.sub(r"isnan\(([^()]+)\)", r"(CAST(\1 AS VARCHAR) IN ('nan', '-nan'))", sql)


SPECIES = """species(constituent_type, display_name, low, medium, high) AS (
  VALUES ('Alnus', 'Alder / Leppä', 10, 100, 200), ('Betula', 'Birch / Koivu', 10, 100, 200),
         ('Poaceae', 'Grasses / Heinät', 3, 50, 100), ('Ambrosia', 'Ragweed / Tuoksukki', 3, 50, 100),
         ('Artemisia', 'Mugwort / Pujo', 10, 100, 200), ('64002', 'Olive / Oliivi', 10, 100, 200))"""

COUNTRY_LIST = ("'AD','AL','AT','AX','BA','BE','BG','BY','CH','CY','CZ','DE','DK','EE','ES','FI','FO','FR',"
             "'GB','GG','GI','GR','HR','HU','IE','IM','IS','IT','JE','LI','LT','LU','LV','MC','MD','ME',"
             "'MK','MT','NL','NO','PL','PT','RO','RS','SE','SI','SK','SM','UA','VA','XK'")

NOW_SQL = "TIMESTAMP '2026-03-28 12:00:00'"

INT_RE = r"'[+-]?[0-9]+'"

REAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

def typed_number(col: str, typ: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({col}_s, {pattern}) THEN TRY_CAST({col}_s AS {typ}) END"

PLACES = f"""
g_parts AS (SELECT line_no, line, string_split(line, chr(9)) AS p FROM gazetteer_lines),
g_raw AS (
  SELECT line_no, line, len(p) AS nf,
    nullif(p[1], '') AS geonameid_s, nullif(p[2], '') AS name, nullif(p[3], '') AS asciiname,
    nullif(p[4], '') AS alternatenames, nullif(p[5], '') AS latitude_s, nullif(p[6], '') AS longitude_s,
    nullif(p[7], '') AS feature_class, nullif(p[8], '') AS feature_code, nullif(p[9], '') AS country_code,
    nullif(p[10], '') AS cc2, nullif(p[11], '') AS admin1_code, nullif(p[12], '') AS admin2_code,
    nullif(p[13], '') AS admin3_code, nullif(p[14], '') AS admin4_code, nullif(p[15], '') AS population_s,
    nullif(p[16], '') AS elevation_s, nullif(p[17], '') AS dem_s, nullif(p[18], '') AS timezone,
    nullif(p[19], '') AS modification_date
  FROM g_parts),
g_typed AS (
  SELECT *,
    {typed_number('geonameid', 'INTEGER', INT_RE)} AS geonameid,
    {typed_number('latitude', 'DOUBLE', REAL_RE)} AS latitude,
    {typed_number('longitude', 'DOUBLE', REAL_RE)} AS longitude,
    {typed_number('population', 'BIGINT', INT_RE)} AS population,
    {typed_number('elevation', 'INTEGER', INT_RE)} AS elevation,
    {typed_number('dem', 'INTEGER', INT_RE)} AS dem
  FROM g_raw),
g_reason AS (
  SELECT *, CASE
    WHEN nf <> 19 THEN 'field_count'
    WHEN (geonameid_s IS NOT NULL AND geonameid IS NULL) OR (latitude_s IS NOT NULL AND latitude IS NULL)
      OR (longitude_s IS NOT NULL AND longitude IS NULL) OR (population_s IS NOT NULL AND population IS NULL)
      OR (elevation_s IS NOT NULL AND elevation IS NULL) OR (dem_s IS NOT NULL AND dem IS NULL) THEN 'bad_number'
    WHEN geonameid IS NULL OR name IS NULL OR asciiname IS NULL OR latitude IS NULL OR longitude IS NULL
      OR country_code IS NULL THEN 'null_required'
    WHEN length(name) > 200 OR length(asciiname) > 200 OR length(country_code) <> 2
      OR coalesce(length(admin1_code), 0) > 20 OR coalesce(length(timezone), 0) > 40 THEN 'too_long'
    END AS reason
  FROM g_typed),
g_scan AS (SELECT * FROM g_reason WHERE reason IS NULL),
g_conflict AS (SELECT geonameid FROM g_scan GROUP BY geonameid HAVING count(DISTINCT line) > 1),
g_unique AS (
  SELECT * FROM g_scan WHERE geonameid NOT IN (SELECT geonameid FROM g_conflict)
  QUALIFY row_number() OVER (PARTITION BY geonameid ORDER BY line_no) = 1),
g_country AS (SELECT * FROM g_unique WHERE country_code IN ({COUNTRY_LIST})),
g_box AS (SELECT * FROM g_country WHERE latitude BETWEEN 53.0 AND 70.05 AND longitude BETWEEN 10.0 AND 31.4),
grid AS (SELECT DISTINCT latitude, longitude FROM live_forecast),
g_pairs AS (
  SELECT b.*, g.latitude AS glat, g.longitude AS glon,
    2 * 6371.0 * asin(least(sqrt(
      pow(sin((radians(g.latitude::DOUBLE) - radians(b.latitude)) / 2), 2)
      + cos(radians(b.latitude)) * cos(radians(g.latitude::DOUBLE))
        * pow(sin((radians(g.longitude::DOUBLE) - radians(b.longitude)) / 2), 2)), 1.0)) AS dist
  FROM g_box b CROSS JOIN grid g),
g_near AS (SELECT * FROM g_pairs QUALIFY row_number() OVER (PARTITION BY geonameid ORDER BY dist, glat, glon) = 1),
places AS (
  SELECT CAST(row_number() OVER (ORDER BY geonameid) AS INTEGER) AS id, geonameid AS geoname_id, name,
    asciiname AS ascii_name, country_code, admin1_code, population, timezone,
    latitude::DECIMAL(9,6) AS latitude, longitude::DECIMAL(9,6) AS longitude,
    glat AS grid_latitude, glon AS grid_longitude
  FROM g_near)"""

RESOLVED = """
req AS (SELECT DISTINCT ON (request_id) request_id, requested_at, endpoint, query,
          regexp_replace(query, '^\\s+|\\s+$', '', 'g') AS q FROM outlook_requests),
name_idx AS (
  SELECT * FROM (SELECT *, unnest(list_distinct([lower(name), lower(ascii_name)])) AS key FROM places)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY population DESC NULLS LAST, geoname_id) = 1),
res AS (
  SELECT r.request_id, r.endpoint, r.requested_at, r.q,
    CASE WHEN r.q IS NULL OR r.q = '' THEN 'missing_name' WHEN i.geoname_id IS NULL THEN 'not_found'
         ELSE 'ok' END AS status,
    i.geoname_id, CASE WHEN i.geoname_id IS NOT NULL THEN coalesce(nullif(i.name, ''), r.q) END AS place_name,
    CASE WHEN i.geoname_id IS NOT NULL THEN coalesce(nullif(i.timezone, ''), 'UTC') END AS zone,
    i.grid_latitude, i.grid_longitude
  FROM req r LEFT JOIN name_idx i ON r.q <> '' AND i.key = lower(r.q))"""

ZONES = "zones AS (SELECT name FROM pg_timezone_names())"

def zone_or_utc(z: str) -> str:
    return f"(CASE WHEN {z} IN (SELECT name FROM zones) THEN {z} ELSE 'UTC' END)"

def local_time(ts: str, z: str) -> str:
    return f"timezone({zone_or_utc(z)}, timezone('UTC', {ts}))"

def offset_label(z: str, now: str) -> str:
    secs = f"date_diff('second', {now}, {local_time(now, z)})"
    hours = f"CAST(trunc({secs} / 3600.0) AS INTEGER)"
    return f"('UTC' || CASE WHEN {hours} >= 0 THEN '+' ELSE '' END || CAST({hours} AS VARCHAR))"

def valid_time(start: str = "start_date", lead: str = "forecast_time") -> str:
    return f"({start} + {lead} * INTERVAL 1 HOUR)"

CLIPPED = "(CASE WHEN isnan(constituent_value) THEN NULL WHEN constituent_value < 1 THEN 1.0 ELSE constituent_value END)"

VALUE_OR_NULL = "(CASE WHEN isnan(constituent_value) THEN NULL ELSE constituent_value END)"

SAMPLES = "samples AS (SELECT DISTINCT * FROM live_forecast)"

RANKED = f"""
summ0 AS (
  SELECT latitude, longitude, constituent_type,
    CAST(count(*) FILTER (WHERE NOT isnan(constituent_value) AND constituent_value > 1) AS BIGINT) AS hours_above,
    max({CLIPPED}) AS peak
  FROM samples GROUP BY ALL),
summ AS (
  SELECT s.*, coalesce(d.display_name, s.constituent_type) AS display_name, d.low, d.medium, d.high,
    s.hours_above >= 10 AS active,
    CASE WHEN s.peak IS NULL OR d.low IS NULL THEN NULL WHEN s.peak <= d.low THEN 'Low'
         WHEN s.peak <= d.medium THEN 'Medium' WHEN s.peak <= d.high THEN 'High' ELSE 'Very High' END AS band,
    CAST(greatest(ceil(log10(5.0 * coalesce(d.high, 200))), coalesce(ceil(log10(s.peak)), 0)) AS INTEGER) AS log_bound
  FROM summ0 s LEFT JOIN species d USING (constituent_type)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY latitude, longitude
    ORDER BY active DESC, display_name, constituent_type) AS INTEGER) AS rank FROM summ)"""

def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)

MESSAGES = """
msg AS (SELECT *, regexp_extract(source_file, '([0-9]{8}_[0-9]{6})', 1) AS run_id FROM grib_messages),
dmsg AS (SELECT DISTINCT ON (source_file, message_no) * FROM msg),
newest AS (SELECT * FROM dmsg WHERE run_id = (SELECT max(run_id) FROM msg)),
flat AS (
  SELECT source_file, message_no, CAST(i - 1 AS INTEGER) AS pos, constituent_type, date, hour, forecast_time,
    lats[i] AS lat, lons[i] AS lon, CASE WHEN isnan(values[i]) THEN NULL ELSE values[i] END AS value, run_id,
    make_timestamp(date // 10000, (date // 100) % 100, date % 100, hour, 0, 0) AS start_date
  FROM dmsg, range(1, len(values) + 1) t(i)
  WHERE len(lats) = len(lons) AND len(lons) = len(values))"""

SILVER_NEWEST = """
silver AS (SELECT run_id, constituent_type, lat, lon, value AS constituent_value, forecast_time, start_date
           FROM flat WHERE run_id = (SELECT max(run_id) FROM msg))"""

SERIES_ANSWERS = f"""
ok_series AS (
  SELECT r.*, s.constituent_type, s.start_date, s.forecast_time, s.constituent_value, s.load_timestamp,
    {valid_time('s.start_date', 's.forecast_time')} AS valid_time
  FROM res r JOIN samples s ON s.latitude = r.grid_latitude AND s.longitude = r.grid_longitude
  WHERE r.status = 'ok' AND r.endpoint = '/api/plot')"""


# Parsed gazetteer lines only, before repeat handling and geocoding.
PARSED = PLACES.split("g_conflict AS")[0].rstrip().rstrip(",")
