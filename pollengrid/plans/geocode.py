"""Geocoding: from raw gazetteer lines to the places dimension, each place assigned
to its great-circle nearest forecast grid point."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollengrid.model import COORD, EUROPEAN_COUNTRIES, FORECAST_BOX, GAZETTEER_FIELDS, Box
from pollengrid.operators.geo import filter_box, filter_countries, grid_points, nearest_cell
from pollengrid.operators.ids import number_rows
from pollengrid.sources import gazetteer as gz
from pollengrid.sources.session import materialize

_TYPED = [n for n, _ in GAZETTEER_FIELDS]


def gazetteer_stages(lines: DataFrame, box: Box = FORECAST_BOX, countries=EUROPEAN_COUNTRIES) -> dict:
    """The intermediate tables of geocoding, before grid matching."""
    parsed = gz.parse_lines(lines)
    kept = parsed.filter(F.col("reason").isNull()).select("line_no", "line", *_TYPED)
    unique = gz.unique_places(kept)
    in_country = filter_countries(unique, countries)
    in_box = filter_box(in_country, box)
    return {"parsed": parsed, "kept": kept, "unique": unique, "in_country": in_country, "in_box": in_box}


def conform_places(matched: DataFrame, now) -> DataFrame:
    """Project matched and numbered gazetteer rows to the places schema."""
    now_c = F.lit(now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    return matched.select(
        F.col("id").cast("int").alias("id"),
        F.col("geonameid").alias("geoname_id"),
        "name",
        F.col("asciiname").alias("ascii_name"),
        "country_code",
        "admin1_code",
        "population",
        "timezone",
        F.col("latitude").cast(COORD).alias("latitude"),
        F.col("longitude").cast(COORD).alias("longitude"),
        F.col("grid_latitude").cast(COORD).alias("grid_latitude"),
        F.col("grid_longitude").cast(COORD).alias("grid_longitude"),
        now_c.alias("created_at"),
    )


def geocode_places(lines: DataFrame, forecast: DataFrame, now=None, box: Box = FORECAST_BOX,
                   countries=EUROPEAN_COUNTRIES, first_id: int = 1) -> DataFrame:
    """The places dimension: parsed, de-duplicated gazetteer places of the allowed
    countries inside `box`, each with its nearest grid point of `forecast`, numbered by
    geoname id from `first_id`. An empty forecast gives no places."""
    fields = ["geonameid", "name", "asciiname", "country_code", "admin1_code", "population", "timezone", "latitude", "longitude"]
    # Numbered first: every place has a nearest grid point, and the stored rows are parsed only once.
    numbered = number_rows(gazetteer_stages(lines, box, countries)["in_box"].select(*fields), [F.col("geonameid").asc()], name="id", start=first_id)
    matched = nearest_cell(numbered, grid_points(forecast), key="geonameid", lat="latitude", lon="longitude")
    return materialize(conform_places(matched, now))


def stage_counts(lines: DataFrame, places: DataFrame, box: Box = FORECAST_BOX,
                 countries=EUROPEAN_COUNTRIES) -> DataFrame:
    """Row counts after each stage of geocoding: lines, parsed, unique, in_country,
    in_box, loaded. Stages that share an input are counted in one aggregate."""
    stages = gazetteer_stages(lines, box, countries)
    c1 = stages["parsed"].agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("parsed")
    )
    in_c = F.col("country_code").isin(list(countries))
    in_b = box.contains(F.col("latitude"), F.col("longitude"))
    c2 = stages["unique"].agg(
        F.count(F.lit(1)).alias("unique"),
        F.count_if(in_c).alias("in_country"),
        F.count_if(in_c & in_b).alias("in_box"),
    )
    c3 = places.agg(F.count(F.lit(1)).alias("loaded"))
    def rows(agg: DataFrame, names: list[str]) -> DataFrame:
        stacked = F.explode(
            F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("long").alias("row_count")) for n in names])
        )
        return agg.select(stacked.alias("s")).select("s.stage", "s.row_count")

    return (
        rows(c1, ["lines", "parsed"])
        .unionByName(rows(c2, ["unique", "in_country", "in_box"]))
        .unionByName(rows(c3, ["loaded"]))
    )


class KeyCollision(ValueError):
    """Appending rows whose key is already in the table."""


def save_places(places: DataFrame, table, mode: str = "replace", key: str = "geoname_id") -> dict:
    """Store geocoded places in a versioned table (created by its first publication).

    `replace` publishes the places as the new version, numbered from 1 by `key`.
    `append` adds them to the current version after checking that no `key` is already
    there (a collision is an error and nothing is written), numbering the new rows
    from max(id) + 1. Any other mode is rejected. Either way the switch is atomic."""
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    body = places.drop("id") if "id" in places.columns else places
    if mode == "replace":
        numbered = number_rows(body, [F.col(key).asc()], name="id", start=1)
        new = numbered.select(F.col("id").cast("int").alias("id"), *body.columns)
    else:
        current = table.current()
        clash = body.join(current.select(key), key, "left_semi").limit(1).count()
        if clash:
            raise KeyCollision(f"{key} values already stored; append refused")
        top = current.agg(F.max("id").alias("m")).collect()[0]["m"] or 0  # one aggregate row
        numbered = number_rows(body, [F.col(key).asc()], name="id", start=top + 1)
        new = current.unionByName(numbered.select(F.col("id").cast("int").alias("id"), *body.columns))
    return table.publish(new, lambda staged: (True, None, staged.count()), note=mode)


def load_deliveries(table, deliveries: list[tuple[DataFrame, str]]) -> list[dict]:
    """Store deliveries of places in turn, each with its mode (see `save_places`). A delivery that is refused writes nothing, and
    the next one follows. Returns for each its mode, whether it was refused, and the table's row count after it."""
    report = []
    for places, mode in deliveries:
        try:
            rows, refused = save_places(places, table, mode)["rows"], False
        except KeyCollision:
            rows, refused = table.current().count(), True
        report.append({"mode": mode, "refused": refused, "rows": rows})
    return report
