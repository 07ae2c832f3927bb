"""Replica sync through ordered CSV extracts, and ordered extracts in general."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.model import FORECAST_SCHEMA, PLACES_SCHEMA, REPLICA_BOX, Box
from pollengrid.operators.ids import number_rows
from pollengrid.sources.files import export_csv, import_csv
from pollengrid.sources.snapshot import VersionedTable

FORECAST_ORDER = ["start_date", "forecast_time", "constituent_type", "latitude", "longitude"]


def extract_order() -> list[Column]:
    """The replica extract's order: start, lead, species, coordinates, then the value
    with nulls first and NaN last (Spark orders NaN above every number)."""
    return [F.col(c).asc() for c in FORECAST_ORDER] + [F.col("constituent_value").asc_nulls_first()]


def ordered_extract(forecast: DataFrame) -> DataFrame:
    """Every forecast row with `ord` from 1 in extract order; exact repeats take
    consecutive numbers. Numbering is distributed (see `number_rows`)."""
    numbered = number_rows(forecast, extract_order(), name="ord")
    return numbered.select("ord", *[f.name for f in FORECAST_SCHEMA.fields])


def csv_roundtrip(forecast: DataFrame, path: str) -> DataFrame:
    """Write the forecast as CSV with a header and read it back with the declared
    schema, failing on any row that does not parse."""
    export_csv(forecast, path)
    return import_csv(forecast.sparkSession, path, FORECAST_SCHEMA)


def sync_region(forecast: DataFrame, places: DataFrame, extract_root: str,
                replica_forecast: VersionedTable, replica_places: VersionedTable,
                box: Box = REPLICA_BOX) -> DataFrame:
    """Refresh a replica from ordered CSV extracts: the forecast inside `box` (edges
    included) and all places ordered by id. Each replica table is loaded from its
    extract with the declared schema, failing on any bad row, and published as a new
    version. An empty forecast extract still empties the replica forecast; an empty
    places extract leaves the replica places as they were. Returns, per table, rows
    exported and loaded and whether it was replaced."""
    spark = forecast.sparkSession
    fc = forecast.filter(box.contains_decimal(F.col("latitude"), F.col("longitude")))
    fc_path, pl_path = f"{extract_root}/forecast", f"{extract_root}/places"
    export_csv(fc, fc_path, order_by=extract_order())
    export_csv(places.select(*PLACES_SCHEMA.fieldNames()), pl_path, order_by=[F.col("id").asc()])

    def load(table: VersionedTable, path: str, schema, exported: int, keep_when_empty: bool):
        rows = import_csv(spark, path, schema)
        if exported == 0 and keep_when_empty:
            return exported, 0, False
        verdict = table.publish(rows, lambda staged: (True, None, staged.count()), note="sync")
        return exported, verdict["rows"], True

    f = load(replica_forecast, fc_path, FORECAST_SCHEMA, fc.count(), keep_when_empty=False)
    p = load(replica_places, pl_path, PLACES_SCHEMA, places.count(), keep_when_empty=True)
    return spark.createDataFrame(
        [("forecast", *f), ("places", *p)],
        "table_name string, rows_exported bigint, rows_loaded bigint, replaced boolean",
    )
