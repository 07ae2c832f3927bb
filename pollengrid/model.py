"""Schemas, parameters and dimension data shared by every job."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORD = T.DecimalType(9, 6)

# Default "now" of reports and precomputed outlooks: 2026-03-28 12:00 UTC, held as a
# zone-less timestamp like every other instant in the tables.
DEFAULT_NOW = _dt.datetime(2026, 3, 28, 12, 0, 0)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
        T.StructField("constituent_type", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
        T.StructField("constituent_value", T.DoubleType()),
        T.StructField("forecast_time", T.IntegerType()),
    ]
)
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("constituent_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("constituent_value", T.DoubleType()),
        T.StructField("forecast_time", T.IntegerType()),
        T.StructField("start_date", T.TimestampNTZType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("message_no", T.IntegerType()),
        T.StructField("constituent_type", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("forecast_time", T.IntegerType()),
        T.StructField("lats", T.ArrayType(T.DoubleType())),
        T.StructField("lons", T.ArrayType(T.DoubleType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# The 19 positional fields of a gazetteer line and their types.
GAZETTEER_FIELDS = [
    ("geonameid", T.IntegerType()),
    ("name", T.StringType()),
    ("asciiname", T.StringType()),
    ("alternatenames", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("feature_class", T.StringType()),
    ("feature_code", T.StringType()),
    ("country_code", T.StringType()),
    ("cc2", T.StringType()),
    ("admin1_code", T.StringType()),
    ("admin2_code", T.StringType()),
    ("admin3_code", T.StringType()),
    ("admin4_code", T.StringType()),
    ("population", T.LongType()),
    ("elevation", T.IntegerType()),
    ("dem", T.IntegerType()),
    ("timezone", T.StringType()),
    ("modification_date", T.StringType()),
]
GAZETTEER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in GAZETTEER_FIELDS])
GAZETTEER_REQUIRED = ["geonameid", "name", "asciiname", "latitude", "longitude", "country_code"]

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("geoname_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("ascii_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("admin1_code", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
        T.StructField("grid_latitude", COORD),
        T.StructField("grid_longitude", COORD),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
PLACES_COLUMNS = [f.name for f in PLACES_SCHEMA.fields]

# Countries whose places are geocoded: 51 ISO 3166 codes of European countries and
# territories, in alphabetical order. RU and TR are deliberately absent.
EUROPEAN_COUNTRIES = (
    "AD AL AT AX BA BE BG BY CH CY CZ DE DK EE ES FI FO FR GB GG GI GR HR HU IE IM "
    "IS IT JE LI LT LU LV MC MD ME MK MT NL NO PL PT RO RS SE SI SK SM UA VA XK"
).split()

# Species served by the forecast: stored key, display name and the low / medium /
# high severity thresholds in grains per cubic metre. Olive is keyed by the text 64002.
SPECIES = [
    ("Alnus", "Alder / Leppä", 10, 100, 200),
    ("Betula", "Birch / Koivu", 10, 100, 200),
    ("Poaceae", "Grasses / Heinät", 3, 50, 100),
    ("Ambrosia", "Ragweed / Tuoksukki", 3, 50, 100),
    ("Artemisia", "Mugwort / Pujo", 10, 100, 200),
    ("64002", "Olive / Oliivi", 10, 100, 200),
]
SPECIES_KEYS = [s[0] for s in SPECIES]
# Thresholds assumed for the chart bound of a species missing from the dimension.
FALLBACK_HIGH = 200

SPECIES_SCHEMA = T.StructType(
    [
        T.StructField("constituent_type", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("low", T.IntegerType()),
        T.StructField("medium", T.IntegerType()),
        T.StructField("high", T.IntegerType()),
    ]
)

# Endpoints of the outlook service's request log.
SUGGEST_ENDPOINT = "/api/cities"
SERIES_ENDPOINT = "/api/plot"
OUTLOOK_ENDPOINT = "/api/plots"

LEADS = (0, 96)


def species_dimension(spark: SparkSession, rows=None) -> DataFrame:
    """The species dimension as a six-row DataFrame (the thresholds are data)."""
    return spark.createDataFrame(list(rows or SPECIES), SPECIES_SCHEMA)


@dataclass(frozen=True)
class Box:
    """A WGS84 box, inclusive on all four edges."""

    north: float
    west: float
    south: float
    east: float

    def contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(F.lit(self.south), F.lit(self.north)) & lon.between(
            F.lit(self.west), F.lit(self.east)
        )

    def contains_decimal(self, lat: Column, lon: Column) -> Column:
        """Same test against decimal(9,6) columns, with decimal literals so that the
        comparison stays on the column's type and reaches the Parquet scan."""

        def d(v: float) -> Column:
            return F.lit(v).cast(COORD)

        return lat.between(d(self.south), d(self.north)) & lon.between(d(self.west), d(self.east))


# The forecast domain the service requests and geocodes against.
FORECAST_BOX = Box(north=70.05, west=10.0, south=53.0, east=31.4)
# The larger box of the regional replica.
REPLICA_BOX = Box(north=71.0, west=3.0, south=56.0, east=36.0)
