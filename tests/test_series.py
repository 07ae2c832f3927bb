import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pollengrid.model import FORECAST_SCHEMA, SPECIES_KEYS, species_dimension
from pollengrid.operators import series as S

T0 = dt.datetime(2026, 3, 28)
LAT, LON = Decimal("60.150000"), Decimal("24.950000")


def _forecast(spark, values_by_species, hours=97):
    rows = []
    for sp, fn in values_by_species.items():
        for h in range(hours):
            rows.append((T0, T0, sp, LAT, LON, fn(h), h))
    return spark.createDataFrame(rows, FORECAST_SCHEMA)


def test_activity_needs_ten_hours_strictly_above_one(spark):
    fc = _forecast(spark, {
        "Alnus": lambda h: 5.0 if h < 9 else 0.0,
        "Betula": lambda h: 5.0 if h < 10 else 0.0,
        "Poaceae": lambda h: 1.0,
        "Ambrosia": lambda h: float("nan") if h < 20 else 0.0,
    })
    # A retried batch stores some rows twice; repeats must not count twice.
    fc = fc.unionByName(fc.filter((F.col("constituent_type") == "Alnus") & (F.col("forecast_time") < 5)))
    got = {r["constituent_type"]: (r["hours_above"], r["active"]) for r in S.species_activity(S.cell_samples(fc)).collect()}
    assert got == {"Alnus": (9, False), "Betula": (10, True), "Poaceae": (0, False), "Ambrosia": (0, False)}


def test_ranking_puts_active_first_then_display_name(spark):
    active = {"64002", "Poaceae"}
    fc = _forecast(spark, {k: (lambda h, a=(k in active): 50.0 if a else 0.0) for k in SPECIES_KEYS})
    summary = S.species_summary(S.cell_samples(fc), species_dimension(spark))
    order = [r["display_name"] for r in summary.orderBy("rank").collect()]
    assert order == ["Grasses / Heinät", "Olive / Oliivi", "Alder / Leppä", "Birch / Koivu", "Mugwort / Pujo",
                     "Ragweed / Tuoksukki"]
    peaks = {r["constituent_type"]: (r["peak"], r["band"], r["log_bound"]) for r in summary.collect()}
    assert peaks["Poaceae"] == (50.0, "Medium", 3) and peaks["Alnus"] == (1.0, "Low", 3)


def _places(spark, tz="Europe/Helsinki", lat=LAT):
    return spark.createDataFrame(
        [(1, 7, "Salo", "Salo", "FI", None, 100, tz, LAT, LON, lat, LON, T0)],
        "id int, geoname_id int, name string, ascii_name string, country_code string, admin1_code string, "
        "population long, timezone string, latitude decimal(9,6), longitude decimal(9,6), "
        "grid_latitude decimal(9,6), grid_longitude decimal(9,6), created_at timestamp_ntz",
    )


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, endpoint string, query string")


def test_zone_times_takes_any_number_of_zones(spark):
    zones = spark.range(10_001).selectExpr("concat('Nowhere/', id) AS timezone").union(spark.sql("SELECT 'Europe/Paris'"))
    times = spark.sql("SELECT timestamp_ntz'2024-01-05 12:00:00' AS valid_time")
    hours = S.zone_times(zones, times).selectExpr("hour(local_time) AS hour").groupBy("hour").count().collect()
    assert {r["hour"]: r["count"] for r in hours} == {12: 10_001, 13: 1}
