import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pollengrid.model import FORECAST_SCHEMA, species_dimension
from pollengrid.operators.geo import nearest_cell
from pollengrid.plans.alerts import alert_areas, alert_changes, alert_periods, population_exposure, symptom_hours
from tests.test_series import LAT, LON, T0, _places


def _rows(species, values, start=T0):
    return [(start, start, species, LAT, LON, v, h) for h, v in values.items()]


def test_periods_end_at_missing_and_low_hours(spark):
    high = {0: 150.0, 1: 250.0, 2: 100.0, 3: 101.0, 5: 120.0, 6: float("nan"), 7: 500.0, 8: 130.0}
    rows = _rows("Alnus", high) + _rows("Unknown", {0: 9999.0}) + _rows("Poaceae", {0: 50.0})
    half = _rows("Alnus", {0: 300.0, 1: 300.0}, T0 + dt.timedelta(minutes=30))
    forecast = spark.createDataFrame(rows + rows[:4] + half, FORECAST_SCHEMA)
    found = alert_periods(_places(spark), forecast, species_dimension(spark)).collect()
    got = sorted(((r["first_time"] - T0).total_seconds() / 3600, (r["last_time"] - T0).total_seconds() / 3600, r["hours"], r["peak"], r["band"]) for r in found)
    assert got == [(0, 1, 2, 250.0, "Very High"), (0.5, 1.5, 2, 300.0, "Very High"), (3, 3, 1, 101.0, "High"), (5, 5, 1, 120.0, "High"), (7, 8, 2, 500.0, "Very High")]


def test_every_place_faces_one_band_a_day(spark):
    places = _places(spark).unionByName(_places(spark, "Nowhere/Land")).unionByName(_places(spark))
    # 21:00 UTC is still the same day in UTC, and 23:00 in Helsinki; 22:00 UTC is the next day there.
    forecast = spark.createDataFrame(_rows("Alnus", {20: 5.0, 22: 300.0}) + _rows("Betula", {1: float("nan")}), FORECAST_SCHEMA)
    got = {tuple(r) for r in population_exposure(places, forecast, species_dimension(spark)).collect()}
    d1, d2 = T0.date(), T0.date() + dt.timedelta(days=1)
    assert got == {
        ("FI", d1, "Alnus", "Low", 2, 200), ("FI", d2, "Alnus", "Very High", 2, 200), ("FI", d1, "Alnus", "Very High", 1, 100),
        ("FI", d1, "Betula", None, 3, 300),
    }


def test_points_without_coordinates_end_the_search(spark):
    points = spark.createDataFrame([(1, 60.1, 24.9), (2, None, 24.9), (3, 60.1, float("nan"))], "k int, latitude double, longitude double")
    grid = spark.createDataFrame([(Decimal("60.150000"), Decimal("24.950000"))], "latitude decimal(9,6), longitude decimal(9,6)")
    assert [r["k"] for r in nearest_cell(points, grid, key="k").collect()] == [1]


def _grid(points, species="Alnus", hour=0, value=150.0):
    return [(T0, T0, species, Decimal(lat), Decimal(lon), value, hour) for lat, lon in points]


def test_areas_follow_chains_and_diagonals(spark):
    # A chain that winds back, with a step of a half cell; a point 0.2 degrees off; another day and species.
    chain = [("60.05", "24.05"), ("60.05", "24.15"), ("60.15", "24.25"), ("60.25", "24.2"), ("60.35", "24.1"), ("60.35", "24.0"), ("60.45", "23.9")]
    rows = _grid(chain) + _grid(chain[:1], value=999.0) + _grid([("60.05", "24.45"), ("59.85", "24.05")]) + _grid([("60.15", "24.35")], "Betula") + _grid([("60.15", "24.35")], hour=24)
    rows += _grid([("60.15", "24.35")], value=100.0) + _grid([("60.15", "24.35")], "Unknown", value=9e9) + _grid([("60.15", "24.35")], value=float("nan"))
    places = _places(spark).select("geoname_id", "population", F.lit("60.25").cast("decimal(9,6)").alias("grid_latitude"), F.lit("24.2").cast("decimal(9,6)").alias("grid_longitude"))
    found = alert_areas(places, spark.createDataFrame(rows, FORECAST_SCHEMA), species_dimension(spark)).collect()
    got = {((r["day"] - T0.date()).days, r["constituent_type"], float(r["latitude"]), float(r["longitude"])): tuple(r)[4:] for r in found}
    alone = (1, 150.0, "High", 0, 0)
    assert len(found) == len(got)
    assert got == {
        (0, "Alnus", 60.05, 24.05): (7, 999.0, "Very High", 1, 100), (0, "Alnus", 60.05, 24.45): alone, (0, "Alnus", 59.85, 24.05): alone,
        (0, "Betula", 60.15, 24.35): alone, (1, "Alnus", 60.15, 24.35): alone,
    }


def test_only_changed_alerts_are_news(spark):
    def forecast(values):
        return spark.createDataFrame(_rows("Alnus", values), FORECAST_SCHEMA)

    high, top, low = 150.0, 300.0, 1.0
    before = forecast({0: high, 10: high, 11: high, 20: top, 30: high, 32: top, 40: high, 50: high, 99: high})
    after = forecast({5: low, 11: high, 12: high, 20: high, 30: top, 31: top, 32: top, 40: top, 60: high, 70: low})
    found = alert_changes(_places(spark), before, after, species_dimension(spark)).collect()
    got = sorted(((r["first_time"] - T0).total_seconds() / 3600, (r["last_time"] - T0).total_seconds() / 3600, *tuple(r)[4:]) for r in found)
    assert got == [(20, 20, "lowered", "High", "Very High"), (40, 40, "raised", "Very High", "High"), (50, 50, "cancelled", "High", "High"), (60, 60, "new", "High", None)]
    assert alert_changes(_places(spark), before, before.union(before), species_dimension(spark)).count() == 0


def test_symptom_hours_are_local_and_shared_by_places_of_a_zone(spark):
    # Helsinki is two hours ahead of UTC before the clock change of 29 March 2026 and three after it.
    def day(n, hour):
        return dt.datetime(2026, 3, 27 + n, hour)

    rows = [("Alnus", day(0, 22), 1.0), ("Alnus", day(1, 22), 101.0), ("Alnus", day(2, 21), 300.0), ("Alnus", day(3, 21), 100.0), ("Unknown", day(0, 5), -7.0)]
    history = spark.createDataFrame([(LAT, LON, *r) for r in rows], "latitude decimal(9,6), longitude decimal(9,6), constituent_type string, valid_time timestamp_ntz, constituent_value double")
    places = _places(spark).unionByName(_places(spark, "Nowhere/Land").withColumn("geoname_id", F.lit(8)))
    places = places.unionByName(_places(spark).withColumn("geoname_id", F.lit(9))).unionByName(_places(spark, lat=Decimal("61.050000")).withColumn("geoname_id", F.lit(10)))
    got = {tuple(r) for r in symptom_hours(places, history, species_dimension(spark)).collect()}
    helsinki = {(p, "Alnus", 0, 4, 100.5, 0.5) for p in (7, 9)} | {(p, "Unknown", 7, 1, -7.0, None) for p in (7, 9)}
    assert got == helsinki | {(8, "Alnus", 22, 2, 51.0, 0.5), (8, "Alnus", 21, 2, 200.0, 0.5), (8, "Unknown", 5, 1, -7.0, None)}
