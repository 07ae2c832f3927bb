import datetime as dt

from pollengrid.model import MESSAGE_SCHEMA
from pollengrid.operators import grid


def _msg(no, lats, lons, values, species="Alnus", lead=0, source="bronze/run_20260329_101817_t000.grib"):
    return (source, no, species, 20260329, 0, lead, lats, lons, values, dt.datetime(2026, 3, 29, 10, 18, 17))


def test_flatten_is_row_major_and_repeats_header(spark):
    lats = [60.2, 60.2, 60.2, 60.1, 60.1, 60.1]
    lons = [24.0, 24.1, 24.2, 24.0, 24.1, 24.2]
    vals = [1.0, 2.0, float("nan"), None, 5.0, 6.0]
    df = spark.createDataFrame([_msg(1, lats, lons, vals)], MESSAGE_SCHEMA)
    rows = grid.flatten(df).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(6))
    assert [(r["lat"], r["lon"]) for r in rows] == list(zip(lats, lons))
    assert [r["value"] for r in rows] == [1.0, 2.0, None, None, 5.0, 6.0]
    assert {r["constituent_type"] for r in rows} == {"Alnus"}


def test_malformed_messages_are_quarantined_not_flattened(spark):
    df = spark.createDataFrame(
        [_msg(1, [1.0, 2.0], [1.0, 2.0], [1.0]), _msg(1, [1.0, 2.0], [1.0, 2.0], [1.0]), _msg(2, [1.0], [1.0], [1.0])],
        MESSAGE_SCHEMA,
    )
    assert grid.flatten(df).count() == 1
    bad = grid.malformed_messages(df).collect()
    assert [(r["message_no"], r["n_lats"], r["n_lons"], r["n_values"]) for r in bad] == [(1, 2, 2, 1)]


def test_any_number_of_messages(spark):
    for n in (0, 5, 7):
        df = spark.createDataFrame([_msg(i + 1, [1.0, 2.0], [3.0, 4.0], [5.0, 6.0]) for i in range(n)], MESSAGE_SCHEMA)
        assert grid.silver_rows(df).count() == 2 * n


def test_stored_copies_count_once_in_silver_but_twice_in_union(spark):
    m = _msg(1, [1.0], [2.0], [3.0])
    df = spark.createDataFrame([m, m], MESSAGE_SCHEMA)
    assert grid.silver_rows(df).count() == 1
    assert grid.silver_rows(df, dedupe=False).count() == 2


def test_newest_stamp_is_landing_time_not_run(spark):
    old_run_late = _msg(1, [1.0], [2.0], [3.0], source="bronze/run_20260330_153652_t000.grib")
    new_run = ("bronze/run_20260330_100952_t000.grib", 1, "Alnus", 20260330, 0, 0, [1.0], [2.0], [3.0],
               dt.datetime(2026, 3, 30, 10, 9, 52))
    df = spark.createDataFrame([old_run_late, new_run], MESSAGE_SCHEMA)
    row = grid.latest_run(df).collect()[0]
    assert row["run_id"] == "20260330_153652" and row["start_date"] == dt.datetime(2026, 3, 29, 0, 0)


def test_conform_rounds_coordinates_to_six_places(spark):
    from pyspark.sql import functions as F

    silver = spark.createDataFrame(
        [("r", "Alnus", 60.150000000000006, 24.949999999999999, None, 0, dt.datetime(2026, 3, 28))],
        "run_id string, constituent_type string, lat double, lon double, constituent_value double, "
        "forecast_time int, start_date timestamp_ntz",
    )
    out = grid.conform_forecast(silver, dt.datetime(2026, 3, 28, 12))
    row = out.filter((F.col("latitude") == F.lit("60.150000").cast("decimal(9,6)"))).collect()
    assert len(row) == 1 and str(row[0]["longitude"]) == "24.950000" and row[0]["constituent_value"] is None
