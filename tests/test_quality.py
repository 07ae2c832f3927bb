import datetime as dt

from pyspark.sql import functions as F

from pollengrid.model import FORECAST_SCHEMA
from pollengrid.operators.quality import quality_gate
from pollengrid.plans.refresh import live_table, load_run, seed_live

T0 = dt.datetime(2026, 3, 28)


def _rows(spark, n, species, value=1.0):
    keys = [f"S{i}" for i in range(species)]
    data = [(keys[i % species], 60.0 + (i % 50) * 0.1, 24.0 + (i // 50) * 0.1, value, i % 97, T0) for i in range(n)]
    return spark.createDataFrame(
        data, "constituent_type string, lat double, lon double, constituent_value double, forecast_time int, "
              "start_date timestamp_ntz",
    )


def test_gate_thresholds_and_reason_order(spark):
    def verdict(n, s):
        r = quality_gate(_rows(spark, n, s)).collect()[0]
        return r["passed"], r["reason"]

    assert verdict(999, 6) == (False, "rows")
    assert verdict(1000, 6) == (True, None)
    assert verdict(1000, 5) == (False, "species")
    assert verdict(10, 5) == (False, "species")
    assert verdict(1000, 7) == (True, None)


def test_failed_run_leaves_live_unchanged(spark, scratch):
    table = live_table(spark, f"{scratch}/live")
    live = spark.createDataFrame(
        [(T0, T0, "Alnus", None, None, 1.0, 0)], FORECAST_SCHEMA
    ).withColumn("latitude", F.lit("60.150000").cast("decimal(9,6)")).withColumn(
        "longitude", F.lit("24.950000").cast("decimal(9,6)")
    )
    seed_live(table, live)
    before = table.current_version()
    bad = _rows(spark, 1200, 6).withColumn(
        "constituent_value", F.when(F.col("forecast_time") == 3, F.lit(None)).otherwise(F.col("constituent_value"))
    )
    verdict = load_run(bad, table, T0)
    assert verdict["passed"] is False and verdict["reason"] == "null_value"
    assert table.current_version() == before
    assert table.current().count() == 1

    good = _rows(spark, 1200, 6)
    verdict = load_run(good, table, T0)
    assert verdict["passed"] is True
    assert table.current().count() == 1200
    assert table.current_version() != before


def test_out_of_range_coordinate_fails_the_gate(spark, scratch):
    table = live_table(spark, f"{scratch}/live")
    rows = _rows(spark, 1200, 6).withColumn("lat", F.when(F.col("forecast_time") == 1, 1234.5).otherwise(F.col("lat")))
    verdict = load_run(rows, table, T0)
    assert verdict["passed"] is False and verdict["reason"] == "null_key"
    assert table.current().count() == 0
