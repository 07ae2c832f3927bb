import datetime as dt
import math

from pyspark.sql import functions as F

from pollengrid.functions import (
    clip_floor,
    haversine_km,
    local_time,
    log_bound,
    prefix_match,
    severity_band,
    utc_offset_label,
    zone_or_utc,
)


def test_haversine_reference_points(spark):
    df = spark.createDataFrame(
        [(60.0, 24.0, 60.0, 24.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double"
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], 111.195, abs_tol=1e-3)
    assert math.isclose(got[2], 20015.087, abs_tol=1e-3)


def test_offset_labels_truncate_toward_zero(spark):
    now = dt.datetime(2026, 1, 15, 12, 0)
    zones = ["Asia/Kolkata", "America/St_Johns", "Australia/Eucla", "Mars/Base", None, "", "Europe/Helsinki"]
    df = spark.createDataFrame([(z,) for z in zones], "z string")
    got = [r[0] for r in df.select(utc_offset_label(F.col("z"), F.lit(now).cast("timestamp_ntz"))).collect()]
    assert got == ["UTC+5", "UTC-3", "UTC+8", "UTC+0", "UTC+0", "UTC+0", "UTC+2"]


def test_local_time_across_clock_changes(spark):
    rows = [
        (dt.datetime(2026, 3, 29, 0, 0), "Europe/Helsinki"),
        (dt.datetime(2026, 3, 29, 1, 0), "Europe/Helsinki"),
        (dt.datetime(2026, 10, 25, 0, 0), "Europe/Helsinki"),
        (dt.datetime(2026, 10, 25, 1, 0), "Europe/Helsinki"),
        (dt.datetime(2026, 3, 29, 1, 0), "Mars/Base"),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, z string")
    got = [r[0] for r in df.select(local_time("t", "z")).collect()]
    assert got == [
        dt.datetime(2026, 3, 29, 2, 0),
        dt.datetime(2026, 3, 29, 4, 0),
        dt.datetime(2026, 10, 25, 3, 0),
        dt.datetime(2026, 10, 25, 3, 0),
        dt.datetime(2026, 3, 29, 1, 0),
    ]


def test_zone_fallback(spark):
    df = spark.createDataFrame([("Europe/Kyiv",), ("Europe/Atlantis",), ("",), (None,)], "z string")
    assert [r[0] for r in df.select(zone_or_utc("z")).collect()] == ["Europe/Kyiv", "UTC", "UTC", "UTC"]


def test_clip_floor_keeps_missing_missing(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(clip_floor("v")).collect()] == [1.0, 1.0, 1.5, None, None]


def test_severity_band_edges_are_inclusive(spark):
    rows = [(10.0, 10, 100, 200), (100.0, 10, 100, 200), (200.0, 10, 100, 200), (200.1, 10, 100, 200),
            (5.0, None, None, None), (None, 10, 100, 200)]
    df = spark.createDataFrame(rows, "v double, lo int, me int, hi int")
    got = [r[0] for r in df.select(severity_band("v", "lo", "me", "hi")).collect()]
    assert got == ["Low", "Medium", "High", "Very High", None, None]


def test_log_bound(spark):
    df = spark.createDataFrame([(1.0, 200), (1000.0, 200), (1000.001, 200), (None, None), (20000.0, None)],
                               "p double, h int")
    assert [r[0] for r in df.select(log_bound("p", "h")).collect()] == [3, 3, 4, 3, 5]


def test_prefix_match_is_literal_and_needs_two_characters(spark):
    names = spark.createDataFrame([("Helsinki",), ("Hel_inki",), ("Hamina",)], "n string")

    def hits(q):
        return sorted(r[0] for r in names.filter(prefix_match(F.col("n"), F.lit(q))).collect())

    assert hits("h") == []
    assert hits("HE") == ["Hel_inki", "Helsinki"]
    assert hits("h_l") == []
    assert hits("hel_") == ["Hel_inki"]
    assert hits("%") == []
