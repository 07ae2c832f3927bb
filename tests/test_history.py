"""The history of runs, on messages that are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pollengrid.model import MESSAGE_SCHEMA
from pollengrid.operators.history import add_runs, forecast_archive, forecast_skill, newest_readings, readings, season_calendar
from pollengrid.sources import session

DAY = dt.datetime(2026, 3, 28)


def _run(day, values, landed_hours, species="Alnus", name=None):
    """One message an hour for two grid points; the second one's value is ten times as high."""
    landed = DAY + dt.timedelta(hours=landed_hours)
    file = name or f"run_{landed:%Y%m%d_%H%M%S}.grib"
    return [(file, h, species, 20260300 + day, 0, h, [60.05, 60.05], [24.05, 24.149999999999999], [v, v if v is None else 10 * v], landed) for h, v in enumerate(values)]


@pytest.fixture(scope="module")
def runs():
    first = _run(28, [1.0] * 30, 2)
    second = _run(29, [3.0, None, float("nan"), 5.0], 26)
    again = _run(28, [2.0] * 30, 50)  # the first run, delivered late with other values
    return first, second, again


def test_newer_runs_win_and_older_ones_fill_in(spark, runs):
    messages = [m for run in runs for m in run]
    rows = forecast_archive(spark.createDataFrame(messages + messages[:3], MESSAGE_SCHEMA)).collect()
    got = {(float(r["longitude"]), r["valid_time"]): (r["start_date"].day, r["constituent_value"]) for r in rows}
    assert len(rows) == len(got) == 2 * 30
    at = [DAY + dt.timedelta(hours=h) for h in range(30)]
    assert [got[24.05, at[h]] for h in (0, 23, 24, 25, 26, 27, 28)] == [(28, 2.0), (28, 2.0), (29, 3.0), (28, 2.0), (28, 2.0), (29, 5.0), (28, 2.0)]
    assert got[24.15, at[24]] == (29, 30.0)


def test_runs_can_be_added_in_any_order(spark, runs):
    frames = [spark.createDataFrame(run, MESSAGE_SCHEMA) for run in runs]
    whole = newest_readings(readings(frames[0].union(frames[1]).union(frames[2])))
    step = newest_readings(readings(frames[2]))
    for frame in (frames[1], frames[0], frames[0].limit(0)):
        step = add_runs(step, frame)
    assert sorted(map(str, step.collect())) == sorted(map(str, whole.collect()))


def test_a_task_gets_a_bounded_share_of_the_values(spark, runs, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 4)
    rows = readings(spark.createDataFrame([m for run in runs for m in run], MESSAGE_SCHEMA)).withColumn("task", F.spark_partition_id())
    assert rows.select("task").distinct().count() > 10  # 128 values
    assert rows.groupBy("constituent_type", "valid_time").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").count() == 0


def test_skill_compares_each_run_once(spark, runs):
    messages = [m for run in (*runs, runs[0]) for m in run]
    rows = [tuple(r) for r in forecast_skill(spark.createDataFrame(messages, MESSAGE_SCHEMA)).collect()]
    # Hours 24 and 27 have both runs: 2 against 3 and 5, and ten times as much at the other point.
    assert rows == [("Alnus", 24, 4, pytest.approx((-1 - 3 - 10 - 30) / 4), pytest.approx(11.0))]


def test_season_is_found_by_shares_of_the_year(spark):
    days = [(28, -5.0), (29, 1.0), (30, 9.0), (31, 10.0)]
    messages = [m for day, v in days for m in _run(day, [v, v, None], 24 * day)]
    messages += _run(28, [0.0], 1, "Betula") + messages[:2]
    got = {(r["constituent_type"], float(r["longitude"])): tuple(r)[3:] for r in season_calendar(spark.createDataFrame(messages, MESSAGE_SCHEMA)).collect()}
    date = {day: dt.date(2026, 3, day) for day, _ in days}
    assert got[("Alnus", 24.05)] == (2026, 4, 20.0, date[29], date[30], date[31])
    assert got[("Betula", 24.05)] == (2026, 1, 0.0, None, None, None)
