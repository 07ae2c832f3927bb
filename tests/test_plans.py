"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from pollengrid.jobs import messages
from pollengrid.model import COORD, species_dimension
from pollengrid.operators import geo
from pollengrid.operators import series as S
from pollengrid.operators.joins import lookup_join
from tests.test_series import _forecast


def _plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_decimal_coordinate_filter_reaches_the_scan(spark, data_dir):
    live = spark.read.parquet(os.path.join(data_dir, "sf0.001", "live_forecast.parquet"))
    df = live.filter((F.col("latitude") == F.lit("63.350000").cast(COORD)) & (F.col("longitude") == F.lit("25.150000").cast(COORD)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), EqualTo(latitude,63.350000)" in plan


def test_nearest_cell_search_is_an_equi_join(spark):
    pts = spark.createDataFrame([(1, 60.0, 25.0)], "k int, latitude double, longitude double").select(
        "*", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"), F.lit(0).alias("_lvl"))
    grid = spark.createDataFrame([(60.05, 24.95)], "_glat double, _glon double")
    sizes = geo._level_sizes(0.25, 4.0)
    levels = grid.select("_glat", "_glon", F.lit(0).alias("_lvl"),
                         F.floor(F.col("_glat") / 0.25).alias("_gi"), F.floor(F.col("_glon") / 0.25).alias("_gj"))
    plan = _plan(geo._candidates(pts, levels, sizes, "k"))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_grid_point_analytics_shuffle_the_forecast_once(spark):
    fc = _forecast(spark, {"Alnus": lambda h: 3.0}, hours=5)
    plan = _plan(S.cell_activity_map(S.species_summary(S.cell_samples(fc), species_dimension(spark))), "simple")
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_per_key_trims_each_group_before_the_shuffle(spark):
    # One key holds most rows; each task keeps at most k of them before the exchange.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 3).alias("k"), F.col("id").alias("v")
    )
    out = geo.top_per_key(df, ["k"], [F.col("v").desc()], k=5, rank_col="rank")
    plan = _plan(out, "simple")
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]
    got = {(r["k"], r["rank"]): r["v"] for r in out.collect()}
    groups: dict[int, list[int]] = {}
    for i in range(20000):
        groups.setdefault(0 if i % 10 < 8 else i % 3, []).append(i)
    expected = {(k, n + 1): v for k, vs in groups.items() for n, v in enumerate(sorted(vs, reverse=True)[:5])}
    assert got == expected


def test_chosen_day_is_filtered_at_the_scan(spark, data_dir):
    df = messages.request_subset(spark, f"{data_dir}/sf0.001")
    pushed = next(line for line in _plan(df).splitlines() if "PushedFilters" in line)
    assert "EqualTo(date" in pushed and "EqualTo(hour" in pushed


def test_only_the_newest_runs_arrays_are_read(spark, data_dir):
    for job in (messages.quality_gate, messages.conform_forecast):
        scans = [line for line in _plan(job(spark, f"{data_dir}/sf0.001")).splitlines() if "PushedFilters" in line]
        assert scans and all("source_file" in line and ("In(source_file" in line or "EqualTo(source_file" in line) for line in scans)


def test_only_repeated_messages_are_shuffled_with_their_arrays(spark, data_dir):
    plan = _plan(messages.grid_flatten(spark, f"{data_dir}/odd"), "simple")
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan
