import math
import random

import pytest
from pyspark.sql import functions as F

from pollengrid.operators import geo
from pollengrid.operators.geo import nearest_cell


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _brute(points, grid):
    out = {}
    for k, la, lo in points:
        best = min(grid, key=lambda g: (_hav(la, lo, g[0], g[1]), g[0], g[1]))
        out[k] = best
    return out


def _run(spark, points, grid):
    p = spark.createDataFrame(points, "k int, latitude double, longitude double")
    g = spark.createDataFrame(grid, "latitude double, longitude double")
    res = nearest_cell(p, g, key="k").collect()
    return {r["k"]: (r["grid_latitude"], r["grid_longitude"]) for r in res}


def test_nearest_matches_brute_force_on_grid_with_holes(spark):
    rnd = random.Random(7)
    grid = [(round(60.05 + 0.1 * i, 2), round(24.05 + 0.1 * j, 2)) for i in range(12) for j in range(15)]
    grid = [g for g in grid if rnd.random() > 0.25]  # holes
    points = []
    for k in range(400):
        if k % 4 == 0:  # far outside the grid, in every direction
            la, lo = rnd.uniform(40, 80), rnd.uniform(-20, 60)
        else:
            la, lo = rnd.uniform(59.9, 61.4), rnd.uniform(23.9, 25.6)
        points.append((k, la, lo))
    got = _run(spark, points, grid)
    want = _brute(points, grid)
    assert got == want


def test_nearest_is_great_circle_not_rounding(spark):
    got = _run(spark, [(1, 60.199995, 24.901)], [(60.15, 24.95), (60.25, 24.95)])
    assert got == {1: (60.25, 24.95)}


def test_equidistant_tie_goes_to_smaller_coordinates(spark):
    got = _run(spark, [(1, 60.0, 25.0)], [(60.0, 25.5), (60.0, 24.5)])
    assert got == {1: (60.0, 24.5)}


def test_empty_grid_gives_no_rows(spark):
    assert _run(spark, [(1, 60.0, 25.0)], []) == {}


@pytest.mark.parametrize("lon", [179.95, -179.95])
def test_points_near_the_antimeridian(spark, lon):
    grid = [(10.0, 179.9), (10.0, -179.9), (10.0, 170.0)]
    got = _run(spark, [(1, 10.0, lon)], grid)
    assert got == {1: _brute([(1, 10.0, lon)], grid)[1]}


def test_every_point_once(spark):
    grid = [(60.05 + 0.1 * i, 24.05) for i in range(5)]
    points = [(k, 60.0 + k * 0.01, 24.0) for k in range(50)]
    p = spark.createDataFrame(points, "k int, latitude double, longitude double")
    g = spark.createDataFrame(grid, "latitude double, longitude double")
    out = nearest_cell(p, g, key="k")
    assert out.count() == 50 and out.select("k").distinct().count() == 50
    assert out.filter(F.col("distance_km").isNull()).count() == 0


def test_search_grows_with_the_map_not_with_the_points(spark, monkeypatch):
    sizes = []

    def counted(df):
        sizes.append(df.count())
        return df.checkpoint(eager=True)

    monkeypatch.setattr(geo, "materialize", counted)
    p = spark.range(5000).selectExpr("cast(id as int) k", "60 + id / 50000 latitude", "25 + id / 50000 longitude")
    g = spark.createDataFrame([(60.05 + 0.1 * i, 25.05 + 0.1 * j) for i in range(4) for j in range(4)], "latitude double, longitude double")
    assert nearest_cell(p, g, key="k").count() == 5000
    assert max(sizes) < 500
