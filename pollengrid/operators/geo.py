"""Geocoding operators: place filters, the forecast grid and nearest-grid-point
matching."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.functions.geo import EARTH_RADIUS_KM, haversine_km, min_distance_outside_km
from pollengrid.functions.values import is_missing
from pollengrid.model import EUROPEAN_COUNTRIES, FORECAST_BOX, Box
from pollengrid.operators.joins import lookup_join
from pollengrid.sources.session import broadcast_within, materialize


def filter_countries(df: DataFrame, codes=EUROPEAN_COUNTRIES, col: str = "country_code") -> DataFrame:
    """Keep rows whose country code is exactly one of `codes` (case-sensitive)."""
    return df.filter(F.col(col).isin(list(codes)))


def filter_box(df: DataFrame, box: Box = FORECAST_BOX, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep rows inside `box`, edges included."""
    return df.filter(box.contains(F.col(lat), F.col(lon)))


def grid_points(forecast: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) decimal pairs of a forecast."""
    return forecast.select("latitude", "longitude").distinct()


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """The first `k` rows per key under `order`. Spark plans this as a window with a
    group limit, which trims each group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    col = rank_col or "_rn"
    out = df.withColumn(col, F.row_number().over(w)).filter(F.col(col) <= k)
    return out if rank_col else out.drop(col)


def _level_sizes(cell_deg: float, growth: float) -> list[float]:
    sizes = [float(cell_deg)]
    while sizes[-1] < 360.0:
        sizes.append(min(sizes[-1] * growth, 360.0))
    return sizes


def _size_of(level: Column, sizes: list[float]) -> Column:
    expr = F.lit(sizes[-1])
    for k in range(len(sizes) - 2, -1, -1):
        expr = F.when(level == F.lit(k), F.lit(sizes[k])).otherwise(expr)
    return expr


def _candidates(points: DataFrame, grid_levels: DataFrame, sizes: list[float], key: str, slack_km: float = 0.0) -> DataFrame:
    """For each open point, the grid points in its 3 x 3 block of cells at its current level (an equi-join on
    level and cell index) that are at most `slack_km` farther away than the nearest of them."""
    s = _size_of(F.col("_lvl"), sizes)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    cells = points.select(key, "_lvl", "_plat", "_plon", s.alias("_s")).select(
        "*", F.floor(F.col("_plat") / F.col("_s")).alias("_ci"), F.floor(F.col("_plon") / F.col("_s")).alias("_cj")
    )
    block = F.explode(
        F.flatten(F.transform(offsets, lambda di: F.transform(offsets, lambda dj: F.struct(di.alias("i"), dj.alias("j")))))
    )
    pts = cells.select("*", block.alias("_d")).select(
        "*", (F.col("_ci") + F.col("_d.i")).alias("_gi"), (F.col("_cj") + F.col("_d.j")).alias("_gj")
    ).drop("_d")
    pairs = pts.join(grid_levels, ["_lvl", "_gi", "_gj"]).withColumn(
        "_dist", haversine_km(F.col("_plat"), F.col("_plon"), F.col("_glat"), F.col("_glon"))
    )
    # The pairs are made twice, so that they are never sorted or kept: once for the minimum, once to pick from them.
    # There is one minimum per area of the map (about a million areas on the whole globe), so all tasks can have them.
    nearest = F.broadcast(pairs.groupBy(key).agg(F.min("_dist").alias("_near")))
    reach = F.col("_near") + F.lit(slack_km)
    close = pairs.join(nearest, key).where(F.col("_dist") <= reach)
    sz = F.col("_s")
    south, west = (F.col("_ci") - 1) * sz, (F.col("_cj") - 1) * sz
    north, east = (F.col("_ci") + 2) * sz, (F.col("_cj") + 2) * sz
    bound = min_distance_outside_km(F.col("_plat"), F.col("_plon"), south, north, west, east)
    crosses_antimeridian = (west < -180.0) | (east > 180.0)
    last = F.col("_lvl") >= F.lit(len(sizes) - 1)
    # Nothing is missing when everything outside the searched block is strictly farther
    # away; the last level's block covers the globe.
    return close.select(key, "_glat", "_glon", (last | ((reach < bound) & ~crosses_antimeridian)).alias("_sure"))


def nearest_cell(points: DataFrame, grid: DataFrame, key: str = "geonameid",
                 lat: str = "latitude", lon: str = "longitude",
                 grid_lat: str = "latitude", grid_lon: str = "longitude",
                 cell_deg: float = 0.25, growth: float = 4.0) -> DataFrame:
    """Exact great-circle nearest grid point of every point, with no distance cap.

    `key` names the points' id, which must be unique. Ties in distance go to the smaller grid latitude,
    then longitude. The result keeps every column of `points` and adds `grid_latitude`,
    `grid_longitude` (grid types) and `distance_km`; with an empty grid it is empty. Points with a null
    or NaN coordinate have no nearest grid point and are left out.

    Points are searched by area, a square of `cell_deg` degrees: the grid points that can be nearest to any place
    in an area are at most its diameter farther from its centre than the centre's own nearest one. They are
    found once per area that holds points, and each point then picks from its area's short list. So the search
    grows with the map, and a point never becomes more than one row.

    For the areas, the grid is indexed at a ladder of cell sizes (cell_deg * growth^2, cell_deg * growth^3, ...,
    360 degrees). Each area starts at the level whose cell size covers `growth` times its distance
    from the grid's extent, so that most are done at once. It equi-joins the grid points in its 3 x 3 block of cells,
    and is done when its list reaches less far than anything outside
    the block can be (see `min_distance_outside_km`). The others
    move one level up and try again; the top level's block covers the globe,
    so the search always ends exactly.
    """
    sizes = _level_sizes(cell_deg * growth**2, growth)
    points = points.where(~is_missing(F.col(lat).cast("double")) & ~is_missing(F.col(lon).cast("double")))
    g = grid.select(F.col(grid_lat).alias("_glat"), F.col(grid_lon).alias("_glon"))
    # The grid's extent: one aggregate row, read on the driver as four numbers.
    ext = g.agg(
        F.min(F.col("_glat").cast("double")).alias("s"), F.max(F.col("_glat").cast("double")).alias("n"),
        F.min(F.col("_glon").cast("double")).alias("w"), F.max(F.col("_glon").cast("double")).alias("e"),
    ).collect()[0]
    if ext["s"] is None:
        return points.limit(0).select(
            *points.columns,
            F.lit(None).cast(g.schema["_glat"].dataType).alias("grid_latitude"),
            F.lit(None).cast(g.schema["_glon"].dataType).alias("grid_longitude"),
            F.lit(None).cast("double").alias("distance_km"),
        )

    area = F.struct(*(F.floor(F.col(c).cast("double") / cell_deg).alias(c_) for c, c_ in ((lat, "i"), (lon, "j"))))
    la, lo = ((F.col(f"_area.{c}") + 0.5) * cell_deg for c in "ij")
    outside = F.greatest(
        la - F.lit(ext["n"]), F.lit(ext["s"]) - la, lo - F.lit(ext["e"]), F.lit(ext["w"]) - lo, F.lit(0.0)
    )
    start = F.lit(len(sizes) - 1)
    for k in range(len(sizes) - 1, -1, -1):
        start = F.when(outside * growth <= F.lit(sizes[k]), F.lit(k)).otherwise(start)
    # Few areas meet many grid points each, so they are spread over all tasks.
    tasks = points.sparkSession.sparkContext.defaultParallelism
    areas = points.select(area.alias("_area")).distinct().repartition(tasks, "_area")
    open_areas = materialize(areas.select("_area", la.alias("_plat"), lo.alias("_plon"), start.alias("_lvl")))

    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(sz).alias("s")) for k, sz in enumerate(sizes)]))
    grid_levels = g.select("_glat", "_glon", levels.alias("_l")).select(
        F.col("_l.k").alias("_lvl"),
        F.floor(F.col("_glat").cast("double") / F.col("_l.s")).alias("_gi"),
        F.floor(F.col("_glon").cast("double") / F.col("_l.s")).alias("_gj"),
        "_glat",
        "_glon",
    )
    grid_levels = broadcast_within(materialize(grid_levels))
    # Half the diagonal to the centre, twice, and a little for rounding.
    diameter_km = 1.001 * EARTH_RADIUS_KM * math.radians(cell_deg) * math.sqrt(2)
    lists: DataFrame | None = None
    while not open_areas.isEmpty():
        close = _candidates(open_areas, grid_levels, sizes, "_area", diameter_km).where("_sure")
        found = materialize(close.groupBy("_area").agg(F.collect_list(F.struct("_glat", "_glon")).alias("_close")))
        lists = found if lists is None else lists.unionByName(found)
        # Areas without any grid point in their block move up too.
        left = open_areas.join(found.select("_area"), "_area", "left_anti")
        open_areas = materialize(left.withColumn("_lvl", F.least(F.col("_lvl") + 1, F.lit(len(sizes) - 1))).repartition(tasks, "_area"))
    placed = points.withColumn("_area", area)
    if lists is None:
        lists = placed.limit(0).select("_area", F.array(F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in g.schema))).alias("_close"))

    def measured(c: Column) -> Column:
        distance = haversine_km(F.col(lat), F.col(lon), c["_glat"], c["_glon"])
        return F.struct(distance.alias("distance"), c["_glat"].alias("lat"), c["_glon"].alias("lon"))

    best = F.array_min(F.transform("_close", measured)).alias("_best")
    return lookup_join(placed, lists, ["_area"]).select(*points.columns, best).select(
        *points.columns,
        F.col("_best.lat").alias("grid_latitude"),
        F.col("_best.lon").alias("grid_longitude"),
        F.col("_best.distance").alias("distance_km"),
    )


def places_per_country(places: DataFrame, n: int = 20) -> DataFrame:
    """Countries by number of places, largest first, ties by code; the first `n`."""
    counts = places.groupBy("country_code").agg(F.count(F.lit(1)).alias("places"))
    top = counts.orderBy(F.col("places").desc(), F.col("country_code").asc()).limit(n)
    # At most n rows remain, so a single-task window is fine here.
    w = Window.orderBy(F.col("places").desc(), F.col("country_code").asc())
    return top.select(F.row_number().over(w).alias("rank"), "country_code", "places")


def preview_places(gazetteer: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` parsed gazetteer rows, by id and line, of those that geocoding goes on with: repeats are kept."""
    wanted = filter_box(filter_countries(gazetteer))
    columns = ["name", "country_code", "population", "latitude", "longitude"]
    first = preview(wanted, ["geonameid", "line_no", *columns], n, [F.col("geonameid").asc(), F.col("line_no").asc()])
    ord_ = F.row_number().over(Window.orderBy("geonameid", "line_no"))  # at most n rows
    return first.select(ord_.cast("int").alias("ord"), *columns)


def preview(df: DataFrame, cols: list[str], n: int = 10, order_by: list[Column] | None = None) -> DataFrame:
    """The first `n` rows of `cols` in `order_by` order: a top-n, planned as a
    take-ordered (each task keeps its own n best before the final merge)."""
    out = df.select(*cols)
    return out.orderBy(*order_by).limit(n) if order_by else out.limit(n)
