"""Joins neighbouring grid points into areas."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.operators.components import connected_components

REACH = Decimal("0.1")  # degrees between neighbours, in latitude and in longitude


def connected_areas(points: DataFrame, within: Sequence[str], reach: Decimal = REACH) -> DataFrame:
    """`points` with `area`, a struct of `within` and the latitude and longitude of the area's first grid point (the
    southernmost, then westernmost). Points of the same `within` are linked if their latitudes and their longitudes
    each differ by at most `reach`; an area is all that chains of links reach. `points` has one row for each `within`,
    latitude and longitude.

    Neighbours on one latitude form runs, found by one sorted pass. Only runs are linked and joined into areas, so
    chains get shorter by the length of a run. Points find those of other runs through squares as wide as `reach`:
    neighbours are in the same square or in adjacent ones."""
    along = Window.partitionBy(*within, "latitude").orderBy("longitude")
    gap = F.col("longitude") - F.lag("longitude").over(along)
    points = points.withColumn("_opens", F.when(gap.isNull() | (gap > F.lit(reach)), F.col("longitude")))
    first = F.last("_opens", ignorenulls=True).over(along).alias("longitude")
    points = points.withColumn("_run", F.struct(*within, "latitude", first)).drop("_opens")

    row, column = (F.floor(F.col(c) / F.lit(reach)).cast("long") for c in ("latitude", "longitude"))
    placed = points.select(*within, row.alias("row"), column.alias("column"), "latitude", "longitude", "_run")
    near = F.array(*(F.struct((F.col("row") + r).alias("row"), (F.col("column") + c).alias("column")) for r in (0, 1) for c in (-1, 0, 1)))
    looking = placed.select(*within, F.explode(near).alias("at"), *(F.col(c).alias(f"other{c}") for c in ("latitude", "longitude", "_run")))
    met = looking.select(*within, "at.*", "otherlatitude", "otherlongitude", "other_run").join(placed, [*within, "row", "column"])
    apart = [F.abs(F.col(c) - F.col(f"other{c}")) for c in ("latitude", "longitude")]
    links = met.where((F.col("_run") != F.col("other_run")) & (apart[0] <= F.lit(reach)) & (apart[1] <= F.lit(reach)))
    joined = connected_components(links.select(F.col("_run").alias("a"), F.col("other_run").alias("b")))
    return points.join(joined.withColumnRenamed("id", "_run"), "_run", "left").withColumn("area", F.coalesce("component", "_run")).drop("_run", "component")
