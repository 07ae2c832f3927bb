"""Great-circle geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The asin argument is capped at 1 (rounding can push it a hair above, where asin
    is NaN); a null input still gives null.
    """
    p1, p2 = F.radians(_c(lat1).cast("double")), F.radians(_c(lat2).cast("double"))
    l1, l2 = F.radians(_c(lon1).cast("double")), F.radians(_c(lon2).cast("double"))
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    root = F.sqrt(h)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(capped)


def min_distance_outside_km(
    lat, lon, south, north, west, east, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """A lower bound, in km, on the distance from (lat, lon) to any point outside the
    lat/lon rectangle [south, north] x [west, east] that contains it.

    A point beyond a latitude edge is at least the meridian arc to that edge away. A
    point beyond a longitude edge, at longitude offset d, is at least the distance to
    that meridian's great circle away, asin(cos(lat) * sin(d)), for d up to 90 degrees.
    Edges beyond the poles or spanning the globe give no constraint.
    """
    la, lo = _c(lat).cast("double"), _c(lon).cast("double")
    big = F.lit(float("inf"))

    def lat_edge(delta_deg: Column, edge: Column, beyond_pole: Column) -> Column:
        return F.when(beyond_pole, big).otherwise(F.radians(delta_deg) * radius_km)

    def lon_edge(delta_deg: Column) -> Column:
        d = F.least(delta_deg, F.lit(90.0))
        return F.when(
            delta_deg >= 180.0, big
        ).otherwise(F.asin(F.least(F.cos(F.radians(la)) * F.sin(F.radians(d)), F.lit(1.0))) * radius_km)

    north_b = lat_edge(_c(north) - la, _c(north), _c(north) >= 90.0)
    south_b = lat_edge(la - _c(south), _c(south), _c(south) <= -90.0)
    span = _c(east) - _c(west)
    east_b = F.when(span >= 360.0, big).otherwise(lon_edge(_c(east) - lo))
    west_b = F.when(span >= 360.0, big).otherwise(lon_edge(lo - _c(west)))
    return F.least(north_b, south_b, east_b, west_b)
