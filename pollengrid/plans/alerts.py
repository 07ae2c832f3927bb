"""When and where a species is forecast at a level that people should hear of.

Everything about the forecast is worked out once per grid point (and zone, where local days matter); places only
look it up or weigh it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.functions.time import local_time_known, valid_time, zone_or_utc
from pollengrid.functions.values import nan_to_null, severity_band
from pollengrid.operators.areas import connected_areas
from pollengrid.operators.joins import lookup_join
from pollengrid.operators.series import CELL, CELL_SPECIES, with_species
from pollengrid.sources.session import tasks_for

_GRID_POINT = ["grid_latitude", "grid_longitude"]
_HOUR = 3_600_000_000  # microseconds


def hourly_peaks(forecast: DataFrame) -> DataFrame:
    """The greatest value of every grid point, species and valid_time; null if it has only missing ones. A maximum takes
    repeated rows as one and combines before the shuffle."""
    value = nan_to_null(F.col("constituent_value"))
    when = valid_time(F.col("start_date"), F.col("forecast_time"))
    return forecast.groupBy(*CELL_SPECIES, when.alias("valid_time")).agg(F.max(value).alias("value"))


def _band(value: str) -> Column:
    return severity_band(F.col(value), F.col("low"), F.col("medium"), F.col("high"))


def severe_periods(forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """Per grid point and species, the longest unbroken runs of hours with a value above the medium threshold: first_time,
    last_time, hours, peak and its band. A missing hour ends a period; an unknown species has none.

    Hours that follow each other differ from their position in the series by the same amount, which names the
    period. Times off the full hour make series of their own."""
    severe = with_species(hourly_peaks(forecast), dim).where(F.col("value") > F.col("medium"))
    clock = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("valid_time"))
    severe = severe.withColumn("offset", F.pmod(clock, F.lit(_HOUR))).withColumn("hour", F.floor(clock / _HOUR))
    series = [*CELL_SPECIES, "offset"]
    severe = severe.withColumn("period", F.col("hour") - F.row_number().over(Window.partitionBy(*series).orderBy("hour")))
    periods = severe.groupBy(*series, "period", "low", "medium", "high").agg(
        F.min("valid_time").alias("first_time"), F.max("valid_time").alias("last_time"), F.count("*").alias("hours"), F.max("value").alias("peak")
    )
    return periods.select(*CELL_SPECIES, "first_time", "last_time", "hours", "peak", _band("peak").alias("band"))


def alert_periods(places: DataFrame, forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """The severe periods of every place's grid point; places without one give no rows."""
    periods = severe_periods(forecast, dim).withColumnsRenamed(dict(zip(CELL, _GRID_POINT)))
    found = lookup_join(places.select("geoname_id", *_GRID_POINT), periods, _GRID_POINT)
    return found.select("geoname_id", "constituent_type", "first_time", "last_time", "hours", "peak", "band")


def population_exposure(places: DataFrame, forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """How many places and residents face each severity band per country, local day and species. A day's band is that of its
    greatest value in the place's own zone; it is null if all values are missing or the species is unknown.

    Places that share a grid point, zone and country face the same, so they are added up before the forecast is
    joined. No row of the forecast is copied for a place."""
    zone = zone_or_utc(F.col("timezone")).alias("zone")
    weights = places.groupBy(*_GRID_POINT, zone, "country_code").agg(
        F.count("*").alias("places"), F.sum(F.coalesce("population", F.lit(0))).alias("residents")
    )
    hours = hourly_peaks(forecast).withColumnsRenamed(dict(zip(CELL, _GRID_POINT)))
    zones = weights.select(*_GRID_POINT, "zone").distinct()
    day = local_time_known(F.col("valid_time"), F.col("zone")).cast("date").alias("day")
    days = lookup_join(hours, zones, _GRID_POINT).groupBy(*_GRID_POINT, "zone", "constituent_type", day).agg(F.max("value").alias("value"))
    faced = lookup_join(days, weights, [*_GRID_POINT, "zone"])
    return with_species(faced, dim).groupBy("country_code", "day", "constituent_type", _band("value").alias("band")).agg(
        F.sum("places").alias("places"), F.sum("residents").alias("residents")
    )


def alert_areas(places: DataFrame, forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """Connected areas of grid points whose greatest value of a UTC day is above the species' medium threshold, by day and
    species: the area's first grid point, its size and peak, and the places and residents in it. An unknown species has
    none. Places are added up by grid point before they meet the areas."""
    when = valid_time(F.col("start_date"), F.col("forecast_time")).cast("date")
    daily = forecast.groupBy(when.alias("day"), *CELL_SPECIES).agg(F.max(nan_to_null(F.col("constituent_value"))).alias("value"))
    severe = with_species(daily, dim).where(F.col("value") > F.col("medium")).select("day", *CELL_SPECIES, "value", "low", "medium", "high")
    living = places.groupBy(*(F.col(c).alias(d) for c, d in zip(_GRID_POINT, CELL))).agg(
        F.count("*").alias("places"), F.sum(F.coalesce("population", F.lit(0))).alias("residents")
    )
    points = lookup_join(connected_areas(severe, ["day", "constituent_type"]), living, CELL, "left")
    areas = points.groupBy("area", "low", "medium", "high").agg(
        F.count("*").alias("cells"), F.max("value").alias("peak"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("places", "residents"))
    )
    return areas.select("area.day", "area.constituent_type", "area.latitude", "area.longitude", "cells", "peak", _band("peak").alias("band"), "places", "residents")


def alert_changes(places: DataFrame, before: DataFrame, after: DataFrame, dim: DataFrame) -> DataFrame:
    """What subscribers of a place should hear when the forecast `after` replaces `before`: severe periods that are new,
    raised, lowered or cancelled. Periods are the same alert if they share an hour; one that met several is compared with
    the highest of them. A period outside the hours that `after` covers has passed or isn't known yet, so it isn't cancelled.

    Periods are compared per grid point; places only look up the outcome."""
    old = severe_periods(before, dim).select(*CELL_SPECIES, *(F.col(c).alias(f"old_{c}") for c in ("first_time", "last_time", "band")))
    new = severe_periods(after, dim).select(*CELL_SPECIES, "first_time", "last_time", "band")
    same_minute = F.pmod(F.timestamp_diff("MICROSECOND", F.col("old_first_time"), F.col("first_time")), F.lit(_HOUR)) == 0
    meets = (F.col("first_time") <= F.col("old_last_time")) & (F.col("old_first_time") <= F.col("last_time")) & same_minute

    def level(band: str) -> Column:
        return F.array_position(F.array(*map(F.lit, ["Low", "Medium", "High", "Very High"])), F.col(band))

    met = new.join(old, CELL_SPECIES).where(meets)
    highest = met.groupBy(*CELL_SPECIES, "first_time").agg(F.max_by("old_band", level("old_band")).alias("old_band"))
    change = F.when(F.col("old_band").isNull(), "new").when(level("band") > level("old_band"), "raised").when(level("band") < level("old_band"), "lowered")
    listed = new.join(highest, [*CELL_SPECIES, "first_time"], "left").withColumn("change", change).where("change IS NOT NULL")

    when = valid_time(F.col("start_date"), F.col("forecast_time"))
    covered = after.agg(F.min(when).alias("from_time"), F.max(when).alias("to_time"))
    gone = old.join(met.select(*CELL_SPECIES, "old_first_time").distinct(), [*CELL_SPECIES, "old_first_time"], "left_anti")
    gone = gone.join(F.broadcast(covered), (F.col("old_first_time") <= F.col("to_time")) & (F.col("old_last_time") >= F.col("from_time")))
    gone = gone.select(*CELL_SPECIES, F.col("old_first_time").alias("first_time"), F.col("old_last_time").alias("last_time"), F.col("old_band").alias("band"), "old_band", F.lit("cancelled").alias("change"))

    changes = listed.unionByName(gone).withColumnsRenamed(dict(zip(CELL, _GRID_POINT)))
    found = lookup_join(places.select("geoname_id", *_GRID_POINT), changes, _GRID_POINT)
    return found.select("geoname_id", "constituent_type", "first_time", "last_time", "change", "band", "old_band")


def symptom_hours(places: DataFrame, history: DataFrame, dim: DataFrame) -> DataFrame:
    """At which local hours of the day a species is usually high at a place: per place, species and local_hour the number
    of values in `history` (from `forecast_archive`), their median, and the share of them above the species' medium
    threshold, which is null for an unknown species. Hours without values give no rows.

    Hours are summed up once per grid point and zone; places only look them up. A median needs all values of its hour, so
    they are spread over as many tasks as their number calls for."""
    zone = zone_or_utc(F.col("timezone")).alias("zone")
    located = places.select("geoname_id", *_GRID_POINT, zone)
    values = history.withColumnsRenamed(dict(zip(CELL, _GRID_POINT)))
    local_hour = F.hour(local_time_known(F.col("valid_time"), F.col("zone"))).alias("local_hour")
    zoned = lookup_join(values, located.select(*_GRID_POINT, "zone").distinct(), _GRID_POINT)
    series = [*_GRID_POINT, "zone", "constituent_type"]
    zoned = zoned.repartition(tasks_for(history.sparkSession, history.count()), *series)
    is_severe = (F.col("constituent_value") > F.col("medium")).cast("int")
    hours = with_species(zoned, dim).groupBy(*series, local_hour).agg(
        F.count("*").alias("samples"), F.median("constituent_value").alias("median_value"), F.avg(is_severe).alias("severe_share")
    )
    found = lookup_join(located, hours, [*_GRID_POINT, "zone"])
    return found.select("geoname_id", "constituent_type", "local_hour", "samples", "median_value", "severe_share")
