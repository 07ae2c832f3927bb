"""The tables a job reads from a folder, and the jobs' fixed parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollengrid import model as M
from pollengrid.plans import geocode as GC
from pollengrid.sources.session import bounded_broadcast, read_table

# "Now" of jobs whose answer depends on a reference time (offset labels, load stamps).
NOW = M.DEFAULT_NOW
# Named report points are few; more than this is not broadcast.
MAX_WATCH_POINTS = 100_000


def live_forecast(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "live_forecast")


def grib_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grib_messages")


def gazetteer_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer_lines")


def outlook_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outlook_requests")


def watch_points(spark: SparkSession, root: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, root, "watch_points"), MAX_WATCH_POINTS)


def places(spark: SparkSession, root: str) -> DataFrame:
    """The places dimension geocoded from the folder's gazetteer and live forecast."""
    return GC.geocode_places(gazetteer_lines(spark, root), live_forecast(spark, root), now=NOW)


def species(spark: SparkSession) -> DataFrame:
    return M.species_dimension(spark)
