"""The history of all landed runs: one value for every grid point, species and hour, and how far earlier
runs were from it.

Runs overlap, are delivered twice and lack species or hours. A reading's `source` orders all readings of one
hour: the run that started last comes first, then the delivery that landed last. So merging is a maximum, and gives
the same history in whatever order runs are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollengrid.functions.time import reference_time, valid_time
from pollengrid.model import COORD
from pollengrid.operators.grid import distinct_messages, flatten
from pollengrid.sources.session import tasks_for

POINT_HOUR = ["latitude", "longitude", "constituent_type", "valid_time"]
_SOURCE = ["start_date", "landed_at", "source_file", "message_no", "pos"]
ARCHIVE_COLUMNS = [*POINT_HOUR, "start_date", "forecast_time", "constituent_value"]


def readings(messages: DataFrame) -> DataFrame:
    """Every value that the messages hold: grid point, species, valid_time, source, forecast_time and
    constituent_value. Coordinates are rounded to six decimals, so that noise doesn't split a grid point.

    Messages of one species and hour are brought together before they are unfolded. So their arrays are shuffled, not
    their many values, and a task's share is set by the number of values."""
    values = messages.agg(F.sum(F.size("lats"))).first()[0]
    start = reference_time(F.col("date"), F.col("hour"))
    timed = distinct_messages(messages).withColumn("start_date", start).withColumn("valid_time", valid_time(F.col("start_date"), F.col("forecast_time")))
    together = timed.repartition(tasks_for(messages.sparkSession, values), "constituent_type", "valid_time")
    header = ["source_file", "message_no", "constituent_type", "start_date", "valid_time", "forecast_time", "landed_at"]
    return flatten(together, keep=header).where("value IS NOT NULL").select(
        F.col("lat").cast(COORD).alias("latitude"),
        F.col("lon").cast(COORD).alias("longitude"),
        "constituent_type",
        "valid_time",
        F.struct(*_SOURCE).alias("source"),
        "forecast_time",
        F.col("value").alias("constituent_value"),
    )


def newest_readings(rows: DataFrame) -> DataFrame:
    """Of `readings`, the one with the greatest source for every grid point, species and hour."""
    best = F.max(F.struct("source", "forecast_time", "constituent_value")).alias("best")
    return rows.groupBy(*POINT_HOUR).agg(best).select(*POINT_HOUR, "best.*")


def add_runs(history: DataFrame, messages: DataFrame) -> DataFrame:
    """`history` (from `newest_readings`) with further landed messages merged in. Only the hours that they cover are
    merged; a history stored by valid_time isn't shuffled, or read for the merge, outside of them."""
    new = readings(messages)
    first, last = new.agg(F.min("valid_time"), F.max("valid_time")).first()
    if first is None:
        return history
    covered = F.col("valid_time").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    return history.where(~covered).unionByName(newest_readings(history.where(covered).unionByName(new)))


def forecast_archive(messages: DataFrame) -> DataFrame:
    """For every grid point, species and hour, the value of the newest run that has one, with its run start and lead."""
    return newest_readings(readings(messages)).select(*POINT_HOUR, "source.start_date", "forecast_time", "constituent_value")


def forecast_skill(messages: DataFrame) -> DataFrame:
    """Per species and hours between two run starts: how many values of earlier runs there are to compare with the newest
    one of their hour, their mean error (bias) and mean absolute error. A run's value counts once.

    All readings of a grid point and hour are together already; the newest of them is carried along
    the others, so there is no join of the history with itself."""
    per_run = (
        readings(messages)
        .withColumn("start_date", F.col("source.start_date"))
        .groupBy(*POINT_HOUR, "start_date")
        .agg(F.max(F.struct("source", "constituent_value")).getField("constituent_value").alias("value"))
    )
    newest_first = Window.partitionBy(*POINT_HOUR).orderBy(F.col("start_date").desc())
    error = F.col("value") - F.first("value").over(newest_first)
    age = F.timestamp_diff("HOUR", F.col("start_date"), F.first("start_date").over(newest_first))
    errors = per_run.select("constituent_type", age.alias("hours_older"), error.alias("error"), F.row_number().over(newest_first).alias("nth"))
    return errors.where("nth > 1").groupBy("constituent_type", "hours_older").agg(
        F.count("*").alias("pairs"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mean_abs_error")
    )


def season_calendar(messages: DataFrame) -> DataFrame:
    """When each species' season began, reached its middle and ended at every grid point, by calendar year (UTC): the first
    days up to which the daily means add up to 5, 50 and 95 percent of the year's total. Days without a value have no
    mean, negative values count as 0, and a year whose total is 0 has no season.

    A sum counts as reaching its share if it falls short by less than a billionth of the total, which the order of
    adding can make up."""
    series = ["latitude", "longitude", "constituent_type", "year"]
    day = F.col("valid_time").cast("date")
    levels = (
        forecast_archive(messages)
        .groupBy(*series[:3], day.alias("day"))
        .agg(F.avg(F.greatest("constituent_value", F.lit(0.0))).alias("level"))
        .withColumn("year", F.year("day"))
    )
    year = Window.partitionBy(*series)
    so_far = F.sum("level").over(year.orderBy("day")).alias("so_far")
    sums = levels.select(*series, "day", so_far, F.sum("level").over(year.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))

    def reached(share: float) -> Column:
        return F.min(F.when((F.col("total") > 0) & (F.col("so_far") > (share - 1e-9) * F.col("total")), F.col("day")))

    return sums.groupBy(*series).agg(
        F.count("*").alias("days"), F.max("total").alias("total"), reached(0.05).alias("start_day"), reached(0.5).alias("middle_day"), reached(0.95).alias("end_day")
    )
