"""Forecast grid operators: from landed grid messages to long silver rows and the
serving shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.functions.time import reference_time
from pollengrid.functions.values import is_missing, nan_to_null
from pollengrid.model import COORD, FORECAST_BOX, LEADS, SPECIES_KEYS, Box
from pollengrid.sources.session import MAX_BROADCAST_BYTES, broadcast_within

HEADER = ["source_file", "message_no", "constituent_type", "date", "hour", "forecast_time"]
# A file's landing stamp, YYYYMMDD_HHMMSS, inside its name; text order is time order.
STAMP_PATTERN = r"([0-9]{8}_[0-9]{6})"


def landing_stamp(source_file: Column) -> Column:
    """The YYYYMMDD_HHMMSS landing stamp embedded in a file name (null if absent)."""
    return F.nullif(F.regexp_extract(source_file, STAMP_PATTERN, 1), F.lit(""))


def well_formed(lats: str = "lats", lons: str = "lons", values: str = "values") -> Column:
    """True when a message's coordinate and value arrays have the same length."""
    return (F.size(lats) == F.size(lons)) & (F.size(lons) == F.size(values))


def with_stamp(messages: DataFrame) -> DataFrame:
    return messages.withColumn("run_id", landing_stamp(F.col("source_file")))


def files_of_run(messages: DataFrame, stamp: str | None = None) -> list[str]:
    """Names of the files carrying landing `stamp`, by default the greatest. Reads file names only. A run
    lands as a few files, so their names fit on the driver."""
    files = messages.select("source_file", landing_stamp(F.col("source_file")).alias("run_id"))
    if stamp is None:
        stamp = files.agg(F.max("run_id")).first()[0]
    return sorted(r["source_file"] for r in files.where(F.col("run_id") == stamp).distinct().collect()) if stamp else []


def newest_stamp_rows(messages: DataFrame, stamp: str | None = None) -> DataFrame:
    """Messages of the file(s) carrying `stamp`, by default the greatest stamp.

    The file names are looked up first. They become a filter that reaches the scan, so the coordinate and
    value arrays of other runs are not read."""
    return with_stamp(messages.where(F.col("source_file").isin(files_of_run(messages, stamp))))


def distinct_messages(messages: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """One row per (source_file, message_no); stored copies of a message are equal,
    so which copy survives does not matter.

    Few messages are stored twice. A count over the two key columns finds them, and only their arrays are
    shuffled; the other messages stay where they are read."""
    key = ["source_file", "message_no"]
    repeated = messages.groupBy(*key).count().where("count > 1").select(*key)
    repeated = broadcast_within(repeated, max_broadcast_bytes)
    once = messages.join(repeated, key, "left_anti")
    return once.unionByName(messages.join(repeated, key, "left_semi").dropDuplicates(key))


def flatten(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array position of every well-formed message: the header columns in
    `keep` (default: the message header), pos (0-based, row-major), lat, lon and value
    (NaN and null elements as null). Malformed messages give no rows."""
    cols = keep if keep is not None else HEADER
    lead = cols[:2] if keep is None else cols
    rest = cols[2:] if keep is None else []
    zipped = F.arrays_zip(F.col("lats").alias("lat"), F.col("lons").alias("lon"), F.col("values").alias("value"))
    return (
        messages.filter(well_formed())
        .select(*cols, F.posexplode(zipped).alias("pos", "_p"))
        .select(
            *lead,
            F.col("pos").cast("int").alias("pos"),
            *rest,
            F.col("_p.lat").alias("lat"),
            F.col("_p.lon").alias("lon"),
            nan_to_null(F.col("_p.value")).alias("value"),
        )
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose lats, lons and values differ in length, with the three
    lengths. Only array sizes travel through the shuffle, never the arrays."""
    sized = messages.select(
        "source_file",
        "message_no",
        "constituent_type",
        "forecast_time",
        F.size("lats").cast("int").alias("n_lats"),
        F.size("lons").cast("int").alias("n_lons"),
        F.size("values").cast("int").alias("n_values"),
    )
    bad = sized.filter(
        (F.col("n_lats") != F.col("n_lons")) | (F.col("n_lons") != F.col("n_values"))
    )
    return bad.dropDuplicates(["source_file", "message_no"])


def silver_rows(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Long silver rows of messages: run_id (landing stamp), constituent_type, lat,
    lon, constituent_value, forecast_time and start_date (run start). With `dedupe`,
    stored copies of a message count once."""
    m = distinct_messages(messages) if dedupe else messages
    m = with_stamp(m).withColumn("start_date", reference_time(F.col("date"), F.col("hour")))
    flat = flatten(m, keep=["run_id", "constituent_type", "forecast_time", "start_date"])
    return flat.select(
        "run_id",
        "constituent_type",
        "lat",
        "lon",
        F.col("value").alias("constituent_value"),
        "forecast_time",
        "start_date",
    )


def select_forecast(messages: DataFrame, run_date: Column | int | None = None, hour: int = 0,
                    species=SPECIES_KEYS, leads=LEADS, box: Box = FORECAST_BOX) -> DataFrame:
    """Flattened rows of one day's run at `hour`, the given species and lead range,
    inside `box`. Header predicates reach the scan, so only the chosen messages' arrays are
    read and shuffled; the box test runs on the raw double coordinates. `run_date` defaults to the
    greatest date, which is looked up first."""
    if run_date is None:
        run_date = messages.agg(F.max("date")).first()[0]
    m = messages.filter(
        (F.col("date") == (run_date if isinstance(run_date, Column) else F.lit(run_date)))
        & (F.col("hour") == F.lit(hour))
        & F.col("constituent_type").isin(list(species))
        & F.col("forecast_time").between(F.lit(leads[0]), F.lit(leads[1]))
    )
    flat = flatten(distinct_messages(m))
    return flat.filter(box.contains(F.col("lat"), F.col("lon")))


def conform_forecast(silver: DataFrame, now) -> DataFrame:
    """Serving shape of silver rows: coordinates rounded half away from zero to
    decimal(9,6) (an out-of-range coordinate is an error under ANSI mode) and
    load_timestamp = now. Nothing is dropped, deduplicated or clipped."""
    now_c = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    return silver.select(
        "start_date",
        now_c.alias("load_timestamp"),
        "constituent_type",
        F.col("lat").cast(COORD).alias("latitude"),
        F.col("lon").cast(COORD).alias("longitude"),
        "constituent_value",
        "forecast_time",
    )


def latest_run(messages: DataFrame) -> DataFrame:
    """The newest landed run by landing stamp: run_id, files, message_rows (stored rows)
    and start_date (earliest run start among them)."""
    rows = newest_stamp_rows(messages)
    return rows.groupBy("run_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("message_rows"),
        F.min(reference_time(F.col("date"), F.col("hour"))).alias("start_date"),
    )


def run_inventory(messages: DataFrame) -> DataFrame:
    """One row per landed file: run start, landing time, stored rows, distinct and
    malformed messages, species and leads, flattened cells, missing values and whether
    the file alone would pass the publication gate.

    Array sizes and missing counts are computed where the rows are read, so the arrays
    themselves never enter a shuffle."""
    per_row = messages.select(
        "source_file",
        "message_no",
        "constituent_type",
        "forecast_time",
        "landed_at",
        reference_time(F.col("date"), F.col("hour")).alias("start_date"),
        well_formed().alias("ok"),
        F.size("values").alias("n"),
        F.size(F.filter("values", lambda x: x.isNull() | F.isnan(x))).alias("missing"),
    )
    per_msg = per_row.groupBy("source_file", "message_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("constituent_type").alias("constituent_type"),
        F.first("forecast_time").alias("forecast_time"),
        F.min("start_date").alias("start_date"),
        F.max("landed_at").alias("landed_at"),
        F.first("ok").alias("ok"),
        F.first("n").alias("n"),
        F.first("missing").alias("missing"),
    )
    inv = per_msg.groupBy("source_file").agg(
        F.min("start_date").alias("start_date"),
        F.max("landed_at").alias("landed_at"),
        F.sum("copies").alias("message_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("ok")).alias("malformed"),
        F.count_distinct(F.when(F.col("ok"), F.col("constituent_type"))).alias("species"),
        F.count_distinct(F.when(F.col("ok"), F.col("forecast_time"))).alias("leads"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n"))), F.lit(0)).alias("cells"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("missing"))), F.lit(0)).alias("missing_values"),
    )
    return inv.select(
        "source_file",
        landing_stamp(F.col("source_file")).alias("run_id"),
        "start_date",
        "landed_at",
        F.col("message_rows").cast("long"),
        F.col("messages").cast("long"),
        F.col("malformed").cast("long"),
        F.col("species").cast("long"),
        F.col("leads").cast("long"),
        F.col("cells").cast("long"),
        F.col("missing_values").cast("long"),
        ((F.col("species") >= 6) & (F.col("cells") >= 1000) & (F.col("missing_values") == 0)).alias("passes"),
    )
