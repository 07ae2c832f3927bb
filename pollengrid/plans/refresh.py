"""Forecast refresh: landed grid messages to silver Parquet, then a validated,
atomic swap of the live forecast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollengrid.model import COORD, FORECAST_SCHEMA
from pollengrid.operators import grid as G
from pollengrid.operators.quality import staged_run_verdict
from pollengrid.sources.files import file_stats, read_silver, write_silver
from pollengrid.sources.snapshot import VersionedTable


def live_table(spark: SparkSession, root: str) -> VersionedTable:
    """The versioned live forecast kept under `root`."""
    return VersionedTable(spark, root, FORECAST_SCHEMA)


def seed_live(table: VersionedTable, forecast: DataFrame, note: str = "seed") -> dict:
    """Publish an existing forecast as the table's current version without a gate."""
    version, path = table.stage(forecast)
    table.record(version, path, True, None, None, note)
    return {"version": version, "path": path}


def transform_run(messages: DataFrame, silver_root: str, quarantine_root: str | None = None,
                  stamp: str | None = None) -> dict:
    """Flatten the run with landing `stamp` (default: the greatest) into silver rows
    under `silver_root`, one directory per run (a rerun replaces only its own
    directory). Malformed messages are written to `quarantine_root`. Returns the
    silver rows as read back, the quarantine and the written files' statistics."""
    spark = messages.sparkSession
    run = G.newest_stamp_rows(messages, stamp)
    if stamp is None:
        # The run id names the output directory, so the driver needs its value.
        stamp = run.select("run_id").limit(1).collect()
        stamp = stamp[0]["run_id"] if stamp else "none"
    if quarantine_root:
        # A rerun adds a folder of its own and leaves earlier ones as they are.
        quarantine_path = f"{quarantine_root}/{stamp}-{uuid.uuid4().hex[:12]}"
        G.malformed_messages(run).write.parquet(quarantine_path)
    path = write_silver(G.silver_rows(run), silver_root, stamp)
    silver = read_silver(spark, silver_root, stamp)
    out = {"silver": silver, "stats": file_stats(spark, path), "run_id": stamp}
    if quarantine_root:
        out["quarantine"] = spark.read.parquet(quarantine_path)
    return out


def conform_for_load(silver: DataFrame, now) -> DataFrame:
    """Serving shape for loading: like `conform_forecast`, but a coordinate that does
    not fit decimal(9,6) becomes null so that the gate rejects the run instead of the
    job failing."""
    now_c = F.lit(now).cast("timestamp_ntz")
    return silver.select(
        "start_date",
        now_c.alias("load_timestamp"),
        "constituent_type",
        F.col("lat").try_cast(COORD).alias("latitude"),
        F.col("lon").try_cast(COORD).alias("longitude"),
        "constituent_value",
        "forecast_time",
    )


def _validate(staged: DataFrame):
    v = staged_run_verdict(staged).collect()[0]  # one aggregate row
    return bool(v["passed"]), v["reason"], int(v["rows"])


def load_run(silver_run: DataFrame, table: VersionedTable, now, note: str = "") -> dict:
    """Stage the conformed run as a new version, gate and constraint-check the staged
    copy, and make it current only when it passes; the replaced version stays readable
    until the next switch. Returns the verdict (passed, reason, rows, version)."""
    return table.publish(conform_for_load(silver_run, now), _validate, note=note)


def refresh_forecast(messages: DataFrame, table: VersionedTable, work_root: str, now,
                     stamp: str | None = None) -> dict:
    """The daily refresh: newest landed run to silver, then a validated atomic swap of
    the live table. Returns the verdict and row counts per stage."""
    t = transform_run(messages, f"{work_root}/silver", f"{work_root}/quarantine", stamp)
    run = G.newest_stamp_rows(messages, stamp)
    counts = run.agg(
        F.count(F.lit(1)).alias("message_rows"),
        F.count_distinct("source_file", "message_no").alias("messages"),
    ).collect()[0]
    verdict = load_run(t["silver"], table, now, note="refresh")
    verdict.update(
        {
            "message_rows": int(counts["message_rows"]),
            "messages": int(counts["messages"]),
            "quarantined": t["quarantine"].count(),
            "silver_rows": t["silver"].count(),
        }
    )
    return verdict
