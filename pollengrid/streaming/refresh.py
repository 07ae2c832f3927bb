"""Refresh the live forecast as forecast files land.

A run lands as one or more files with a common stamp in their names, and a stream may pick those up in
different micro-batches. So micro-batches only store what they bring, by run; a run is judged as a whole once
a later one has begun to land or nothing more is waiting. Should a part arrive later still, the
run is judged again with it.

Which run ends up live doesn't depend on how files were dealt to micro-batches: it is the valid run with the
latest start, and among runs with the same start the one that landed first. The table's manifest
tells what has been judged, so a restart or a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollengrid.model import MESSAGE_SCHEMA
from pollengrid.operators import grid as G
from pollengrid.plans.refresh import _validate, conform_for_load
from pollengrid.sources.snapshot import VersionedTable, folder_exists, write_parquet_once

_ARRIVED = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("run_id", T.StringType())])
_NOTE = r"^run (\S+), (\d+) messages$"  # of a manifest record


def store_arrivals(batch: DataFrame, batch_id: int, runs_root: str, quarantine_root: str | None = None) -> None:
    """Keep a micro-batch's messages under `runs_root` and its malformed ones under `quarantine_root`, as folders
    batch_id=.../run_id=..., written once even when the batch is replayed. Messages from a file
    without a landing stamp belong to no run (run_id null)."""
    write_parquet_once(G.with_stamp(batch), f"{runs_root}/batch_id={batch_id}", "run_id")
    if quarantine_root:
        write_parquet_once(G.with_stamp(G.malformed_messages(batch)), f"{quarantine_root}/batch_id={batch_id}", "run_id")


def judge_runs(table: VersionedTable, runs_root: str, is_drained: bool) -> None:
    """Gate the runs that have messages not judged yet, in the order of their stamps, and publish those that pass and
    go before the live one. Unless all that landed has been read, the newest run has to wait."""
    spark = table.spark
    if not folder_exists(spark, runs_root):
        return
    arrived = spark.read.schema(_ARRIVED).parquet(runs_root)
    # One small row per run; message arrays aren't read.
    runs = arrived.groupBy("run_id").agg(
        F.count_distinct("source_file", "message_no").alias("messages"),
        F.max("landed_at").alias("landed_at"),
        F.min(G.reference_time(F.col("date"), F.col("hour"))).alias("start_date"),
    )
    notes = table.history().where(F.col("note").rlike(_NOTE))
    judged = notes.groupBy(F.regexp_extract("note", _NOTE, 1).alias("name")).agg(F.max(F.regexp_extract("note", _NOTE, 2).cast("long")).alias("seen"))
    newest = None if is_drained else runs.agg(F.max("run_id")).first()[0]
    named = runs.withColumn("name", F.coalesce("run_id", F.lit("none")))
    waiting = named.join(judged, "name", "left").where("seen IS NULL OR seen < messages")
    for run in waiting.orderBy("run_id").collect():
        if newest is None or run["run_id"] != newest:
            _judge(table, arrived, run)


def _judge(table: VersionedTable, arrived: DataFrame, run: Row) -> None:
    note = f"run {run['name']}, {run['messages']} messages"
    if run["run_id"] is None:
        table.record("", "", False, "no_stamp", None, note)
        return
    if not _goes_before(run, table):
        table.record(run["run_id"], "", False, "not_newer", None, note)
        return
    messages = arrived.where(F.col("run_id") == run["run_id"]).select(*MESSAGE_SCHEMA.names)
    table.publish(conform_for_load(G.silver_rows(messages), run["landed_at"]), _validate, note=note)


def _goes_before(run: Row, table: VersionedTable) -> bool:
    """Whether a run, if valid, replaces the live one: it starts later, or starts at the same time and landed earlier, or is the
    same run with more messages. A table that no run has replaced yet gives way to later starts only."""
    start = table.current().agg(F.max("start_date")).first()[0]
    if start is None or run["start_date"] != start:
        return start is None or run["start_date"] > start
    live = table.history().where("passed").orderBy(F.col("seq").desc()).select(F.regexp_extract("note", _NOTE, 1), F.regexp_extract("note", _NOTE, 2)).first()
    return bool(live[0]) and (run["run_id"], -run["messages"]) < (live[0], -int(live[1]))


def refresh_on_arrival(spark: SparkSession, landing: str, table: VersionedTable, checkpoint: str,
                       quarantine_root: str | None = None, max_files_per_trigger: int | None = None,
                       wait: bool = True, glob: str | None = None):
    """Stream landed grid messages (Parquet files under the folder `landing`, those
    matching `glob` if given) and publish the runs that pass the gate, each with load_timestamp =
    its last landing time.

    Progress is checkpointed, so a restart resumes after the last finished batch. What has landed is kept beside the
    checkpoint, by run. With `wait`, returns once everything waiting has been read and judged; otherwise the newest
    run is judged when the next one lands or the stream is started again and drained."""
    runs_root = f"{checkpoint.rstrip('/')}-runs"
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_arrivals(batch, batch_id, runs_root, quarantine_root)
        judge_runs(table, runs_root, is_drained=False)

    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
        judge_runs(table, runs_root, is_drained=True)
    return query
