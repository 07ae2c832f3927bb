"""Answer outlook requests as the request log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pollengrid.model import OUTLOOK_ENDPOINT
from pollengrid.plans.outlook import OUTLOOK_COLUMNS, outlook_summary, place_outlook
from pollengrid.sources.session import materialize

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def outlook_answers(requests: DataFrame, places: DataFrame, forecast: DataFrame, dim: DataFrame,
                    summary: DataFrame | None = None) -> DataFrame:
    """Streaming answers: each request_id is answered once, however late it or a repeat
    of it arrives, against static places and forecast (or its precomputed `summary`).
    The ids answered so far are the stream's state, which the stream keeps once."""
    reqs = requests.filter(F.col("endpoint") == F.lit(OUTLOOK_ENDPOINT)).dropDuplicates(["request_id"])
    return place_outlook(reqs, places, forecast, dim, dedupe=False, summary=summary)


def answer_outlook_stream(spark: SparkSession, requests_path: str, places: DataFrame, forecast: DataFrame,
                          dim: DataFrame, out_path: str, checkpoint: str,
                          wait: bool = True, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the answering stream over the Parquet files under the folder
    `requests_path` (those matching `glob` if given) into a Parquet sink (exactly once with its
    checkpoint, so a restart neither loses nor repeats answers) and return the sink's
    contents. A backlog is taken in micro-batches of at most `max_files_per_trigger`
    files when given.

    The static sides (places and the per-point outlook) are written to the shared
    checkpoint folder once before the stream starts, so no micro-batch recomputes
    them. The ids answered so far can outgrow the executors' memory, so a new stream keeps them on disk."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(requests_path)
    static_places = materialize(places)
    summary = materialize(outlook_summary(forecast, dim))
    answers = outlook_answers(stream, static_places, forecast, dim, summary)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _STATE_ON_DISK)  # a stream takes its settings when it starts
    try:
        query = _started(answers, out_path, checkpoint)
    finally:
        spark.conf.set(_STATE_STORE, before)
    if wait:
        query.awaitTermination()
    return spark.read.parquet(out_path).select(*OUTLOOK_COLUMNS)


def _started(answers: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    return (
        answers.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
