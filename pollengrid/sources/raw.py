"""Raw inputs read as files: landed forecast files and zipped gazetteer archives.

Both use Spark's `binaryFile` source, so files are listed and read by the executors,
and decode them with `mapInArrow`, which hands each task Arrow batches and takes
Arrow batches back. File contents never pass through the driver; a file is decoded
by one task and emitted a message (or a block of lines) at a time.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pollengrid.model import MESSAGE_SCHEMA

# decode(file_name, content) yields one dict per grid message with the keys
# constituent_type, date, hour, forecast_time, lats, lons, values.
Decoder = Callable[[str, bytes], Iterable[dict]]

_MESSAGE_ARROW = pa.schema(
    [
        ("source_file", pa.string()),
        ("message_no", pa.int32()),
        ("constituent_type", pa.string()),
        ("date", pa.int32()),
        ("hour", pa.int32()),
        ("forecast_time", pa.int32()),
        ("lats", pa.list_(pa.float64())),
        ("lons", pa.list_(pa.float64())),
        ("values", pa.list_(pa.float64())),
        ("landed_at", pa.timestamp("us")),
    ]
)


def grib_decoder(name: str, content: bytes) -> Iterator[dict]:
    """Decode a GRIB file with pygrib (imported on the executor when first used)."""
    import tempfile

    import pygrib  # the codec is an optional dependency of executors that ingest GRIB

    with tempfile.NamedTemporaryFile(suffix=".grib") as fh:
        fh.write(content)
        fh.flush()
        for msg in pygrib.open(fh.name):
            lats, lons = msg.latlons()
            yield {
                "constituent_type": str(msg["constituentTypeName"]),
                "date": int(msg["date"]),
                "hour": int(msg["hour"]),
                "forecast_time": int(msg["forecastTime"]),
                "lats": lats.ravel().tolist(),
                "lons": lons.ravel().tolist(),
                "values": msg.values.ravel().tolist(),
            }


def read_grid_files(spark: SparkSession, path: str, decode: Decoder = grib_decoder, glob: str | None = None,
                    prefix: str = "") -> DataFrame:
    """One row per grid message of every file under `path`: source_file (`prefix` +
    file name, which carries the landing stamp), message_no (1-based position in the
    file), the decoded fields, and landed_at (the file's modification time)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "modificationTime", "content")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            for p, mtime, content in zip(cols["path"], cols["modificationTime"], cols["content"]):
                name = prefix + posixpath.basename(p)
                for no, msg in enumerate(decode(name, content), start=1):
                    row = dict(msg, source_file=name, message_no=no, landed_at=mtime)
                    yield pa.RecordBatch.from_pylist([row], schema=_MESSAGE_ARROW)

    return files.mapInArrow(decode_batches, MESSAGE_SCHEMA)


ZIP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
_ZIP_ARROW = pa.schema(
    [("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)


def read_zipped_lines(spark: SparkSession, path: str, member: str | None = None, glob: str = "*.zip",
                      block: int = 10_000) -> DataFrame:
    """Text lines of the members of every zip archive under `path` (only `member`
    when given): archive, member, line_no (1-based within the member) and line,
    without its line break. Lines are decoded as UTF-8 and emitted in blocks."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select("path", "content")
    )

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            for p, content in zip(cols["path"], cols["content"]):
                archive = posixpath.basename(p)
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or (member is not None and info.filename != member):
                            continue
                        with zf.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8", newline="\n")
                            buf: list[dict] = []
                            for no, line in enumerate(text, start=1):
                                line = line[:-1] if line.endswith("\n") else line
                                line = line[:-1] if line.endswith("\r") else line
                                buf.append({"archive": archive, "member": info.filename, "line_no": no, "line": line})
                                if len(buf) >= block:
                                    yield pa.RecordBatch.from_pylist(buf, schema=_ZIP_ARROW)
                                    buf = []
                            if buf:
                                yield pa.RecordBatch.from_pylist(buf, schema=_ZIP_ARROW)

    return files.mapInArrow(unzip, ZIP_LINES_SCHEMA)
