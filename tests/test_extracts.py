"""CSV extracts keep text exactly, and streamed tables may be folders of part files."""

from pyspark.sql import functions as F
from pollengrid.sources.files import export_csv, import_csv


def test_csv_text_is_exact(spark, scratch):
    texts = [None, "", " ", " both ends ", "tab\there", "line\nbreak\r\n", "\\N", "a\\nb\\\\", 'quo"te, comma', '""']
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    back = import_csv(spark, export_csv(rows, f"{scratch}/csv", [F.col("id")]), rows.schema)
    assert [r["text"] for r in back.orderBy("id").collect()] == texts
