import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pollengrid.model import PLACES_SCHEMA
from pollengrid.operators.geo import preview
from pollengrid.plans.geocode import KeyCollision, save_places
from pollengrid.sources.snapshot import VersionedTable

T0 = dt.datetime(2026, 3, 28)


def _places(spark, ids):
    rows = [(None, g, f"P{g}", f"P{g}", "FI", None, g * 10, "Europe/Helsinki", Decimal("60.1"), Decimal("24.9"),
             Decimal("60.15"), Decimal("24.95"), T0) for g in ids]
    return spark.createDataFrame(rows, PLACES_SCHEMA)


def test_replace_then_append_numbers_and_collisions(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/places", PLACES_SCHEMA)
    save_places(_places(spark, [30, 10, 20]), table, "replace")
    assert sorted((r["id"], r["geoname_id"]) for r in table.current().collect()) == [(1, 10), (2, 20), (3, 30)]
    save_places(_places(spark, [5, 40]), table, "append")
    assert sorted((r["id"], r["geoname_id"]) for r in table.current().collect()) == [
        (1, 10), (2, 20), (3, 30), (4, 5), (5, 40)]
    version = table.current_version()
    with pytest.raises(KeyCollision):
        save_places(_places(spark, [40, 50]), table, "append")
    assert table.current_version() == version
    with pytest.raises(ValueError):
        save_places(_places(spark, [60]), table, "upsert")


def test_preview_is_ordered_top_n(spark):
    df = spark.range(100).withColumn("v", (F.col("id") * 37) % 101)
    got = [r["v"] for r in preview(df, ["v"], 5, [F.col("v").desc()]).collect()]
    assert got == sorted(got, reverse=True) and len(got) == 5 and got[0] == 100
