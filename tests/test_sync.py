import datetime as dt
from decimal import Decimal

from pollengrid.model import FORECAST_SCHEMA, PLACES_SCHEMA
from pollengrid.plans.sync import csv_roundtrip, sync_region
from pollengrid.sources.snapshot import VersionedTable

T0 = dt.datetime(2026, 3, 28, 0, 0, 0, 123456)


def _forecast(spark, rows):
    return spark.createDataFrame(rows, FORECAST_SCHEMA)


def test_csv_roundtrip_is_exact(spark, scratch):
    rows = [
        (T0, T0, "Alnus", Decimal("60.150000"), Decimal("24.950000"), 0.1 + 0.2, 0),
        (T0, T0, "64002", Decimal("-0.000001"), Decimal("179.999999"), float("nan"), 96),
        (T0, T0, "Betula, \"quoted\"", Decimal("60.150000"), Decimal("24.950000"), None, 1),
        (T0, T0, "Betula, \"quoted\"", Decimal("60.150000"), Decimal("24.950000"), None, 1),
    ]
    back = csv_roundtrip(_forecast(spark, rows), f"{scratch}/csv").collect()

    def key(r):
        v = r["constituent_value"]
        return (r["constituent_type"], str(r["latitude"]), r["forecast_time"], "nan" if v != v else v, r["start_date"])

    assert sorted(map(key, back), key=str) == sorted(map(key, [dict(zip(FORECAST_SCHEMA.fieldNames(), r)) for r in rows]), key=str)


def test_sync_empties_forecast_but_keeps_places(spark, scratch):
    outside = [(T0, T0, "Alnus", Decimal("50.000000"), Decimal("24.950000"), 1.0, 0)]
    fc = VersionedTable(spark, f"{scratch}/fc", FORECAST_SCHEMA)
    pl = VersionedTable(spark, f"{scratch}/pl", PLACES_SCHEMA)
    old_places = spark.createDataFrame(
        [(1, 10, "A", "A", "FI", None, 5, "UTC", Decimal("60.1"), Decimal("24.9"), Decimal("60.15"), Decimal("24.95"), T0)],
        PLACES_SCHEMA,
    )
    pl.publish(old_places, lambda s: (True, None, s.count()))
    fc.publish(_forecast(spark, [(T0, T0, "Alnus", Decimal("60.150000"), Decimal("24.950000"), 1.0, 0)]),
               lambda s: (True, None, s.count()))
    out = {r["table_name"]: r for r in sync_region(
        _forecast(spark, outside), spark.createDataFrame([], PLACES_SCHEMA), f"{scratch}/x", fc, pl).collect()}
    assert out["forecast"]["rows_exported"] == 0 and out["forecast"]["replaced"] is True
    assert out["places"]["replaced"] is False
    assert fc.current().count() == 0
    assert pl.current().count() == 1
