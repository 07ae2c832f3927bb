import datetime as dt

from pyspark.sql import functions as F

from pollengrid.model import FORECAST_SCHEMA, MESSAGE_SCHEMA, species_dimension
from pollengrid.plans.refresh import live_table, seed_live
from pollengrid.streaming.outlooks import REQUEST_SCHEMA, answer_outlook_stream
from pollengrid.streaming.refresh import judge_runs, refresh_on_arrival, store_arrivals
from tests.test_series import _forecast, _places

SPECIES = ["Alnus", "Betula", "Poaceae", "Ambrosia", "Artemisia", "64002"]


def _run_messages(stamp, date, n_cells=200, bad=False):
    lats = [60.05 + 0.1 * (i // 20) for i in range(n_cells)]
    lons = [24.05 + 0.1 * (i % 20) for i in range(n_cells)]
    landed = dt.datetime.strptime(stamp, "%Y%m%d_%H%M%S")
    rows, no = [], 0
    for lead in range(2):
        for s in SPECIES:
            no += 1
            vals = [float(i % 7) for i in range(n_cells)]
            if bad and no == 3:
                vals[5] = float("nan")
            rows.append((f"bronze/run_{stamp}_t000.grib", no, s, date, 0, lead, lats, lons, vals, landed))
    return rows


def test_refresh_on_arrival_restart_and_replay(spark, scratch):
    landing = f"{scratch}/landing"
    spark.createDataFrame(_run_messages("20260329_101817", 20260329), MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/a")
    table = live_table(spark, f"{scratch}/live")
    seed_live(table, spark.createDataFrame([], FORECAST_SCHEMA))
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt")
    v1 = table.current_version()
    assert table.current().agg(F.max("start_date")).collect()[0][0] == dt.datetime(2026, 3, 29)

    # A later file with a newer but broken run, and a late copy of an older run.
    spark.createDataFrame(_run_messages("20260330_101000", 20260330, bad=True), MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/b")
    spark.createDataFrame(_run_messages("20260330_150000", 20260328), MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/c")
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt")
    assert table.current_version() == v1

    # Replaying everything from scratch changes nothing either.
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt2")
    assert table.current_version() == v1
    assert table.current().count() == 2 * 6 * 200


def test_outlook_stream_never_answers_twice(spark, scratch):
    from decimal import Decimal

    places = spark.createDataFrame(
        [(1, 7, "Salo", "Salo", "FI", None, 100, "Europe/Helsinki", Decimal("60.1"), Decimal("24.9"),
          Decimal("60.150000"), Decimal("24.950000"), dt.datetime(2026, 3, 28))],
        "id int, geoname_id int, name string, ascii_name string, country_code string, admin1_code string, "
        "population long, timezone string, latitude decimal(9,6), longitude decimal(9,6), "
        "grid_latitude decimal(9,6), grid_longitude decimal(9,6), created_at timestamp_ntz",
    )
    t0 = dt.datetime(2026, 3, 28)
    fc = spark.createDataFrame(
        [(t0, t0, s, Decimal("60.150000"), Decimal("24.950000"), 5.0, h) for s in SPECIES for h in range(12)],
        FORECAST_SCHEMA,
    )
    req = f"{scratch}/requests"
    t = dt.datetime(2026, 3, 28, 12)
    spark.createDataFrame([(1, t, "/api/plots", "salo"), (2, t, "/api/plots", "nowhere")], REQUEST_SCHEMA).write.parquet(
        f"{req}/a")
    dim = species_dimension(spark)
    out = answer_outlook_stream(spark, f"{req}/*", places, fc, dim, f"{scratch}/ans", f"{scratch}/ck")
    assert out.count() == 7
    # A late repeat of request 1 and a new request.
    spark.createDataFrame([(1, t, "/api/plots", "salo"), (3, t, "/api/plots", "SALO")], REQUEST_SCHEMA).write.parquet(
        f"{req}/b")
    out = answer_outlook_stream(spark, f"{req}/*", places, fc, dim, f"{scratch}/ans", f"{scratch}/ck")
    counts = {r["request_id"]: r["count"] for r in out.groupBy("request_id").count().collect()}
    assert counts == {1: 6, 2: 1, 3: 6}


def test_outlook_stream_keeps_its_state_once_and_on_disk(spark, scratch):
    import json

    fc = _forecast(spark, {"Alnus": lambda h: 3.0}, hours=3)
    t = dt.datetime(2026, 3, 28, 12)
    asked = [(1, t, "/api/plots", "salo"), (2, t, "/api/plots", "nowhere"), (3, t, "/api/plots", " "), (4, t, "/api/plots", None)]
    spark.createDataFrame(asked, REQUEST_SCHEMA).write.parquet(f"{scratch}/requests")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    out = answer_outlook_stream(spark, f"{scratch}/requests", _places(spark), fc, species_dimension(spark), f"{scratch}/ans", f"{scratch}/ck")
    assert {r["request_id"]: r["status"] for r in out.collect()} == {1: "ok", 2: "not_found", 3: "missing_name", 4: "missing_name"}
    states = spark.read.format("state-metadata").load(f"{scratch}/ck").collect()
    assert [r["operatorName"] for r in states] == ["dedupe"]
    offsets = [r["value"] for r in spark.read.text(f"{scratch}/ck/offsets").collect()]
    conf = next(json.loads(line)["conf"] for line in offsets if '"conf"' in line)
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_replayed_batch_quarantines_once(spark, scratch):
    rows = _run_messages("20260329_101817", 20260329, n_cells=20)
    # A made-up malformed message: one value short.
    broken = list(rows[0])
    broken[1], broken[8] = 99, broken[8][:-1]
    batch = spark.createDataFrame(rows + [tuple(broken)], MESSAGE_SCHEMA)
    for _ in range(2):  # the same micro-batch again, as after a restart
        store_arrivals(batch, 0, f"{scratch}/runs", f"{scratch}/quarantine")
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert [(r["batch_id"], r["run_id"], r["message_no"]) for r in q.collect()] == [(0, "20260329_101817", 99)]


def test_messages_without_a_landing_stamp_publish_nothing(spark, scratch):
    good = _run_messages("20260329_101817", 20260329)
    # Made-up messages from a file whose name carries no landing stamp.
    stray = [("bronze/run_latest.grib", *r[1:]) for r in _run_messages("20260330_101817", 20260330)]
    table = live_table(spark, f"{scratch}/live")
    seed_live(table, spark.createDataFrame([], FORECAST_SCHEMA))
    store_arrivals(spark.createDataFrame(good + stray, MESSAGE_SCHEMA), 0, f"{scratch}/runs", f"{scratch}/quarantine")
    judge_runs(table, f"{scratch}/runs", is_drained=True)
    assert table.current().agg(F.max("start_date")).collect()[0][0] == dt.datetime(2026, 3, 29)
    assert table.current().count() == 2 * 6 * 200
    reasons = [r["reason"] for r in table.history().collect()]
    assert "no_stamp" in reasons


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_a_run_split_over_files_goes_live_whole(spark, scratch):
    landing, table = f"{scratch}/landing", live_table(spark, f"{scratch}/live")
    seed_live(table, spark.createDataFrame([], FORECAST_SCHEMA))
    run = _run_messages("20260329_101817", 20260329)
    _land(spark, landing, "a", run[:7])  # would pass the gate on its own
    _land(spark, landing, "b", run[7:])
    _land(spark, landing, "c", _run_messages("20260330_090000", 20260329, n_cells=300))  # the same start, landed later
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt", max_files_per_trigger=1)
    assert table.current().count() == 2 * 6 * 200
    assert [r["rows"] for r in table.history().where("passed").collect()] == [None, 2 * 6 * 200]

    # A newer run whose second part lands after the stream has stopped.
    newer = _run_messages("20260331_101817", 20260331)
    _land(spark, landing, "d", newer[:7])
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt", max_files_per_trigger=1)
    _land(spark, landing, "e", newer[7:])
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt", max_files_per_trigger=1)
    assert table.current().agg(F.max("start_date")).first()[0] == dt.datetime(2026, 3, 31)
    assert table.current().count() == 2 * 6 * 200
    version = table.current_version()
    refresh_on_arrival(spark, f"{landing}/*", table, f"{scratch}/ckpt")
    assert table.current_version() == version
