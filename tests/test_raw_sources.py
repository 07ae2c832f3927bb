import json
import os
import zipfile

from pollengrid.sources.raw import read_grid_files, read_zipped_lines


def test_zipped_lines_keep_text_and_order(spark, scratch):
    folder = os.path.join(scratch, "zips")
    os.makedirs(folder)
    # Made-up gazetteer-like lines for the test, including a tab, a quote and accents.
    lines = ["1\tHelsinki\tx", '2\t"Quoted\ty', "3\tSälvikoski \tz", ""]
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        zf.writestr("places.txt", "\n".join(lines) + "\n")
        zf.writestr("readme.txt", "not wanted\n")
    got = read_zipped_lines(spark, folder, member="places.txt").orderBy("line_no").collect()
    assert [r["line"] for r in got] == lines
    assert [r["line_no"] for r in got] == [1, 2, 3, 4]
    assert read_zipped_lines(spark, folder).count() == 5


def test_grid_files_with_a_custom_decoder(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # A made-up text format for the test: one JSON message per line.
    msgs = [
        {"constituent_type": "Alnus", "date": 20260329, "hour": 0, "forecast_time": 0,
         "lats": [60.1, 60.2], "lons": [24.1, 24.2], "values": [1.0, None]},
        {"constituent_type": "64002", "date": 20260329, "hour": 0, "forecast_time": 1,
         "lats": [60.1], "lons": [24.1], "values": [float("nan")]},
    ]
    with open(os.path.join(folder, "run_20260329_101817_t000.grib"), "w") as fh:
        fh.write("\n".join(json.dumps(m) for m in msgs))

    def decode(name, content):
        for line in content.decode().splitlines():
            yield json.loads(line)

    rows = read_grid_files(spark, folder, decode=decode, prefix="bronze/").orderBy("message_no").collect()
    assert [r["message_no"] for r in rows] == [1, 2]
    assert rows[0]["source_file"] == "bronze/run_20260329_101817_t000.grib"
    assert rows[0]["values"] == [1.0, None] and rows[1]["values"][0] != rows[1]["values"][0]
    assert rows[0]["landed_at"] is not None
