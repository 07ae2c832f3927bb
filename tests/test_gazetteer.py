from pollengrid.sources import gazetteer as gz


def _line(**over):
    fields = dict(
        geonameid="100", name="Helsinki", asciiname="Helsinki", alternatenames="Helsingfors", latitude="60.16952",
        longitude="24.93545", feature_class="P", feature_code="PPLC", country_code="FI", cc2="", admin1_code="01",
        admin2_code="", admin3_code="", admin4_code="", population="558457", elevation="", dem="26",
        timezone="Europe/Helsinki", modification_date="2024-01-01",
    )
    fields.update(over)
    return "\t".join(fields.values())


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")


def test_quote_is_an_ordinary_character(spark):
    df = gz.scan_lines(_lines(spark, [_line(name='"Quoted', asciiname='"Quoted')]))
    row = df.collect()[0]
    assert row["name"] == '"Quoted' and row["country_code"] == "FI" and row["timezone"] == "Europe/Helsinki"


def test_per_line_reasons_in_order(spark):
    lines = [
        _line(),  # good
        "\t".join(_line().split("\t")[:18]),  # 18 fields
        _line(geonameid="12x4"),  # bad number
        _line(name=""),  # missing name
        _line(country_code="FIN"),  # too long
        _line(geonameid="abc", name=""),  # bad number wins over null
    ]
    got = {r["line_no"]: r["reason"] for r in gz.quarantine(_lines(spark, lines)).collect()}
    assert got == {2: "field_count", 3: "bad_number", 4: "null_required", 5: "too_long", 6: "bad_number"}


def test_duplicate_ids_and_identical_repeats(spark):
    lines = [
        _line(geonameid="1"),
        _line(geonameid="1"),  # identical repeat: kept once
        _line(geonameid="2", name="A"),
        _line(geonameid="2", name="B"),  # conflicting lines: both rejected
    ]
    df = _lines(spark, lines)
    q = {r["line_no"]: r["reason"] for r in gz.quarantine(df).collect()}
    assert q == {3: "duplicate_id", 4: "duplicate_id"}
    parsed = gz.parse_lines(df).filter("reason is null").select("line_no", "line", *[n for n, _ in gz.GAZETTEER_FIELDS])
    uniq = gz.unique_places(parsed).collect()
    assert [r["geonameid"] for r in uniq] == [1]


def test_empty_text_is_null_and_text_is_verbatim(spark):
    row = gz.scan_lines(_lines(spark, [_line(name="Sälvikoski ", population="", elevation="")])).collect()[0]
    assert row["name"] == "Sälvikoski " and row["population"] is None and row["elevation"] is None
