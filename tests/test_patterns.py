"""Wildcard search against a regular expression over all names. The names are made up for the test."""

import datetime as dt
import re

from pollengrid.operators import patterns
from pollengrid.operators.joins import lookup_join
from pollengrid.operators.patterns import pattern_matches

NAMES = ["Helsinki", "Hölsö", "Hul", "Salo", "salo%ry", "Sa_lo", "back\\slash", "A", "", "Ylöjärvi", "a.b*c", "Helsinge", "hEl\nx"]
QUERIES = ["h_l", "hel", "%%", "__", "_____%", "%lo", "a.", "sa\\_", "salo\\%", "k\\\\s", "\\h\\e", "%\\", "x%y", " HEL ", "%_%s", "h", None, "ö%", "_ö", "nn"]


def _expression(query):
    out, k, text = "", 0, query.strip().lower() + "%"
    while k < len(text):
        if text[k] == "\\" and k + 1 < len(text):
            k += 1
            out += re.escape(text[k])
        else:
            out += {"%": ".*", "_": "."}.get(text[k], re.escape(text[k]))
        k += 1
    return re.compile(out, re.S)


def test_matches_are_those_of_the_whole_table(spark):
    rows = [(k, n, n, "FI", None if k % 5 == 0 else k % 3) for k, n in enumerate(NAMES * 2)]
    places = spark.createDataFrame(rows, "geoname_id int, name string, ascii_name string, country_code string, population long")
    asked = [(k, dt.datetime(2026, 3, 28), "/api/cities", q) for k, q in enumerate(QUERIES)]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp_ntz, endpoint string, query string")
    expected = set()
    for k, query in enumerate(QUERIES):
        if query and len(query.strip()) >= 2:
            fits = [r for r in rows if _expression(query).fullmatch(r[2].lower())]
            fits.sort(key=lambda r: (r[4] is None, -(r[4] or 0), r[0]))
            expected |= {(k, rank, r[0], r[2]) for rank, r in enumerate(fits[:10], 1)}
    got = [tuple(r)[:4] for r in pattern_matches(requests, places).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    assert (0, "Helsinki") in {(r[0], r[3]) for r in got}


def test_plain_queries_are_compared_with_no_name(spark, monkeypatch):
    compared = []

    def recorded(big, small, keys, *rest):
        if "like" in small.columns:
            compared.extend(r["like"] for r in small.collect())
        return lookup_join(big, small, keys, *rest)

    monkeypatch.setattr(patterns, "lookup_join", recorded)
    places = spark.createDataFrame([(1, "Salo", "Salo", "FI", 5)], "geoname_id int, name string, ascii_name string, country_code string, population long")
    requests = spark.createDataFrame([(1, "sa"), (2, "s_l")], "request_id long, query string")
    assert {r["request_id"] for r in pattern_matches(requests, places).collect()} == {1, 2}
    assert set(compared) == {"s_l%"}
