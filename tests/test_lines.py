"""CSV lines bound by header name, checked against Python's csv module."""

from __future__ import annotations

import csv
import os
import re

import pytest

from almanac import columns as C
from almanac.plans import jobs
from almanac.sources import lines as L
from almanac.sources import tables

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LINE_SCHEMA = L.LINE_SCHEMA


def parse(text: str) -> list[str]:
    return next(csv.reader([text]))


def brute_scan(lines):
    """Python's own reading of the feeds: header by feed, bind by name."""
    headers, out, rejects = {}, {}, {}
    for r in sorted(lines, key=lambda r: r["line_id"]):
        if r["line_no"] == 1:
            headers[r["feed"]] = parse(r["line"].removesuffix("\r"))
    for r in lines:
        text = r["line"].removesuffix("\r")
        if r["line_no"] == 1 or not text.strip() or r["feed"] not in headers:
            continue
        h, f = headers[r["feed"]], parse(text)
        if len(f) != len(h):
            rejects[r["line_id"]] = "field_count"
            continue
        if any(n not in C.TEXT_HEADERS and v != "" and not NUMBER.fullmatch(v) for n, v in zip(h, f)):
            rejects[r["line_id"]] = "not_a_number"
        pos = {n: i for i, n in reversed(list(enumerate(h)))}
        row = {}
        for name in C.STANDARD_HEADER:
            v = f[pos[name]] if name in pos else None
            v = None if v == "" else v
            if name not in C.TEXT_HEADERS:
                v = float(v) if v is not None and NUMBER.fullmatch(v) else None
            row[C.snake(name)] = v
        out[r["line_id"]] = row
    return out, rejects


@pytest.fixture(scope="module")
def lines_df(spark):
    # Made-up feeds for the test: reordered and extra columns, quoting, CR, blanks, bad numbers.
    std = ",".join(C.STANDARD_HEADER)
    shuffled = list(reversed(C.STANDARD_HEADER)) + ["Sensor Temperature"]

    def row(values: dict, order):
        return ",".join(values.get(n, "") for n in order)

    base = {
        "Station Name": "Oak Weather Station",
        "Measurement Timestamp": "01/02/2017 01:00:00 AM",
        "Air Temperature": "3",
        "Wind Speed": "2.5",
        "Measurement ID": "OakWeatherStation201701020100",
    }
    quoted = dict(base, **{"Station Name": '"Bay, North Weather Station"', "Measurement ID": '"Bay,NorthWeatherStation201701020100"'})
    rows = [
        (1, "a", 1, std),
        (2, "a", 2, row(base, C.STANDARD_HEADER)),
        (3, "a", 3, row(dict(base, **{"Air Temperature": "NA"}), C.STANDARD_HEADER)),
        (4, "a", 4, ""),
        (5, "a", 5, "   "),
        (6, "a", 6, row(quoted, C.STANDARD_HEADER) + "\r"),
        (7, "a", 7, "Oak Weather Station,01/02/2017"),
        (8, "b", 1, ",".join(shuffled)),
        (9, "b", 2, row(dict(base, **{"Sensor Temperature": "x", "Humidity": "1e3"}), shuffled)),
        (10, "b", 3, row(dict(base, **{"Air Temperature": "-.5", "Heading": " 1"}), shuffled)),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_scan_matches_python_csv(lines_df):
    expected, _ = brute_scan([r.asDict() for r in lines_df.collect()])
    got = {r["line_id"]: {k: r[k] for k in expected[r["line_id"]]} for r in L.scan_lines(lines_df).collect()}
    assert got == expected
    assert got[6]["station_name"] == "Bay, North Weather Station"
    assert got[3]["air_temperature"] is None


def test_rejects_and_reasons(lines_df):
    _, expected = brute_scan([r.asDict() for r in lines_df.collect()])
    got = {r["line_id"]: r["reason"] for r in L.rejects(lines_df).collect()}
    assert got == expected == {3: "not_a_number", 7: "field_count", 9: "not_a_number", 10: "not_a_number"}


def test_overrides(lines_df):
    rows = {r["line_id"]: r for r in L.scan_lines(lines_df, {"humidity": "bigint", "precipitation_type": "string"}).collect()}
    assert rows[9]["humidity"] is None  # 1e3 is a number but not an integer
    assert dict(L.scan_lines(lines_df, {"humidity": "bigint"}).dtypes)["humidity"] == "bigint"


def test_header_and_measure_checks(lines_df):
    h = {r["feed"]: r for r in L.header_check(lines_df).collect()}
    assert h["a"]["standard_order"] and h["a"]["missing"] == [] and h["a"]["extra"] == []
    assert not h["b"]["standard_order"] and h["b"]["extra"] == ["Sensor Temperature"] and h["b"]["n_fields"] == 19
    m = {(r["feed"], r["measure"]): r["known"] for r in L.measure_check(lines_df, ["Air Temperature", "air temperature", "Sensor Temperature"]).collect()}
    assert m == {
        ("a", "Air Temperature"): True, ("a", "air temperature"): False, ("a", "Sensor Temperature"): False,
        ("b", "Air Temperature"): True, ("b", "air temperature"): False, ("b", "Sensor Temperature"): True,
    }


def test_shared_feeds_match_python_csv(spark, sf001):
    lines = tables.reading_lines(spark, sf001)
    expected, rejects = brute_scan([r.asDict() for r in lines.collect()])
    got = {r["line_id"]: {k: r[k] for k in C.MEASURES + ("station_name", "measurement_id")} for r in L.scan_lines(lines).collect()}
    exp = {k: {c: v[c] for c in C.MEASURES + ("station_name", "measurement_id")} for k, v in expected.items()}
    assert got == exp
    assert {r["line_id"]: r["reason"] for r in L.rejects(lines).collect()} == rejects


def test_strict_job_fails_and_leaves_no_output(spark, sf001):
    from almanac import session

    before = set(os.listdir(session.work_root(spark)))
    with pytest.raises(Exception, match="not a number"):
        jobs.strict_file_summary(spark, sf001)
    made = set(os.listdir(session.work_root(spark))) - before
    assert not [m for m in made if m.startswith("strict_summary") and not m.endswith(".staging")]


def test_headers_keep_what_the_caller_knows_of_their_feed(spark):
    lines = spark.createDataFrame([(1, "a", 1, "x,y\r", 7), (2, "a", 2, "1,2", 8)], LINE_SCHEMA + ", upload int")
    assert [tuple(r) for r in L.feed_headers(lines, keep=("upload",)).collect()] == [("a", 7, ["x", "y"])]
