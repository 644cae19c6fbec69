"""Adding feeds and logger exports to a readings table.  All rows are made up for the tests."""

from __future__ import annotations

from almanac.plans import jobs

from .conftest import clock_text, reading, readings_df

LINES = "line_id bigint, feed string, line_no int, line string"


def test_feeds_load_every_reading_time_once(spark, scratch):
    one, two, three = (clock_text("01/02/2017", h) for h in (1, 2, 3))
    readings_df(spark, [reading("Pier, N", one, 1.0, "PierN201701020100", 2), reading(None, None, 2.0, None, 3)]).write.parquet(f"{scratch}/readings")
    texts = {
        "a": ["Station Name,Measurement Timestamp,Air Temperature", f'"Pier, N",{one},9', f"Oak,{one},1.5\r", f"Oak,{one},2.5", "", "  ", "cut short", ",,7", f"Oak,{two},NA"],
        "b": ["Air Temperature,Extra,Measurement Timestamp,Station Name", f"1,x,{two},Oak", f"2,x,{three},Oak", f"3,x,{three},", f"4,x,{three},", "1,2"],
        "c": ["Station Name"],
    }
    lines, line_id = [], 0
    for feed, own in texts.items():
        for number, text in enumerate(own, 1):
            line_id += 1
            lines.append((line_id, feed, number, text))
    table = spark.createDataFrame(lines, LINES).repartition(3)
    names = ["feed", "n_lines", "blank", "malformed", "held", "repeated", "loaded"]
    first = jobs.load_feeds(spark, table, f"{scratch}/readings", f"{scratch}/quarantine")
    assert first.columns == names
    assert sorted(map(tuple, first.collect())) == [("a", 8, 2, 1, 2, 1, 2), ("b", 5, 0, 1, 0, 2, 2), ("c", 0, 0, 0, 0, 0, 0)]
    assert {r.line for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {"cut short", "1,2"}
    grown = spark.read.parquet(f"{scratch}/readings")
    assert {(r.station_name, r.measurement_timestamp, r.air_temperature, r.source_file, r.line_no) for r in grown.where("source_file <> 'f.csv'").collect()} == {
        ("Oak", one, 1.5, "a", 3), ("Oak", two, None, "a", 9), ("Oak", three, 2.0, "b", 3), (None, three, 3.0, "b", 4),
    }
    second = jobs.load_feeds(spark, table, f"{scratch}/readings", f"{scratch}/quarantine")
    assert sorted((r.feed, r.held, r.loaded) for r in second.collect()) == [("a", 5, 0), ("b", 4, 0), ("c", 0, 0)]
    assert spark.read.parquet(f"{scratch}/readings").count() == 6


def test_backfill_takes_sound_rows_for_missing_times(spark, scratch):
    one, two, three = (clock_text("01/02/2017", h) for h in (1, 2, 3))
    readings_df(spark, [reading("Pier", one, 1.0, "x", 2)]).write.parquet(f"{scratch}/readings")
    rows = [
        reading(" PIER ", one, 5.0, "x", 1), reading("Pier", two, 6.0, "x", 9, wind=-1.0), reading("Pier", two, 7.0, "x", 8),
        reading("pier", two, 8.0, "x", 7, wind=float("nan")), reading("pier", two, 8.0, "x", 7, wind=float("nan")),
        reading("Pier", three, 9.0, "x", 3, wind=-2.0), reading(None, three, 9.0, "x", 4), reading("Pier", None, 9.0, "x", 5),
    ]
    exports = readings_df(spark, rows).repartition(3)
    added = jobs.backfill(spark, exports, f"{scratch}/readings", f"{scratch}/quarantine")
    assert added.columns == exports.columns
    assert [(r.station_name, r.air_temperature, r.line_no) for r in added.collect()] == [("pier", 8.0, 7)]
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [3, 9]
    assert jobs.backfill(spark, exports, f"{scratch}/readings", f"{scratch}/quarantine").count() == 0
    assert spark.read.parquet(f"{scratch}/readings").count() == 2
