"""Outages and current readings over made-up rows, and how their work is spread."""

from __future__ import annotations

import datetime

from almanac import columns as C
from almanac.operators import current, outages


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_outages_read_dates_once_a_day(spark):
    # Made-up IDs: hours 0 (as 24) to 2 and 5, an impossible hour, a day without hours, an impossible date.
    hours = ["2017010224", "2017010201", "2017010202", "2017010202", "2017010205", "2017010399", "2017139901"]
    readings = spark.createDataFrame([(f"Oak{h}00",) for h in hours] + [(None,), ("x",)], f"{C.MEASUREMENT_ID} string")
    gaps = outages.station_gap_runs(readings)
    at = lambda day, hour: datetime.datetime(2017, 1, day, hour)
    assert sorted(map(tuple, gaps.collect())) == [("Oak", at(2, 3), at(2, 5), 2), ("Oak", at(2, 6), at(4, 0), 42)]
    text = plan(gaps)
    assert "timestamp" in text[: text.rindex("Aggregate")]
    assert "timestamp" not in text[text.rindex("Aggregate") :]


def test_current_readings_are_dealt_out_before_copies_are_sought(spark, monkeypatch):
    monkeypatch.setattr(current, "TASK_ROWS", 2, raising=False)
    schema = ", ".join(f"{c} {'string' if h in C.TEXT_HEADERS else 'double'}" for h, c in ((h, C.snake(h)) for h in C.STANDARD_HEADER))
    row = lambda station, time, value: tuple({C.STATION: station, C.TIMESTAMP: time, C.DEFAULT_MEASURE: value}.get(c) for c in current.READING_COLUMNS)
    main = [row("Oak", "1", 1.0), row("Oak", "1", 1.0), row("Oak", "2", 2.0), row("Oak", "2", float("nan")), row(None, "3", 3.0), row(None, "3", 3.0)]
    late = [(1, *row("Oak", "2", 7.0)), (2, *row("Oak", "2", None)), (3, *row("Elm", "2", 5.0)), (4, *row(None, "3", 3.0))]
    standing = current.current_readings(spark.createDataFrame(main, schema), spark.createDataFrame(late, "arrival_no long, " + schema))
    got = {(r[C.STATION], r[C.TIMESTAMP], r[C.DEFAULT_MEASURE], r["origin"]) for r in standing.collect()}
    assert got == {("Oak", "1", 1.0, "main"), ("Oak", "2", None, "correction"), ("Elm", "2", 5.0, "addition"), (None, "3", 3.0, "main"), (None, "3", 3.0, "addition")}
    assert standing.count() == 5
    assert any("RepartitionByExpression" in line and line.rstrip().endswith(", 4") for line in plan(standing).splitlines())
