"""The daily summary: golden values, midnight order, ties, nulls, NaN, plans."""

from __future__ import annotations

import math

import pytest

from almanac.operators import prepare, summary

from .conftest import clock_text, measurement_id, reading, readings_df

# Six station-days (three stations, two dates): values at 00:00, 01:00,
# 23:00 and the day's other extreme (hour, value); every other hour holds
# 1.0, which lies strictly inside each day's range.
GOLDEN_DAYS = [
    ("63rd Street Weather Station", "12/30/2016", 0.6, 0.3, 3.6, (8, -2.8)),
    ("Foster Weather Station", "12/30/2016", 0.06, -0.39, 3.17, (9, -3.5)),
    ("Oak Street Weather Station", "12/30/2016", 0.8, 0.7, 4.2, (8, -2.3)),
    ("63rd Street Weather Station", "12/31/2016", 3.5, 4.4, -1.3, (4, 5.6)),
    ("Foster Weather Station", "12/31/2016", 3.0, 3.67, -1.56, (4, 5.17)),
    ("Oak Street Weather Station", "12/31/2016", 4.1, 4.9, -0.3, (4, 6.3)),
]

# (station, date) -> (min, max, first, last) in ID order, then clock order.
GOLDEN_ID = {
    ("63rd Street Weather Station", "12/30/2016"): (-2.8, 3.6, 0.3, 0.6),
    ("Foster Weather Station", "12/30/2016"): (-3.5, 3.17, -0.39, 0.06),
    ("Oak Street Weather Station", "12/30/2016"): (-2.3, 4.2, 0.7, 0.8),
    ("63rd Street Weather Station", "12/31/2016"): (-1.3, 5.6, 4.4, 3.5),
    ("Foster Weather Station", "12/31/2016"): (-1.56, 5.17, 3.67, 3.0),
    ("Oak Street Weather Station", "12/31/2016"): (-0.3, 6.3, 4.9, 4.1),
}
GOLDEN_CLOCK = {
    ("63rd Street Weather Station", "12/30/2016"): (-2.8, 3.6, 0.6, 3.6),
    ("Foster Weather Station", "12/30/2016"): (-3.5, 3.17, 0.06, 3.17),
    ("Oak Street Weather Station", "12/30/2016"): (-2.3, 4.2, 0.8, 4.2),
    ("63rd Street Weather Station", "12/31/2016"): (-1.3, 5.6, 3.5, -1.3),
    ("Foster Weather Station", "12/31/2016"): (-1.56, 5.17, 3.0, -1.56),
    ("Oak Street Weather Station", "12/31/2016"): (-0.3, 6.3, 4.1, -0.3),
}


def golden_rows():
    rows = []
    for station, date, v0, v1, v23, (xh, xv) in GOLDEN_DAYS:
        for h in range(24):
            if station.startswith("Foster") and date == "12/31/2016" and h == 10:
                continue
            v = {0: v0, 1: v1, 23: v23, xh: xv}.get(h, 1.0)
            rows.append((station, clock_text(date, h), v, measurement_id(station, date, h)))
    # newest first, as the sample file runs
    rows.sort(key=lambda r: (r[1][6:10], r[1][:5], r[3][-4:]), reverse=True)
    return [reading(s, t, v, m, i + 2) for i, (s, t, v, m) in enumerate(rows)]


def as_map(df):
    return {(r[0], r[1]): tuple(r[2:6]) for r in df.collect()}


def test_golden_id_order(spark):
    out = summary.daily_summary(readings_df(spark, golden_rows()))
    assert out.columns == ["station_name", "Date", "min_temp", "max_temp", "first_temp", "last_temp"]
    assert as_map(out) == GOLDEN_ID


def test_golden_clock_order(spark):
    out = summary.daily_summary(readings_df(spark, golden_rows()), order=summary.CLOCK_ORDER)
    assert as_map(out) == GOLDEN_CLOCK


def test_midnight_sorts_last_in_id_order(spark):
    st, d = "Oak Weather Station", "01/05/2017"
    rows = [
        reading(st, clock_text(d, 0), 10.0, measurement_id(st, d, 0), 2),
        reading(st, clock_text(d, 1), 11.0, measurement_id(st, d, 1), 3),
        reading(st, clock_text(d, 23), 12.0, measurement_id(st, d, 23), 4),
    ]
    df = readings_df(spark, rows)
    assert as_map(summary.daily_summary(df))[(st, d)] == (10.0, 12.0, 11.0, 10.0)
    assert as_map(summary.daily_summary(df, order="clock"))[(st, d)] == (10.0, 12.0, 10.0, 12.0)


def test_ties_go_to_the_smallest_file_and_line(spark):
    st, d = "Tie Weather Station", "01/05/2017"
    mid1, mid23 = measurement_id(st, d, 1), measurement_id(st, d, 23)
    rows = [
        reading(st, clock_text(d, 1), 5.0, mid1, 9, "b.csv"),
        reading(st, clock_text(d, 1), 6.0, mid1, 3, "b.csv"),
        reading(st, clock_text(d, 1), 7.0, mid1, 50, "a.csv"),
        reading(st, clock_text(d, 23), 8.0, mid23, 7, "b.csv"),
        reading(st, clock_text(d, 23), 9.0, mid23, 4, "b.csv"),
    ]
    out = as_map(summary.daily_summary(readings_df(spark, rows)))[(st, d)]
    assert out[2] == 7.0  # a.csv comes before b.csv
    assert out[3] == 9.0  # line 4 before line 7


def test_ties_between_many_files_and_odd_line_numbers(spark):
    """The first file by name wins, then the lowest line, negative and very large numbers included."""
    st, d = "Many Files Weather Station", "01/06/2017"
    rows = [reading(st, clock_text(d, 1), float(i), measurement_id(st, d, 1), i, f"{i % 211:03}.csv") for i in range(1, 2000)]
    rows += [reading(st, clock_text(d, 1), value, measurement_id(st, d, 1), line, "000.csv") for value, line in ((-5.0, -(2**63)), (-6.0, 2**63 - 1), (-7.0, 0))]
    rows += [reading(st, clock_text(d, 2), value, measurement_id(st, d, 2), line, "000.csv") for value, line in ((8.5, 2**63 - 1), (9.5, 10**15))]
    for df in (readings_df(spark, rows), readings_df(spark, rows[::-1]).repartition(7)):
        assert as_map(summary.daily_summary(df))[(st, d)] == (-7.0, 1999.0, -5.0, 9.5)


def test_nulls_nan_and_all_null_days(spark):
    st, d = "Null Weather Station", "02/01/2017"
    rows = [
        reading(st, clock_text(d, 1), None, measurement_id(st, d, 1), 2),
        reading(st, clock_text(d, 2), float("nan"), measurement_id(st, d, 2), 3),
        reading(st, clock_text(d, 3), 4.0, measurement_id(st, d, 3), 4),
        reading(st, clock_text(d, 0), float("nan"), measurement_id(st, d, 0), 5),
        reading("Empty Station", "02/02/2017 01:00:00 AM", None, "EmptyStation201702020100", 6),
        reading("Empty Station", "02/02/2017 02:00:00 AM", float("nan"), None, 7),
    ]
    got = as_map(summary.daily_summary(readings_df(spark, rows)))
    lo, hi, first, last = got[(st, d)]
    assert (lo, hi, first) == (4.0, 4.0, None)
    assert math.isnan(last)
    assert got[("Empty Station", "02/02/2017")] == (None, None, None, None)


def test_text_and_calendar_order(spark):
    st = "Year Weather Station"
    rows = [
        reading(st, "12/31/2016 01:00:00 AM", 1.0, st.replace(" ", "") + "201612310100", 2),
        reading(st, "01/01/2017 01:00:00 AM", 2.0, st.replace(" ", "") + "201701010100", 3),
        reading("A Station", "01/01/2017 01:00:00 AM", 3.0, "AStation201701010100", 4),
        reading(st, "bad", 4.0, None, 5),
        reading(st, None, 5.0, None, 6),
    ]
    df = summary.daily_summary(readings_df(spark, rows))
    text = [(r[0], r[1]) for r in summary.sort_by_date_text(df).collect()]
    assert text == [(st, None), ("A Station", "01/01/2017"), (st, "01/01/2017"), (st, "12/31/2016"), (st, "bad")]
    cal = [(r[0], r[1]) for r in summary.sort_by_calendar(df).collect()]
    assert cal == [(st, None), (st, "bad"), (st, "12/31/2016"), ("A Station", "01/01/2017"), (st, "01/01/2017")]


def test_impossible_id_time_is_accepted(spark):
    st, d = "Odd Weather Station", "03/01/2017"
    rows = [
        reading(st, clock_text(d, 5), 1.0, st.replace(" ", "") + "201703014444", 2),
        reading(st, clock_text(d, 6), 2.0, measurement_id(st, d, 6), 3),
    ]
    assert as_map(summary.daily_summary(readings_df(spark, rows)))[(st, d)] == (1.0, 2.0, 2.0, 1.0)


def test_labels_and_unknown_measure(spark):
    df = readings_df(spark, golden_rows())
    assert summary.daily_summary(df, "wind_speed").columns[2:] == [
        "min_wind_speed", "max_wind_speed", "first_wind_speed", "last_wind_speed"
    ]
    assert summary.daily_summary(df, "maximum_wind_speed", label="Gust").columns[2] == "min_gust"
    with pytest.raises(prepare.UnknownMeasureError):
        summary.daily_summary(df, "Air temperature")


def test_repartitioning_changes_nothing(spark):
    df = readings_df(spark, golden_rows())
    assert as_map(summary.daily_summary(df.repartition(7))) == as_map(summary.daily_summary(df.coalesce(1)))


def test_readings_are_combined_before_the_first_of_two_exchanges(spark, scratch):
    readings_df(spark, golden_rows()).write.parquet(f"{scratch}/readings")
    plan = summary.daily_summary(spark.read.parquet(f"{scratch}/readings"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    # From the scan upwards: what happens to readings before they are shuffled.
    steps = [name for line in reversed(plan.splitlines()) for name in ("HashAggregate", "SortAggregate", "Sort ", "Exchange", "Join") if f" {name}" in line.replace("- ", " ").replace("+", " ")]
    assert steps[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert steps.count("Exchange") == 2 and "Join" not in steps


def test_widest_ranges_top_k_with_ties(spark):
    rows = [
        ("A", "01/02/2017", 0.0, 5.0),
        ("B", "01/01/2017", 1.0, 6.0),  # same range as A, earlier date wins
        ("C", "01/03/2017", -3.0, 9.0),
        ("D", "01/03/2017", None, None),  # no range
        (None, "01/01/2017", 2.0, 2.5),
    ]
    mm = spark.createDataFrame(rows, "station_name string, Date string, min_temp double, max_temp double")
    got = [(r[0], r[1], r[4]) for r in summary.widest_ranges(mm, 3).collect()]
    assert got == [("C", "01/03/2017", 12.0), ("B", "01/01/2017", 5.0), ("A", "01/02/2017", 5.0)]
    assert summary.widest_ranges(mm, 10).count() == 4
