"""Hourly series, rain events and neighbouring stations on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from almanac.operators import areas, hourly, neighbours, rain

from .conftest import READING_SCHEMA, clock_text, measurement_id, reading, readings_df

STATION = "Oak Street"
SITES = "site_id bigint, station_name string, area string, latitude double, longitude double"


def at(date: str, hour: int, temp, minute: int = 0, station: str = STATION):
    return reading(station, clock_text(date, hour, minute), temp, measurement_id(station, date, hour, minute), 1)


def test_long_gap_is_one_straight_line(spark):
    last = dt.datetime(2017, 1, 1) + dt.timedelta(hours=3 * hourly.GAP_PART)
    rows = [at("01/01/2017", 0, 1.0), at("01/01/2017", 0, 3.0, 30), at(last.strftime("%m/%d/%Y"), last.hour, 32.0)]
    rows += [at("01/01/2016", 0, None), at("01/01/2016", 0, float("nan")), reading(STATION, "01/01/2016", 1.0, "short", 1)]
    got = sorted(tuple(r) for r in hourly.hourly_series(readings_df(spark, rows)).collect())
    steps = 3 * hourly.GAP_PART
    assert [r[1] for r in got] == [dt.datetime(2017, 1, 1) + dt.timedelta(hours=i) for i in range(steps + 1)]
    assert [r[3] for r in got] == pytest.approx([2 + 30 * i / steps for i in range(steps + 1)])
    assert [(r[2], r[4]) for r in got] == [(2, 0)] + [(0, steps - 1)] * (steps - 1) + [(1, 0)]


def test_rain_joins_over_midnight_and_keeps_dry_gusts(spark):
    def row(date, hour, minute, rain_mm, gust):
        values = dict.fromkeys(c.split()[0] for c in READING_SCHEMA.split(", "))
        values |= {"measurement_timestamp": clock_text(date, hour, minute), "measurement_id": measurement_id(STATION, date, hour, minute)}
        return tuple((values | {"interval_rain": rain_mm, "maximum_wind_speed": gust}).values())

    rows = [
        row("01/01/2017", 20, 0, 1.0, 2.0),
        row("01/01/2017", 20, 0, 1.0, 2.0),  # sent again
        row("01/01/2017", 20, 0, 0.5, None),  # another version of the same time
        row("01/01/2017", 23, 0, 0.0, 9.0),  # dry, inside the event
        row("01/02/2017", 2, 0, 2.0, float("nan")),  # six hours later
        row("01/02/2017", 5, 0, float("nan"), 50.0),  # not wet, after the event
        row("01/02/2017", 8, 1, 4.0, None),  # one minute too late
    ]
    got = sorted(tuple(r) for r in rain.rain_events(readings_df(spark, rows)).collect())
    first, second = dt.datetime(2017, 1, 1, 20), dt.datetime(2017, 1, 2, 2)
    third = dt.datetime(2017, 1, 2, 8, 1)
    assert [r[1:] for r in got] == [(first, second, 3, 3.5, 9.0), (third, third, 1, 4.0, None)]


def test_near_stations_across_the_date_line_and_pole(spark):
    sites = [
        (1, "East", None, 0.0, 179.98),
        (2, "West", None, 0.0, -179.98),  # 4.4 km from East
        (3, "Far", None, 0.0, -179.88),  # 15.6 km from East, 11.1 km from West
        (4, "Pole A", None, 89.97, 0.0),
        (5, "Pole B", None, 89.97, 180.0),  # 6.7 km over the pole
        (6, "Unplaced", None, None, 0.0),
        (7, "Moved", None, 0.0, 179.98),
        (8, " moved ", None, 40.0, 0.0),
    ]
    got = {tuple(r) for r in neighbours.near_stations(spark.createDataFrame(sites, SITES)).collect()}
    assert got == {("east", "west"), ("west", "east"), ("pole a", "pole b"), ("pole b", "pole a")}


def test_area_follows_the_last_registration(spark):
    sites = [(1, "A", "north", 0.0, 0.0), (2, "a ", None, 0.0, 0.0), (3, "B", "south", 0.0, 0.0), (4, "C", "south", 0.0, 0.0)]
    day = "01/01/2017"
    rows = [at(day, 1, 5.0, station="A"), at(day, 1, 1.0, station="B"), at(day, 2, 3.0, station=" b"), at(day, 1, 9.0, station="C")]
    rows += [at("01/02/2017", 1, None, station="C")]
    got = {tuple(r) for r in areas.area_daily_summary(readings_df(spark, rows), spark.createDataFrame(sites, SITES)).collect()}
    assert got == {(None, day, 1, 5.0, 5.0, 5.0, 5.0), ("south", day, 2, 1.0, 9.0, 5.0, 6.0), ("south", "01/02/2017", 0, None, None, None, None)}
