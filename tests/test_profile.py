"""Hour-of-day views: missing hours per day key and the hourly profile."""

from __future__ import annotations

import math

import pytest

from almanac.operators import profile

from .conftest import clock_text, measurement_id, reading, readings_df

STATION = "Oak Street Weather Station"
DATE = "01/02/2017"


def _day(hours, temp=lambda h: float(h), line0=1, station=STATION, date=DATE):
    return [
        reading(station, clock_text(date, h), temp(h), measurement_id(station, date, h), line0 + i)
        for i, h in enumerate(hours)
    ]


def test_missing_hours_lists_absent_hours_per_key(spark):
    # Hour 0 is written 2400 in the ID, so a day missing midnight lacks hour 24.
    rows = _day([h for h in range(24) if h not in (0, 5, 6)])
    rows += _day([3, 3, 3], line0=100, date="01/03/2017")  # one hour, repeated
    # A null ID and one too short for a key carry no day; a key whose time is
    # not digits misses every hour.
    rows += [reading(STATION, "bad", 1.0, None, 200), reading(STATION, "bad", 1.0, "abc", 201)]
    rows += [reading(STATION, "bad", 1.0, "OakStreetWeatherStation2017010412xx", 202)]
    got = sorted(tuple(r) for r in profile.missing_hours(readings_df(spark, rows)).collect())
    k2 = measurement_id(STATION, DATE, 1)[:-4]
    k3 = measurement_id(STATION, "01/03/2017", 1)[:-4]
    k4 = "OakStreetWeatherStation20170104"
    want = sorted([(k2, 5), (k2, 6), (k2, 24)] + [(k3, h) for h in range(1, 25) if h != 3] + [(k4, h) for h in range(1, 25)])
    assert got == want


def test_missing_hours_empty_for_full_days(spark):
    rows = _day(range(24)) + _day(range(24), line0=50)  # a full day sent twice
    assert profile.missing_hours(readings_df(spark, rows)).count() == 0


def test_hourly_profile_brute_force(spark):
    rows = _day(range(24), temp=lambda h: float(h)) + _day(range(24), temp=lambda h: float(h) + 10, line0=50, date="01/03/2017")
    rows += [reading(STATION, clock_text(DATE, 7), float("nan"), measurement_id(STATION, DATE, 7), 300)]
    rows += [reading(STATION, clock_text(DATE, 8), None, measurement_id(STATION, DATE, 8), 301)]
    rows += [reading(None, "x", 5.0, None, 302)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in profile.hourly_profile(readings_df(spark, rows)).collect()}

    want: dict = {}
    groups: dict = {}
    for r in rows:
        st, mid, temp = r[0], r[17], r[2]
        hour = int(mid[-4:]) // 100 if mid and mid[-4:].isdigit() else None
        groups.setdefault((st, hour), []).append(temp)
    for k, temps in groups.items():
        vals = [t for t in temps if t is not None and not math.isnan(t)]
        want[k] = (len(temps), sum(vals) / len(vals) if vals else None, min(vals, default=None), max(vals, default=None))
    assert got.keys() == want.keys()
    for k in want:
        n, mean, lo, hi = got[k]
        assert (n, lo, hi) == (want[k][0], want[k][2], want[k][3])
        assert mean == pytest.approx(want[k][1]) if want[k][1] is not None else mean is None
    assert got[(STATION, 24)][:1] == (2,)
