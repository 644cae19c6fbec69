"""Shared fixtures: one local session, the table folders, row builders."""

from __future__ import annotations

import os
import tempfile

import pytest

from almanac.session import build_session

READING_SCHEMA = (
    "station_name string, measurement_timestamp string, air_temperature double, wet_bulb_temperature double, "
    "humidity double, rain_intensity double, interval_rain double, total_rain double, precipitation_type double, "
    "wind_direction double, wind_speed double, maximum_wind_speed double, barometric_pressure double, "
    "solar_radiation double, heading double, battery_life double, measurement_timestamp_label string, "
    "measurement_id string, source_file string, line_no bigint"
)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="almanac-tests-")
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": work})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="almanac-test-run-")


def reading(station, ts, temp, mid, line, file="f.csv", wind=None):
    """One readings row; unlisted measures are null."""
    return (station, ts, temp, None, None, None, None, None, None, None, wind, None, None, None, None, None, None, mid, file, line)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def clock_text(date: str, hour24: int, minute: int = 0, second: int = 0) -> str:
    """``MM/dd/yyyy hh:mm:ss AM`` for a 24-hour time."""
    half = "AM" if hour24 < 12 else "PM"
    h12 = hour24 % 12 or 12
    return f"{date} {h12:02d}:{minute:02d}:{second:02d} {half}"


def measurement_id(station: str, date: str, hour24: int, minute: int = 0) -> str:
    """Station without spaces, yyyyMMdd, then kkmm with midnight as 2400."""
    mm, dd, yyyy = date.split("/")
    k = 24 if hour24 == 0 else hour24
    return f"{station.replace(' ', '')}{yyyy}{mm}{dd}{k:02d}{minute:02d}"
