"""Preparation stage: project one measure, then parse time columns.

The default preparation keeps station, timestamp, ID and the measure, then
splits the timestamp into date text and 12-hour time text and takes the
24-hour time of day from the ID.  Either step can be replaced by a caller's
stage (see :mod:`almanac.plans.stages`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts


class UnknownMeasureError(ValueError):
    """The requested measure is not a column of the input."""


def check_measure(available: Iterable[str], measure: str) -> str:
    """Return ``measure`` if it is one of ``available`` exactly, else raise.

    The check is exact, case and blanks included, and happens on the schema
    alone, before any row is read.
    """
    names = list(available)
    if measure not in names:
        raise UnknownMeasureError(f"measure {measure!r} is not a column; have {names}")
    return measure


def select_measure(df: DataFrame, measure: str = C.DEFAULT_MEASURE, keep: Iterable[str] = ()) -> DataFrame:
    """Station, timestamp, ID and ``measure``, plus any ``keep`` columns.

    Rows and values are copied unchanged.  Selecting early lets the scan read
    only these columns.
    """
    check_measure(df.columns, measure)
    cols = [C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID, measure]
    return df.select(*cols, *[k for k in keep if k not in cols])


def parse_times(df: DataFrame) -> DataFrame:
    """The default parser: Date, time_12h and the ID's time_24h.

    Drops the timestamp and ID columns and keeps every other column, so a
    measure and any tie-breaking columns pass through.
    """
    return (
        df.withColumn(C.DATE, ts.date_text(C.TIMESTAMP))
        .withColumn(C.TIME_12H, ts.time_12h(C.TIMESTAMP))
        .withColumn(C.TIME_24H, ts.id_time_of_day(C.MEASUREMENT_ID))
        .drop(C.TIMESTAMP, C.MEASUREMENT_ID)
    )


def parse_clock_times(df: DataFrame) -> DataFrame:
    """A parser that orders the day by the text timestamp's clock time.

    Midnight opens the day.  ``time_24h`` holds seconds since midnight, so a
    query stage ordering by it sees 12:00:00 AM first and 11:59:59 PM last.
    The measurement ID is not used.
    """
    return (
        df.withColumn(C.DATE, ts.date_text(C.TIMESTAMP))
        .withColumn(C.TIME_12H, ts.time_12h(C.TIMESTAMP))
        .withColumn(C.TIME_24H, ts.clock_seconds(C.TIMESTAMP))
        .drop(C.TIMESTAMP, C.MEASUREMENT_ID)
    )


def parsed_readings(df: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """The default preparation stage's rows for ``measure``."""
    return parse_times(select_measure(df, measure)).select(
        C.STATION, measure, C.DATE, C.TIME_12H, C.TIME_24H
    )


def split_timestamp(df: DataFrame, keep: Iterable[str] = (C.SOURCE_FILE, C.LINE_NO)) -> DataFrame:
    """Each row's timestamp split into Date and time_12h, with ``keep`` columns."""
    return df.select(*keep, ts.date_text(C.TIMESTAMP).alias(C.DATE), ts.time_12h(C.TIMESTAMP).alias(C.TIME_12H))


def id_time_of_day(df: DataFrame, keep: Iterable[str] = (C.SOURCE_FILE, C.LINE_NO)) -> DataFrame:
    """Each row's 24-hour time of day from its measurement ID."""
    return df.select(*keep, ts.id_time_of_day(C.MEASUREMENT_ID).alias(C.TIME_24H))


def station_day_key(df: DataFrame, keep: Iterable[str] = (C.SOURCE_FILE, C.LINE_NO)) -> DataFrame:
    """Each row's station-day key: its ID without the time of day."""
    return df.select(*keep, ts.station_day_key(C.MEASUREMENT_ID).alias(C.DAY_KEY))
