"""Data-quality audits of readings and feed headers.

These queries explain what the summary silently accepts: IDs whose time
disagrees with the text timestamp, repeated reading times, days whose first
or last value depends on where midnight falls, and feeds whose header is
not the standard one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators import sequence as sq
from almanac.operators import summary


def id_time_mismatch(readings: DataFrame) -> DataFrame:
    """Rows whose ID date or time disagrees with the text timestamp.

    Only rows with a readable timestamp and an ID whose date and time parts
    are digits are checked; seconds are ignored, and midnight is ``2400`` of
    the same date as in the IDs.
    """
    mid = F.col(C.MEASUREMENT_ID)
    checked = readings.select(
        C.SOURCE_FILE,
        C.LINE_NO,
        C.TIMESTAMP,
        C.MEASUREMENT_ID,
        ts.clock_hhmm(C.TIMESTAMP).alias("clock_time"),
        ts.clock_date(C.TIMESTAMP).alias("_clock_date"),
        ts.id_time_of_day(mid).alias("id_time"),
        ts.id_date(mid).alias("_id_date"),
    ).where(
        F.col("clock_time").isNotNull() & F.col("id_time").isNotNull() & F.col("_id_date").isNotNull()
    )
    return checked.where(
        (F.col("id_time") != F.col("clock_time")) | (F.col("_id_date") != F.col("_clock_date"))
    ).drop("_clock_date", "_id_date")


def repeated_readings(readings: DataFrame, measures: Iterable[str] = C.MEASURES) -> DataFrame:
    """(station, timestamp) groups of more than one row, with distinct versions.

    A version is a distinct combination of the measures, the timestamp
    label and the ID.  Two columns tell which times repeat; only the rows of
    those are read whole, and reduced to distinct versions in every task, so a
    group with many copies never meets in one place.  NaN equals NaN and null
    equals null here.
    """
    again = readings.groupBy(C.STATION, C.TIMESTAMP).agg(F.count("*").alias("n")).where("n > 1")
    again = again.select(F.col(C.STATION).alias("_station"), F.col(C.TIMESTAMP).alias("_timestamp"), "n")
    same = F.col(C.STATION).eqNullSafe(F.col("_station")) & F.col(C.TIMESTAMP).eqNullSafe(F.col("_timestamp"))
    versions = readings.join(again, same).select(C.STATION, C.TIMESTAMP, "n", *measures, C.TIMESTAMP_LABEL, C.MEASUREMENT_ID).distinct()
    return versions.groupBy(C.STATION, C.TIMESTAMP, "n").agg(F.count("*").alias("versions"))


def _same(a: str, b: str):
    """Null equals null and NaN equals NaN."""
    return F.col(a).eqNullSafe(F.col(b)) | (F.isnan(F.col(a)) & F.isnan(F.col(b)))


def midnight_order_diff(sequenced: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """Station-days whose first or last value depends on where midnight falls.

    Both orders are computed in the same pass: ID order (midnight last) and
    clock order (midnight first).  Expects the rows' place.
    """
    value, (_, seq) = F.col(measure), sq.place(sequenced)
    days = sequenced.withColumn(C.DATE, ts.date_text(C.TIMESTAMP))
    clock = ts.clock_seconds(C.TIMESTAMP)
    by_clock = (
        F.min(clock).alias("clock_first_t"),
        F.max(clock).alias("clock_last_t"),
        F.min_by(value, sq.first_key(clock, seq)).alias("clock_first"),
        F.min_by(value, sq.last_key(clock, seq)).alias("clock_last"),
    )
    days = summary.by_source(days, summary.SUMMARY_KEYS, {"v": value}, ts.id_time_of_day(C.MEASUREMENT_ID), by_clock)
    ends = {"id_first": ("first_v", "first_t", 1), "id_last": ("last_v", "last_t", -1)}
    ends |= {"clock_first": ("clock_first", "clock_first_t", 1), "clock_last": ("clock_last", "clock_last_t", -1)}
    both = days.groupBy(*summary.SUMMARY_KEYS).agg(*(F.min_by(v, summary.boundary(t, sign)).alias(name) for name, (v, t, sign) in ends.items()))
    return both.where(~_same("id_first", "clock_first") | ~_same("id_last", "clock_last"))
