"""Coverage: how many readings each station-day holds, and which are complete.

A station-day key is the measurement ID without its time of day.  A day is
complete when exactly the expected number of rows (24 for an hourly
station) carries its key; repeats, copies and null measures all count.
Complete and pending rows are found with semi and anti joins on the key,
never with a key list on the driver, and never by substring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts

EXPECTED = 24


def with_day_key(df: DataFrame) -> DataFrame:
    return df.withColumn(C.DAY_KEY, ts.station_day_key(C.MEASUREMENT_ID))


def day_counts(readings: DataFrame) -> DataFrame:
    """Rows per day key (null being one key)."""
    return with_day_key(readings.select(C.MEASUREMENT_ID)).groupBy(C.DAY_KEY).agg(F.count(F.lit(1)).alias("n"))


def complete_days(readings: DataFrame, expected: int = EXPECTED) -> DataFrame:
    """Non-null keys carried by exactly ``expected`` rows."""
    return day_counts(readings).where(F.col(C.DAY_KEY).isNotNull() & (F.col("n") == expected))


def overfull_days(readings: DataFrame, expected: int = EXPECTED) -> DataFrame:
    """Non-null keys carried by more than ``expected`` rows, with the excess."""
    return (
        day_counts(readings)
        .where(F.col(C.DAY_KEY).isNotNull() & (F.col("n") > expected))
        .withColumn("excess", F.col("n") - F.lit(expected))
    )


def _split(readings: DataFrame, expected: int, how: str) -> DataFrame:
    keyed = with_day_key(readings)
    done = complete_days(readings, expected).select(C.DAY_KEY)
    # Both sides hash-partition on the key; AQE turns this into a broadcast
    # join when the complete-key side measures small at run time.
    return keyed.join(done, on=C.DAY_KEY, how=how).drop(C.DAY_KEY)


def complete_day_rows(readings: DataFrame, expected: int = EXPECTED) -> DataFrame:
    """Rows whose key is complete (left semi join on key equality)."""
    return _split(readings, expected, "left_semi")


def pending_day_rows(readings: DataFrame, expected: int = EXPECTED) -> DataFrame:
    """Rows whose key is null or not complete (left anti join).

    A null key never equals a complete key, so those rows stay here; with
    :func:`complete_day_rows` this partitions the input.
    """
    return _split(readings, expected, "left_anti")


def station_coverage(readings: DataFrame, expected: int = EXPECTED) -> DataFrame:
    """Per station: rows, days, and days complete, short or overfull.

    Days here are (station, Date) groups.  Counted in two aggregations: the
    first reduces rows to one per station-day with map-side combining, the
    second reduces those to one per station.
    """
    per_day = (
        readings.select(C.STATION, ts.date_text(C.TIMESTAMP).alias(C.DATE))
        .groupBy(C.STATION, C.DATE)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy(C.STATION).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("n") == expected).alias("complete"),
        F.count_if(F.col("n") < expected).alias("short"),
        F.count_if(F.col("n") > expected).alias("overfull"),
    )
