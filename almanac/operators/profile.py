"""Hour-of-day views of a station's readings.

The hour of a reading is its measurement ID's 24-hour time divided by 100,
so the midnight reading (``2400``) is hour 24, the last of its day, and an
hourly station's day spans hours 1 to 24.

* :func:`missing_hours` lists, per station-day key, the hours no reading
  covers.  It is one aggregation: each key collects the set of hours it has
  (at most 100 distinct values, whatever the key's row count, and reduced
  map-side first), and the absent hours are the difference from 1..24.
* :func:`hourly_profile` is the climatology of a measure: per station and
  hour of day, across all days, the reading count and the mean, lowest and
  highest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators import prepare
from almanac.operators.summary import label_for, skip_nan

HOUR = "hour"
HOURS_PER_DAY = 24


def hour_of_day(mid: Column | str) -> Column:
    """The ID's hour (1..24 for well-formed IDs); null when its time is unreadable."""
    return (ts.id_time_of_day(mid) / F.lit(100)).cast("int")


def missing_hours(readings: DataFrame, hours: int = HOURS_PER_DAY) -> DataFrame:
    """``(day_key, hour)`` for every hour 1..``hours`` a keyed day has no reading of.

    Rows whose ID is too short to carry a key are left out; a key whose
    times are all unreadable misses every hour.
    """
    keyed = readings.select(
        ts.station_day_key(C.MEASUREMENT_ID).alias(C.DAY_KEY), hour_of_day(C.MEASUREMENT_ID).alias(HOUR)
    ).where(F.col(C.DAY_KEY).isNotNull())
    seen = keyed.groupBy(C.DAY_KEY).agg(F.collect_set(HOUR).alias("_seen"))
    absent = F.array_except(F.sequence(F.lit(1), F.lit(hours)), F.col("_seen"))
    return seen.select(C.DAY_KEY, F.explode(absent).alias(HOUR))


def hourly_profile(readings: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """Per station and hour of day: readings, and mean, min and max of ``measure``.

    The count includes every row; the mean, min and max skip nulls and NaN.
    One ``groupBy`` with partial aggregation, so a station holding most rows
    is reduced in every task before the shuffle.
    """
    prepare.check_measure(readings.columns, measure)
    s = label_for(measure)
    v = skip_nan(F.col(measure))
    return (
        readings.select(C.STATION, hour_of_day(C.MEASUREMENT_ID).alias(HOUR), measure)
        .groupBy(C.STATION, HOUR)
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg(v).alias(f"mean_{s}"),
            F.min(v).alias(f"min_{s}"),
            F.max(v).alias(f"max_{s}"),
        )
    )
