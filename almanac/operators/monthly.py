"""Monthly reports built on daily extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators.summary import skip_nan


def monthly_station_report(readings: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """Per station and month: days reported, mean daily low and high, and the extremes with their dates.

    Readings are reduced to one low and high per station-day first, so each day
    weighs the same however many readings it has.  Null and NaN values and
    dates that don't read as ``MM/dd/yyyy`` don't count; of several dates with
    the same extreme the earliest is named.
    """
    value = skip_nan(F.col(measure))
    daily = readings.where(value.isNotNull()).groupBy(C.STATION, ts.date_text(C.TIMESTAMP).alias(C.DATE))
    daily = daily.agg(F.min(measure).alias("low"), F.max(measure).alias("high")).withColumn("day", ts.calendar_date(C.DATE))
    month = F.concat_ws("-", F.substring(C.DATE, 7, 4), F.substring(C.DATE, 1, 2)).alias("month")
    return daily.where("day is not null").groupBy(C.STATION, month).agg(
        F.count("*").alias("days"),
        F.avg("low").alias("mean_low"),
        F.avg("high").alias("mean_high"),
        F.min("low").alias("lowest"),
        F.min_by(C.DATE, F.struct("low", "day")).alias("lowest_date"),
        F.max("high").alias("highest"),
        F.min_by(C.DATE, F.struct(-F.col("high"), "day")).alias("highest_date"),
    )
