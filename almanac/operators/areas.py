"""Stations by the stretch of shore they stand on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators.summary import skip_nan


def plain_name(station: str) -> Column:
    """A station's name in lower case without outer blanks, under which its variants meet."""
    return F.lower(F.trim(station))


def current_sites(sites: DataFrame, *columns: str) -> DataFrame:
    """``station`` and the chosen columns of each station's last registration, nulls included."""
    last = F.max(F.struct("site_id", *columns)).alias("last")
    return sites.groupBy(plain_name(C.STATION).alias("station")).agg(last).select("station", *(f"last.{c}" for c in columns))


def area_daily_summary(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """``area, Date, stations, min_temp, max_temp, mean_low, mean_high`` of air temperature.

    Readings are reduced to each station's low and high of a day before areas
    are looked up, so every station counts once in a mean, however often it
    reports.  Unregistered stations share the null area.
    """
    value = skip_nan(F.col(C.DEFAULT_MEASURE))
    days = readings.groupBy(plain_name(C.STATION).alias("station"), ts.date_text(C.TIMESTAMP).alias(C.DATE))
    days = days.agg(F.min(value).alias("low"), F.max(value).alias("high"))
    return (
        days.join(current_sites(sites, "area"), "station", "left")
        .groupBy("area", C.DATE)
        .agg(
            F.count("low").alias("stations"),
            F.min("low").alias("min_temp"),
            F.max("high").alias("max_temp"),
            F.avg("low").alias("mean_low"),
            F.avg("high").alias("mean_high"),
        )
    )
