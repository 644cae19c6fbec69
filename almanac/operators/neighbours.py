"""Stations compared with those around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators.areas import current_sites, plain_name
from almanac.operators.summary import skip_nan

EARTH_RADIUS_KM = 6371.0
NEAR_KM = 10.0


def _great_circle_km() -> Column:
    """Distance between (``latitude``, ``longitude``) and (``latitude2``, ``longitude2``)."""
    lat, lon, lat2, lon2 = (F.radians(c) for c in ("latitude", "longitude", "latitude2", "longitude2"))
    half = F.pow(F.sin((lat2 - lat) / 2), 2) + F.cos(lat) * F.cos(lat2) * F.pow(F.sin((lon2 - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def near_stations(sites: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """``(station, neighbour)`` for stations at most so far apart, each pair in both directions.

    Positions are taken as points in space and dealt into cubes as wide as the
    limit.  Neighbours stand in the same or adjoining cubes, at the poles and
    the date line too, so only those meet.
    """
    placed = current_sites(sites, "latitude", "longitude").dropna()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = placed.select("*", *(F.floor(v * (EARTH_RADIUS_KM / within_km)).alias(axis) for axis, v in point.items()))
    around = cubes.toDF("neighbour", "latitude2", "longitude2", *point)
    for axis in point:
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    pairs = cubes.join(around, list(point)).where(F.col("station") != F.col("neighbour"))
    return pairs.where(_great_circle_km() <= within_km).select("station", "neighbour")


def _medians(rows: DataFrame, *keys: str) -> DataFrame:
    """The median ``value`` of each group and its ``size``; many small groups sort faster than they fill histograms."""
    group = Window.partitionBy(*keys)
    placed = rows.select(*keys, "value", F.row_number().over(group.orderBy("value")).alias("place"), F.count("*").over(group).alias("size"))
    return placed.where("place * 2 between size and size + 2").groupBy(*keys).agg(F.avg("value").alias("value"), F.max("size").alias("size"))


def neighbour_check(exports: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Each exported air temperature with the ``neighbours`` that reported in its hour and what they lead to expect.

    ``expected`` is the median over the neighbours of each one's median air
    temperature in that hour, ``difference`` the export less that.  Exports
    without a position, a readable timestamp or a reporting neighbour stay,
    with no neighbours.
    """
    hour = ts.hour_number(F.col("time")).alias("at")
    exported = exports.select(C.SOURCE_FILE, C.LINE_NO, C.STATION, C.TIMESTAMP, C.DEFAULT_MEASURE, ts.clock_time(C.TIMESTAMP).alias("time"))
    exported = exported.select("*", plain_name(C.STATION).alias("station"), hour)
    reported = readings.select(C.STATION, ts.clock_time(C.TIMESTAMP).alias("time"), skip_nan(F.col(C.DEFAULT_MEASURE)).alias("value")).dropna()
    reported = _medians(reported.select(plain_name(C.STATION).alias("neighbour"), hour, "value"), "neighbour", "at")
    wanted = exported.select("station", "at").distinct().join(near_stations(sites), "station")
    expected = _medians(wanted.join(reported, ["neighbour", "at"]), "station", "at")
    expected = expected.select("station", "at", F.col("size").alias("neighbours"), F.col("value").alias("expected"))
    return exported.join(expected, ["station", "at"], "left").select(
        C.SOURCE_FILE, C.LINE_NO, C.STATION, C.TIMESTAMP, C.DEFAULT_MEASURE,
        F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
        "expected",
        (F.col(C.DEFAULT_MEASURE) - F.col("expected")).alias("difference"),
    )
