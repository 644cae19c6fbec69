"""Sensor values that cannot be true."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C

#: Lowest and highest possible value of each tested measure, limits included; None is no limit.
PHYSICAL_BOUNDS = {
    "humidity": (0, 100),
    "battery_life": (0, 100),
    "wind_speed": (0, None),
    "maximum_wind_speed": (0, None),
    "rain_intensity": (0, None),
    "interval_rain": (0, None),
    "total_rain": (0, None),
}


def is_outside(measure: str, low: float, high: float | None) -> Column:
    """Whether the measure's value is out of bounds; false for null and NaN."""
    value = F.col(measure)
    outside = value < low if high is None else (value < low) | (value > high)
    return F.coalesce(outside & ~F.isnan(value), F.lit(False))


def is_faulty(bounds: Mapping[str, tuple[float, float | None]] = PHYSICAL_BOUNDS) -> Column:
    """Whether any of a reading's measures is out of bounds."""
    return F.greatest(*(is_outside(m, *limits) for m, limits in bounds.items()))


def out_of_range(readings: DataFrame, bounds: Mapping[str, tuple[float, float | None]] = PHYSICAL_BOUNDS) -> DataFrame:
    """One row per reading and measure outside its bounds; nulls and NaN are never outside.

    Every measure of a row is tested in one pass, without a shuffle.
    """

    def offence(measure: str, low: float, high: float | None):
        return F.when(is_outside(measure, low, high), F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value")))

    offences = F.array_compact(F.array(*[offence(m, *limits) for m, limits in bounds.items()]))
    return readings.select(C.SOURCE_FILE, C.LINE_NO, C.STATION, C.TIMESTAMP, F.inline(offences))
