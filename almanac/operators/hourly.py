"""Irregular readings as an unbroken hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators.summary import skip_nan

#: Hours of a gap that are listed at once, so that one impossible date cannot fill a task's memory.
GAP_PART = 10_000


def hourly_series(readings: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """``station_id, hour, readings, <measure>, gap_hours`` for every hour from a station's first to its last.

    An hour's value is the mean of its readings.  Hours without any lie on the
    straight line between the hours around their gap, whose length is
    ``gap_hours``.  Rows without a value, a readable timestamp or a station in
    their ID are left out.

    Readings are reduced to hours first; only those meet in a station's window.
    """
    rows = readings.select(
        ts.station_id(C.MEASUREMENT_ID).alias("station_id"),
        ts.clock_time(C.TIMESTAMP).alias("time"),
        skip_nan(F.col(measure)).alias("value"),
    ).dropna()
    rows = rows.select("station_id", ts.hour_number(F.col("time")).alias("at"), "value")
    hours = rows.groupBy("station_id", "at").agg(F.count("*").alias("readings"), F.avg("value").alias("value"))
    following = Window.partitionBy("station_id").orderBy("at")
    hours = hours.select("*", F.lead("at", 1).over(following).alias("next_at"), F.lead("value", 1).over(following).alias("next_value"))
    steps = F.coalesce(F.col("next_at") - F.col("at"), F.lit(1)).alias("steps")
    parts = hours.select("*", steps).select("*", F.explode(F.expr(f"sequence(0L, steps - 1, {GAP_PART}L)")).alias("part"))
    every = parts.select("*", F.explode(F.expr(f"sequence(part, least(part + {GAP_PART}, steps) - 1)")).alias("step"))
    seen = F.col("step") == 0
    between = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("step") / F.col("steps")
    return every.select(
        "station_id",
        ts.hour_start("at + step").alias("hour"),
        F.when(seen, F.col("readings")).otherwise(0).alias("readings"),
        F.when(seen, F.col("value")).otherwise(between).alias(measure),
        F.when(seen, 0).otherwise(F.col("steps") - 1).alias("gap_hours"),
    )
