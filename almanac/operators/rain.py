"""Rain events: wet readings joined across short dry pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators.summary import skip_nan

#: Longest pause within an event.
PAUSE_HOURS = 6


def _joined(spans: DataFrame, keys: list[str], pause_hours: int) -> DataFrame:
    """Spans of the same ``keys`` with at most the pause between them, as one."""
    before = Window.partitionBy(*keys).orderBy("event_start", "event_end")
    parted = F.col("event_start") - F.lag("event_end").over(before) > F.make_dt_interval(hours=F.lit(pause_hours))
    numbered = spans.withColumn("parted", parted.cast("int")).withColumn("event", F.coalesce(F.sum("parted").over(before), F.lit(0)))
    return numbered.groupBy(*keys, "event").agg(
        F.min("event_start").alias("event_start"),
        F.max("event_end").alias("event_end"),
        F.sum("wet_readings").alias("wet_readings"),
        F.sum("rain_mm").alias("rain_mm"),
    )


def rain_events(readings: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """``station_id, event_start, event_end, wet_readings, rain_mm, max_gust`` for each event.

    A wet reading sent again counts once.  ``max_gust`` is the highest maximum
    wind speed of all readings between an event's ends, dry ones too.  Rows
    without a readable timestamp or a station in their ID are left out.

    Readings are joined within each day first.  A station's days then meet as
    a few spans each, and its gusts are looked up day by day, so a station with
    most of the rows still spreads over many tasks.
    """
    rows = readings.select(
        ts.station_id(C.MEASUREMENT_ID).alias("station_id"), ts.clock_time(C.TIMESTAMP).alias("time"), "interval_rain", "maximum_wind_speed"
    ).where("station_id is not null and time is not null")
    rows = rows.withColumn("day", F.col("time").cast("date"))
    wet = rows.where(skip_nan(F.col("interval_rain")) > 0).select("station_id", "day", "time", "interval_rain").distinct()
    spans = wet.select(
        "station_id", "day", F.col("time").alias("event_start"), F.col("time").alias("event_end"),
        F.lit(1).alias("wet_readings"), F.col("interval_rain").alias("rain_mm"),
    )
    events = _joined(_joined(spans, ["station_id", "day"], pause_hours), ["station_id"], pause_hours)
    days = F.sequence(F.col("event_start").cast("date"), F.col("event_end").cast("date"))
    gusts = rows.select("station_id", "day", "time", skip_nan(F.col("maximum_wind_speed")).alias("gust"))
    during = events.withColumn("day", F.explode(days)).join(gusts, ["station_id", "day"]).where("time between event_start and event_end")
    # The wet readings are among the rows of an event, so none is lost here.
    same = [F.max(c).alias(c) for c in ("event_end", "wet_readings", "rain_mm")]
    return during.groupBy("station_id", "event_start").agg(*same, F.max("gust").alias("max_gust"))
