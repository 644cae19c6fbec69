"""Hours in which a station sent nothing.

Readings are first reduced to one row for each station and date, with a bit for
each hour covered, before dates are read.  A day's covered hours then count as
runs, so few rows meet in a station's window.  The hours just outside its first
and last day count as covered; every step of more than one hour from a run's end
to the next run is an outage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts


def station_gap_runs(readings: DataFrame) -> DataFrame:
    """``station_id, gap_start, gap_end, hours`` for every run of hours without a reading.

    Station, date and hour come from the measurement ID, whose hour 24 is the
    midnight hour that opens its date.  IDs without a real date are left out;
    one with an impossible hour covers nothing, but its date counts.
    """
    mid = F.col(C.MEASUREMENT_ID)
    hour = F.left(F.right(mid, F.lit(4)), F.lit(2))
    hour = F.when(hour.rlike("^[0-9]{2}\\z"), hour.try_cast("int"))
    read = readings.select(
        F.left(mid, F.length(mid) - 12).alias("station_id"), ts.id_date(mid).alias("date"), F.when(hour.between(1, 24), hour % 24).alias("hour")
    )
    dates = read.where("date is not null").groupBy("station_id", "date").agg(F.expr("coalesce(bit_or(shiftleft(1, hour)), 0)").alias("covered"))
    text = F.concat_ws("/", F.substring("date", 5, 2), F.substring("date", 7, 2), F.substring("date", 1, 4))
    # The test of the hours always holds; with it, Spark reads dates after grouping, not for every reading.
    day = F.when(F.col("covered") >= 0, F.unix_date(ts.calendar_date(text))).alias("day")
    days = dates.select("station_id", day, "covered").where("day is not null")
    station = Window.partitionBy("station_id")
    days = days.withColumn("opens", F.lag("day").over(station.orderBy("day")).isNull()).withColumn("closes", F.lead("day").over(station.orderBy("day")).isNull())
    # The hours at which a run starts or ends: covered, and the hour before or after it is not.
    edges = "concat(if(opens, array(-1), array()), filter(sequence(0, 23), h -> getbit(covered & ~{}(covered, 1), h) = 1), if(closes, array(24), array()))"
    starts, ends = (F.expr(edges.format(shift)) for shift in ("shiftleft", "shiftright"))
    runs = days.select("station_id", "day", F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("run"))
    runs = runs.select("station_id", (F.col("day") * 24 + F.col("run.first")).alias("at"), (F.col("day") * 24 + F.col("run.last")).alias("until"))
    steps = runs.withColumn("before", F.lag("until").over(station.orderBy("at"))).where("at - before > 1")
    return steps.select(
        "station_id",
        ts.hour_start("before + 1").alias("gap_start"),
        ts.hour_start("at").alias("gap_end"),
        (F.col("at") - F.col("before") - 1).cast("long").alias("hours"),
    )
