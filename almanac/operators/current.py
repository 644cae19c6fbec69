"""The readings as they stand once late rows have corrected and completed them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac import columns as C

READING_COLUMNS = tuple(C.snake(h) for h in C.STANDARD_HEADER)
READING_TIME = [C.STATION, C.TIMESTAMP]
#: Whole readings that a task compares at once, about 100 MB.
TASK_ROWS = 200_000


def current_readings(readings: DataFrame, late: DataFrame) -> DataFrame:
    """Readings with the last late row of each reading time in place of what it corrects.

    A reading time is a station and timestamp, compared as text.  ``origin`` is
    ``main`` for loaded rows, ``correction`` for late rows that replace some and
    ``addition`` for the other late rows.  Rows without a station or timestamp
    always stand and replace nothing.  Equal rows appear once.

    Most rows have no copy, so they are dealt out by reading time before copies are
    sought, into parts whose number grows with the readings.
    """
    timed = F.col(C.STATION).isNotNull() & F.col(C.TIMESTAMP).isNotNull()
    parts = readings.count() // TASK_ROWS + 1
    main = readings.select(*READING_COLUMNS).where(timed).repartition(parts, *READING_TIME)
    last = late.where(timed).groupBy(*READING_TIME).agg(F.max(F.struct("arrival_no", *READING_COLUMNS)).alias("last"))
    last = last.select(*[F.col("last")[c].alias(c) for c in READING_COLUMNS])
    times = last.select(*READING_TIME)
    replaced = readings.select(*READING_TIME).join(times, READING_TIME, "left_semi").distinct().withColumn("replaces", F.lit(True))
    origin = F.when(F.col("replaces"), "correction").otherwise("addition").alias("origin")
    untimed = {"main": readings, "addition": late}
    standing = [
        main.join(times, READING_TIME, "left_anti").select(*READING_COLUMNS).distinct().withColumn("origin", F.lit("main")),
        last.join(replaced, READING_TIME, "left").select(*READING_COLUMNS, origin),
        *(rows.where(~timed).select(*READING_COLUMNS).distinct().withColumn("origin", F.lit(name)) for name, rows in untimed.items()),
    ]
    return reduce(DataFrame.unionByName, standing)
