"""Late readings: merging them into the main load and auditing the effect.

Late rows tie after main-load rows: every main-load row has sequence origin
0 (then file and line), every late row origin 1 (then arrival number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators import prepare
from almanac.operators import sequence as sq
from almanac.operators import summary

LATE_ORIGIN = 1
ROW_COLUMNS = (C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID)


def sequenced_main(readings: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    return sq.file_line_sequence(readings.select(*ROW_COLUMNS, measure, C.SOURCE_FILE, C.LINE_NO))


def sequenced_late(late: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    return sq.number_sequence(late.select(*ROW_COLUMNS, measure, "arrival_no"), "arrival_no", LATE_ORIGIN).drop("arrival_no")


def merged_rows(readings: DataFrame, late: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """Main-load and late rows together, late rows neither replacing nor removing."""
    return sequenced_main(readings, measure).unionByName(sequenced_late(late, measure))


def merged_daily_summary(readings: DataFrame, late: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    return summary.sequenced_summary(merged_rows(readings, late, measure), measure)


def late_affected_days(readings: DataFrame, late: DataFrame) -> DataFrame:
    """Station-days late rows touch: late row count, new and repeated times.

    A late row repeats a time when the main load has a row with the same
    station and ID (exact text; null never matches).  The main load is only
    semi-joined against the late keys, then reduced to distinct pairs, so
    it is never collected or fully deduplicated.
    """
    late_rows = late.select(C.STATION, C.MEASUREMENT_ID, ts.date_text(C.TIMESTAMP).alias(C.DATE))
    late_keys = late_rows.select(C.STATION, C.MEASUREMENT_ID).distinct()
    main_keys = (
        readings.select(C.STATION, C.MEASUREMENT_ID)
        .join(late_keys, on=[C.STATION, C.MEASUREMENT_ID], how="left_semi")
        .distinct()
        .withColumn("_repeat", F.lit(True))
    )
    flagged = late_rows.join(main_keys, on=[C.STATION, C.MEASUREMENT_ID], how="left")
    per_day = flagged.groupBy(C.STATION, C.DATE).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if(F.col("_repeat").isNull()).alias("new_times"),
        F.count_if(F.col("_repeat").isNotNull()).alias("repeated_times"),
    )
    late_days = per_day.select(C.STATION, C.DATE)
    main_days = _main_days_touched(readings, late_days)
    d = per_day.alias("d")
    m = main_days.alias("m")
    cond = F.col(f"d.{C.STATION}").eqNullSafe(F.col(f"m.{C.STATION}")) & F.col(f"d.{C.DATE}").eqNullSafe(
        F.col(f"m.{C.DATE}")
    )
    return d.join(m, cond, "left").select(
        *[F.col(f"d.{c}") for c in (C.STATION, C.DATE, "late_rows", "new_times", "repeated_times")],
        F.col("m._in_main").isNotNull().alias("in_main"),
    )


def _main_days_touched(readings: DataFrame, late_days: DataFrame) -> DataFrame:
    """Distinct main-load station-days that also have late rows."""
    days = readings.select(C.STATION, ts.date_text(C.TIMESTAMP).alias(C.DATE))
    r, l = days.alias("r"), late_days.alias("l")
    cond = F.col(f"r.{C.STATION}").eqNullSafe(F.col(f"l.{C.STATION}")) & F.col(f"r.{C.DATE}").eqNullSafe(
        F.col(f"l.{C.DATE}")
    )
    return r.join(l, cond, "left_semi").distinct().withColumn("_in_main", F.lit(True))


def _differs(a: str, b: str):
    same = F.col(a).eqNullSafe(F.col(b)) | (F.isnan(F.col(a)) & F.isnan(F.col(b)))
    return ~same


def late_summary_changes(readings: DataFrame, late: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """Station-days whose summary is new or changes once late rows join.

    Readings are reduced once; a station-day's files alone then give the old
    summary, and all its sources the new one.
    """
    rows = prepare.parse_times(merged_rows(readings, late, measure))
    days = summary.by_source(rows, summary.SUMMARY_KEYS, {"v": F.col(measure)}, F.col(C.TIME_24H))
    loaded = F.col(sq.SOURCE) != str(LATE_ORIGIN)
    old, new = (["{}_{}".format(age, kind) for kind in ("min", "max", "first", "last")] for age in ("old", "new"))
    days = days.groupBy(*summary.SUMMARY_KEYS).agg(
        F.bool_or(~loaded).alias("_touched"),
        F.bool_and(~loaded).alias("_new"),
        *summary.over_sources("v", old, loaded),
        *summary.over_sources("v", new),
    )
    changed = F.lit(False)
    for a, b in zip(old, new):
        changed = changed | _differs(a, b)
    change = F.when(F.col("_new"), "new").otherwise("changed").alias("change")
    return days.where(F.col("_touched") & (F.col("_new") | changed)).select(C.STATION, C.DATE, change, *old, *new)
