"""Late readings: merging, the audit of changes, and the summary table."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from almanac.operators import late, merge
from almanac.plans import summary_table
from almanac.sources import tables

from .conftest import clock_text, measurement_id, reading, readings_df

LATE_SCHEMA = "arrival_no bigint, station_name string, measurement_timestamp string, measurement_id string, air_temperature double"


def test_merge_ties_prefer_main_load(spark):
    st, d = "Late Weather Station", "01/10/2017"
    main = readings_df(spark, [reading(st, clock_text(d, 1), 1.0, measurement_id(st, d, 1), 2), reading(st, clock_text(d, 5), 5.0, measurement_id(st, d, 5), 3)])
    lt = spark.createDataFrame(
        [(1, st, clock_text(d, 1), measurement_id(st, d, 1), 9.0), (2, st, clock_text(d, 7), measurement_id(st, d, 7), -3.0)], LATE_SCHEMA
    )
    got = late.merged_daily_summary(main, lt).collect()[0]
    assert tuple(got[2:]) == (-3.0, 9.0, 1.0, -3.0)
    ch = late.late_summary_changes(main, lt).collect()[0]
    assert ch["change"] == "changed" and ch["old_last"] == 5.0 and ch["new_last"] == -3.0


def test_summary_table_merge_equals_merged_summary(spark, sf001, scratch):
    table = os.path.join(scratch, "t")
    summary_table.build(spark, table, merge.summary_state(late.sequenced_main(tables.readings(spark, sf001))))
    lrows = late.sequenced_late(tables.late_readings(spark, sf001))
    summary_table.merge_late(spark, table, merge.summary_state(lrows))
    got = summary_table.read_summary(spark, table)
    exp = late.merged_daily_summary(tables.readings(spark, sf001), tables.late_readings(spark, sf001))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert got.count() == got.select("station_name", "Date").distinct().count()


def test_files_of_untouched_days_stay(spark, scratch):
    """Made-up readings of three days and one unreadable date, then late ones for the second day and a new one."""
    def state(days, values):
        rows = [reading("Pier", clock_text(d, 1) if "/" in d else d, v, "Pier201701010100", i) for i, (d, v) in enumerate(zip(days, values))]
        return merge.summary_state(late.sequenced_main(readings_df(spark, rows)))

    table = os.path.join(scratch, "t")
    summary_table.build(spark, table, state(["01/01/2017", "01/02/2017", "01/03/2017", "soon"], [1.0, 2.0, 3.0, 4.0]))
    before = summary_table.day_folders(spark, table)
    summary_table.merge_late(spark, table, state(["01/02/2017", "01/09/2017"], [-5.0, 9.0]))
    after = summary_table.day_folders(spark, table)
    assert {d for d in before if before[d] == after[d]} == {"2017-01-01", "2017-01-03", "other"}
    assert set(after) - set(before) == {"2017-01-09"}
    lows = {r["Date"]: r["min_temp"] for r in summary_table.read_summary(spark, table).collect()}
    assert lows == {"01/01/2017": 1.0, "01/02/2017": -5.0, "01/03/2017": 3.0, "soon": 4.0, "01/09/2017": 9.0}


def test_failed_merge_leaves_table_unchanged(spark, sf001, scratch):
    table = os.path.join(scratch, "t")
    summary_table.build(spark, table, merge.summary_state(late.sequenced_main(tables.readings(spark, sf001))))
    before = summary_table.read_summary(spark, table).collect()
    lrows = late.sequenced_late(tables.late_readings(spark, sf001))
    bad = merge.summary_state(lrows).withColumn("lo", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception):
        summary_table.merge_late(spark, table, bad)
    after = summary_table.read_summary(spark, table).collect()
    assert Counter(map(repr, after)) == Counter(map(repr, before))


def test_late_affected_days_laws(spark, sf001):
    df = late.late_affected_days(tables.readings(spark, sf001), tables.late_readings(spark, sf001))
    assert df.where(F.col("new_times") + F.col("repeated_times") != F.col("late_rows")).count() == 0
    assert df.agg(F.sum("late_rows")).first()[0] == tables.late_readings(spark, sf001).count()
