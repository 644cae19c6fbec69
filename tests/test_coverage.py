"""Coverage: day counts, complete and pending rows, station coverage."""

from __future__ import annotations

from pyspark.sql import functions as F

from almanac.operators import coverage
from almanac.sources import tables

from .conftest import clock_text, measurement_id, reading, readings_df


def day(station, date, n, start_line):
    return [reading(station, clock_text(date, h % 24), 1.0, measurement_id(station, date, h % 24), start_line + h) for h in range(n)]


def test_exact_count_and_key_equality(spark):
    rows = day("Oak", "01/01/2017", 24, 2) + day("Red Oak", "01/01/2017", 23, 100) + day("Elm", "01/01/2017", 25, 200)
    df = readings_df(spark, rows)
    done = {r["day_key"] for r in coverage.complete_days(df).collect()}
    assert done == {"Oak20170101"}
    assert coverage.complete_day_rows(df).count() == 24
    assert coverage.pending_day_rows(df).count() == 48
    assert {r["day_key"]: r["excess"] for r in coverage.overfull_days(df).collect()} == {"Elm20170101": 1}


def test_complete_and_pending_partition_the_input(spark, sf001):
    r = tables.readings(spark, sf001)
    a, b = coverage.complete_day_rows(r), coverage.pending_day_rows(r)
    assert a.unionByName(b).exceptAll(r).count() == 0 and r.exceptAll(a.unionByName(b)).count() == 0


def test_station_coverage_laws(spark, sf001):
    r = tables.readings(spark, sf001)
    c = coverage.station_coverage(r)
    assert c.where(F.col("complete") + F.col("short") + F.col("overfull") != F.col("n_days")).count() == 0
    assert c.agg(F.sum("n_rows")).first()[0] == r.count()
    assert coverage.day_counts(r).agg(F.sum("n")).first()[0] == r.count()
