"""Text that does not read as a time, a number or a closed field, and exact number printing."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from almanac.functions import csvtext, numbers, timestamps
from almanac.operators import merge, summary
from almanac.operators import sequence as sq
from almanac.plans import summary_table
from almanac.sources import lines as L
from tests.conftest import reading, readings_df


def test_unreadable_timestamps_have_no_clock_time(spark):
    texts = ["N/A", "bad", "", None, "13/45/2016 99:99:99 AM", "12/31/2016 11:00:00 PM", "12/31/2016 11:00:00 PM "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in df.select("t", timestamps.clock_seconds("t"), timestamps.clock_hhmm("t"), timestamps.clock_date("t")).collect()}
    assert got.pop("12/31/2016 11:00:00 PM") == (82800, 2300, "20161231")
    assert set(got.values()) == {(None, None, None)}
    rows = readings_df(spark, [reading("A", t, 1.0, "A201612312300", i) for i, t in enumerate(texts)]).repartition(3)
    assert summary.daily_summary(rows, order=summary.CLOCK_ORDER).count() > 0


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12", "12 ", "12\r", "12\n", " 12", "1e3", ".5", "NA", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in df.select("t", numbers.lenient_double("t"), numbers.lenient_long("t")).collect()}
    assert {t: v for t, v in got.items() if v != (None, None)} == {"12": (12.0, 12), "1e3": (1000.0, None), ".5": (0.5, None)}


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,"b,c",d', ["a", "b,c", "d"]),
        ('a,"b,c', ["a", "b,c"]),
        ('"a,b,c"x,', ["a,b,cx", ""]),
        (',,"say ""hi"""', ["", "", 'say "hi"']),
        ('""', [""]),
    ],
)
def test_fields_are_read_from_the_left(spark, line, fields):
    assert spark.createDataFrame([(line,)], "t string").select(csvtext.split_fields("t")).first()[0] == fields


def test_numbers_print_as_their_shortest_exact_decimal(spark):
    values = [1.2345678901234567e-4, 1e-20, 1e25, -1.5e-7, 12345678.901, -1e7, 1.7976931348623157e308, 1e-300, 73.0, 0.1, 0.0, math.nan]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", csvtext.number_text(F.col("v")).alias("t"))
    for v, text in df.collect():
        if math.isnan(v):
            assert text == "NaN"
            continue
        assert float(text) == v and "E" not in text and "." in text
        assert Decimal(text) == Decimal(repr(v))


def test_a_feed_without_the_measure_stops_the_job(spark):
    lines = spark.createDataFrame([(1, "a", 1, "Station Name,Air Temperature"), (2, "b", 1, "Station Name,Humidity")], L.LINE_SCHEMA)
    L.require_measure(lines.where("feed = 'a'"))
    with pytest.raises(ValueError, match="feed b"):
        L.require_measure(lines)


def test_a_merge_does_not_hide_a_later_micro_batch(spark, scratch):
    def state(value: float, line: int):
        rows = readings_df(spark, [reading("A", "12/31/2016 01:00:00 AM", value, "A201612310100", line)])
        return merge.summary_state(sq.number_sequence(rows, "line_no"))

    table = f"{scratch}/table"
    summary_table.build(spark, table, state(5.0, 1))
    summary_table.merge_late(spark, table, state(7.0, 2))
    assert summary_table.merge_batch(spark, table, 0, state(9.0, 3)) == 3
    assert summary_table.merge_batch(spark, table, 0, state(11.0, 4)) is None
    assert summary_table.read_summary(spark, table).first()["max_temp"] == 9.0
