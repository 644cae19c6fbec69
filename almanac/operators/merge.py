"""Mergeable summary state, for late data and upserts.

A summary row cannot absorb new readings by itself: to know whether a late
reading becomes First or Last it must know the order key of the current
boundary rows.  The *state* of a station-day therefore keeps, beside the
four values, the count and the two boundary keys.  States combine
associatively (least, greatest, and the value of the smaller key), so a
summary table can be brought up to date from only the affected station-days'
late rows, without rereading the main load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.operators import prepare
from almanac.operators import sequence as sq
from almanac.operators.summary import SUMMARY_KEYS, boundary, by_source, over_sources

STATE_COLUMNS = ("n", "lo", "hi", "first_k", "first_v", "last_k", "last_v")
_KEY = f"struct<at: struct<t: bigint, source: string>, within: {sq.KEY_TYPE}>"
STATE_SCHEMA = (
    f"{C.STATION} string, {C.DATE} string, n bigint, lo double, hi double, first_k {_KEY}, first_v double, last_k {_KEY}, last_v double"
)
VALUE_COLUMNS = ("min_temp", "max_temp", "first_temp", "last_temp")


def summary_state(rows: DataFrame, measure: str = C.DEFAULT_MEASURE) -> DataFrame:
    """Per station-day state of placed rows (station, timestamp, ID, measure).

    A boundary key holds the time, the source and the key within that source,
    so states of any inputs can be compared.
    """
    parsed = prepare.parse_times(rows.select(C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID, measure, *sq.PLACE))
    t, (_, seq) = F.col(C.TIME_24H), sq.place(parsed)
    within = (F.min(sq.first_key(t, seq)).alias("first_in"), F.min(sq.last_key(t, seq)).alias("last_in"), F.count("*").alias("n"))
    days = by_source(parsed, SUMMARY_KEYS, {"v": F.col(measure)}, t, within)
    keyed = lambda end, sign: F.when(F.col(f"{end}_t").isNotNull(), F.struct(boundary(f"{end}_t", sign).alias("at"), F.col(f"{end}_in").alias("within")))
    lo, hi, first, last = over_sources("v", ["lo", "hi", "first_v", "last_v"])
    first_k, last_k = F.min(keyed("first", 1)).alias("first_k"), F.min(keyed("last", -1)).alias("last_k")
    return days.groupBy(*SUMMARY_KEYS).agg(F.sum("n").alias("n"), lo, hi, first_k, first, last_k, last)


def _pick(ka: Column, va: Column, kb: Column, vb: Column) -> Column:
    """Value of the smaller key; a null key never wins."""
    return F.when(kb.isNull(), va).when(ka.isNull(), vb).when(kb < ka, vb).otherwise(va)


def combine(a: DataFrame, b: DataFrame, how: str = "full") -> DataFrame:
    """Merge two state tables on (station, Date); a missing side is neutral.

    Station and Date compare null-safely, since a null station is a group.
    """
    l, r = a.alias("a"), b.alias("b")
    cond = F.col(f"a.{C.STATION}").eqNullSafe(F.col(f"b.{C.STATION}")) & F.col(f"a.{C.DATE}").eqNullSafe(
        F.col(f"b.{C.DATE}")
    )
    ja = {c: F.col(f"a.{c}") for c in STATE_COLUMNS}
    jb = {c: F.col(f"b.{c}") for c in STATE_COLUMNS}
    return l.join(r, cond, how).select(
        F.coalesce(F.col(f"a.{C.STATION}"), F.col(f"b.{C.STATION}")).alias(C.STATION),
        F.coalesce(F.col(f"a.{C.DATE}"), F.col(f"b.{C.DATE}")).alias(C.DATE),
        (F.coalesce(ja["n"], F.lit(0)) + F.coalesce(jb["n"], F.lit(0))).alias("n"),
        F.least(ja["lo"], jb["lo"]).alias("lo"),
        F.greatest(ja["hi"], jb["hi"]).alias("hi"),
        F.least(ja["first_k"], jb["first_k"]).alias("first_k"),
        _pick(ja["first_k"], ja["first_v"], jb["first_k"], jb["first_v"]).alias("first_v"),
        F.least(ja["last_k"], jb["last_k"]).alias("last_k"),
        _pick(ja["last_k"], ja["last_v"], jb["last_k"], jb["last_v"]).alias("last_v"),
    )


def state_to_summary(state: DataFrame, label: str = "temp") -> DataFrame:
    return state.select(
        C.STATION,
        C.DATE,
        F.col("lo").alias(f"min_{label}"),
        F.col("hi").alias(f"max_{label}"),
        F.col("first_v").alias(f"first_{label}"),
        F.col("last_v").alias(f"last_{label}"),
    )
