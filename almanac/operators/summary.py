"""The daily summary: minimum, maximum, first and last value per station-day.

A station-day is ``(station_name, Date)`` where Date is the timestamp text
before its first space.  First and Last are the measure at the row with the
smallest and largest time of day; by default the time comes from the
measurement ID, so midnight (``2400``) is the last reading of its date.
Min and Max skip nulls and NaN; First and Last keep whatever value the
boundary row has.

Readings are reduced in two steps: first each station-day's readings of one
source (a file), combined before the shuffle so that a hot station never lands
whole in one task; then the few rows left for each station-day.  The plan is the
same for any number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators import prepare
from almanac.operators import sequence as sq

ID_ORDER = "id"
CLOCK_ORDER = "clock"
SUMMARY_KEYS = (C.STATION, C.DATE)


def label_for(measure: str, label: str | None = None) -> str:
    """Suffix of the summary column names, in snake case.

    The caller's label if given; ``temp`` for air temperature; else the
    measure's own column name.
    """
    if label:
        return C.snake(label)
    if measure == C.DEFAULT_MEASURE:
        return "temp"
    return C.snake(measure)


def header_label(measure: str, label: str | None = None) -> str:
    """Suffix of the CSV header names: ``Temp``, the header name, or the label."""
    if label:
        return label
    if measure == C.DEFAULT_MEASURE:
        return "Temp"
    return C.HEADER_OF.get(measure, measure)


def summary_columns(measure: str, label: str | None = None) -> list[str]:
    s = label_for(measure, label)
    return [f"min_{s}", f"max_{s}", f"first_{s}", f"last_{s}"]


def skip_nan(value: Column) -> Column:
    """The value with NaN turned into null, so min and max skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def extremes(value: Column, t: Column, seq: Column | None, names: list[str]) -> list[Column]:
    """The four summary aggregates of ``value`` ordered by ``t`` then ``seq``, within one source."""
    lo, hi, first, last = names
    return [
        F.min(skip_nan(value)).alias(lo),
        F.max(skip_nan(value)).alias(hi),
        F.min_by(value, sq.first_key(t, seq)).alias(first),
        F.min_by(value, sq.last_key(t, seq)).alias(last),
    ]


def by_source(parsed: DataFrame, keys: tuple[str, ...], values: dict[str, Column], t: Column, more: tuple[Column, ...] = ()) -> DataFrame:
    """One row for each group and source: the ``values``' aggregates, and the times of its first and last reading.

    Aggregates are named ``lo_<value>``, ``hi_<value>``, ``first_<value>`` and
    ``last_<value>``.  ``more`` adds aggregates of the caller.
    """
    source, seq = sq.place(parsed)
    aggregates = [F.min(t).alias("first_t"), F.max(t).alias("last_t"), *more]
    for name, value in values.items():
        aggregates += extremes(value, t, seq, [f"{kind}_{name}" for kind in ("lo", "hi", "first", "last")])
    return parsed.groupBy(*keys, source.alias(sq.SOURCE)).agg(*aggregates)


def boundary(t: str, sign: int) -> Column:
    """Order key across sources: the time ``t``, the latest first if ``sign`` is -1, then the source; null without a time."""
    return F.when(F.col(t).isNotNull(), F.struct((F.col(t) * sign).alias("t"), F.col(sq.SOURCE).alias("source")))


def over_sources(name: str, names: list[str], among: Column | None = None) -> list[Column]:
    """The aggregates of value ``name`` over all sources of :func:`by_source`, or ``among`` some."""
    own = lambda x: x if among is None else F.when(among, x)
    lo, hi, first, last = names
    return [
        F.min(own(F.col(f"lo_{name}"))).alias(lo),
        F.max(own(F.col(f"hi_{name}"))).alias(hi),
        F.min_by(f"first_{name}", own(boundary("first_t", 1))).alias(first),
        F.min_by(f"last_{name}", own(boundary("last_t", -1))).alias(last),
    ]


def summarize(
    parsed: DataFrame,
    measure: str = C.DEFAULT_MEASURE,
    label: str | None = None,
    keys: tuple[str, ...] = SUMMARY_KEYS,
) -> DataFrame:
    """The default query stage over parsed rows (station, Date, time_24h, measure).

    The columns ``_source`` and ``_seq``, when present, break ties between equal times.
    """
    days = by_source(parsed, keys, {"v": F.col(measure)}, F.col(C.TIME_24H))
    return days.groupBy(*keys).agg(*over_sources("v", summary_columns(measure, label)))


def daily_summary(
    readings: DataFrame,
    measure: str = C.DEFAULT_MEASURE,
    *,
    order: str = ID_ORDER,
    label: str | None = None,
    sequenced: bool = True,
) -> DataFrame:
    """Raw readings to one summary row per station-day.

    ``order="id"`` takes the time of day from the measurement ID (midnight
    last); ``order="clock"`` reads the text timestamp (midnight first).
    Ties between equal times go to the smallest ``(source_file, line_no)``
    when ``sequenced`` and the input has those columns.
    """
    prepare.check_measure(readings.columns, measure)
    keep = [c for c in (C.SOURCE_FILE, C.LINE_NO) if c in readings.columns] if sequenced else []
    projected = prepare.select_measure(readings, measure, keep=keep)
    if len(keep) == 2:
        projected = sq.file_line_sequence(projected)
    parser = prepare.parse_times if order == ID_ORDER else prepare.parse_clock_times
    return summarize(parser(projected), measure, label)


def sequenced_summary(rows: DataFrame, measure: str, order: str = ID_ORDER, label: str | None = None) -> DataFrame:
    """Summary of rows that already carry station, timestamp, ID, measure and their place."""
    parser = prepare.parse_times if order == ID_ORDER else prepare.parse_clock_times
    return summarize(parser(rows.select(C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID, measure, *sq.PLACE)), measure, label)


def min_max(summary: DataFrame, label: str = "temp") -> DataFrame:
    return summary.select(C.STATION, C.DATE, f"min_{label}", f"max_{label}")


def widest_ranges(min_max: DataFrame, k: int, label: str = "temp") -> DataFrame:
    """The ``k`` station-days with the widest range (max minus min).

    Days without a range (no usable value) are left out; equal ranges go to
    the earlier date text, then station.  ``orderBy().limit()`` runs as a
    per-task top-k followed by one small merge, never a full sort.
    """
    rng = f"range_{label}"
    return (
        min_max.withColumn(rng, F.col(f"max_{label}") - F.col(f"min_{label}"))
        .where(F.col(rng).isNotNull())
        .orderBy(F.col(rng).desc(), F.col(C.DATE).asc_nulls_first(), F.col(C.STATION).asc_nulls_first())
        .limit(k)
    )


def sort_by_date_text(summary: DataFrame) -> DataFrame:
    """Date text ascending, then station, both by code point; nulls first."""
    return summary.orderBy(F.col(C.DATE).asc_nulls_first(), F.col(C.STATION).asc_nulls_first())


def sort_by_calendar(summary: DataFrame) -> DataFrame:
    """Calendar date ascending, then station.

    Dates that do not read as ``MM/dd/yyyy`` (and nulls) come first, in text
    order.
    """
    cal = ts.calendar_date(C.DATE)
    return summary.orderBy(
        cal.isNotNull().asc(),
        F.when(cal.isNull(), F.col(C.DATE)).asc_nulls_first(),
        cal.asc(),
        F.col(C.STATION).asc_nulls_first(),
    )


def stations_side_by_side(summary: DataFrame) -> DataFrame:
    """One row per Date with every station's summary in a list, by station name, null first.

    A list has one entry per station of that date, never one per reading.
    """
    entry = F.struct(*[c for c in summary.columns if c != C.DATE])
    return summary.groupBy(C.DATE).agg(F.sort_array(F.collect_list(entry)).alias("stations"))


def union_summaries(parts: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Append summaries by column name, tagging each with its source.

    Rows of the same station-day are not merged.
    """
    tagged = [df.withColumn(source_col, F.lit(name)) for name, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def long_form(readings: DataFrame, measures: tuple[str, ...] = C.MEASURES) -> DataFrame:
    """Every measure's summary per station-day, one row per measure.

    All measures are aggregated in the same pass over the readings, then
    unpivoted with ``stack``, instead of one job per measure.  Expects the
    station, timestamp and ID columns and the rows' place.
    """
    parsed = prepare.parse_times(readings.select(C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID, *measures, *sq.PLACE))
    days = by_source(parsed, SUMMARY_KEYS, {str(i): F.col(m) for i, m in enumerate(measures)}, F.col(C.TIME_24H))
    aggs = []
    for i in range(len(measures)):
        aggs += over_sources(str(i), [f"_lo{i}", f"_hi{i}", f"_fi{i}", f"_la{i}"])
    wide = days.groupBy(*SUMMARY_KEYS).agg(*aggs)
    stack_args = ", ".join(f"'{m}', _lo{i}, _hi{i}, _fi{i}, _la{i}" for i, m in enumerate(measures))
    return wide.selectExpr(
        C.STATION, C.DATE, f"stack({len(measures)}, {stack_args}) as (measure, Min, Max, First, Last)"
    )
