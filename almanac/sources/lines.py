"""Headed CSV text held line by line, bound to columns by header name.

Each feed is one CSV upload: its line 1 is the header, the other non-blank
lines are data.  Feeds may order or extend their columns differently, so
fields are bound by each feed's own header.  Headers are one row per feed;
they are joined to the data lines by feed.  Adaptive execution sends them to
every task where they measure small, and otherwise splits a feed that holds a
large share of the lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import csvtext, numbers

LINE_SCHEMA = "line_id bigint, feed string, line_no int, line string"
HEADER = "csv_header"
FIELDS = "csv_fields"
POS_PREFIX = "_pos_"


def feed_headers(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feed: its header fields (line 1, CR dropped, unquoted), and columns to keep."""
    return lines.where(F.col("line_no") == 1).select(
        "feed", *keep, csvtext.split_fields(csvtext.strip_carriage_return("line")).alias(HEADER)
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty or blank, CR dropped."""
    return filled_lines(lines.where(F.col("line_no") != 1))


def filled_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not empty or blank, with their fields, CR dropped."""
    clean = csvtext.strip_carriage_return("line")
    return lines.where(~csvtext.is_blank(clean)).withColumn(FIELDS, csvtext.split_fields(clean))


def with_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their feed's header and fields, ``_well_formed`` flagged."""
    if headers is None:
        headers = feed_headers(lines)
    return join_headers(data_lines(lines), headers)


def join_headers(filled: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines with fields and their feed's header, ``_well_formed`` flagged."""
    joined = filled.join(header_positions(headers), on="feed", how="inner")
    return joined.withColumn("_well_formed", F.size(FIELDS) == F.size(HEADER))


def _position(header: Column, name: str) -> Column:
    """1-based position of ``name`` in a header, null when it is absent."""
    return F.nullif(F.array_position(header, F.lit(name)).cast("int"), F.lit(0))


def _text_at(pos: Column) -> Column:
    """The field at ``pos`` of a bound line; empty text and absent are null."""
    return F.nullif(F.element_at(F.col(FIELDS), pos), F.lit(""))


def header_positions(headers: DataFrame, names: tuple[str, ...] = C.STANDARD_HEADER) -> DataFrame:
    """Headers with each standard name's position, looked up once per feed.

    Binding a line then only indexes its field array, instead of searching
    the header for every column of every line.
    """
    return headers.select("*", *[_position(F.col(HEADER), h).alias(POS_PREFIX + C.snake(h)) for h in names])


def field(name: str) -> Column:
    """The text of header column ``name`` on a bound line; empty is null."""
    return _text_at(_position(F.col(HEADER), name))


def bind_text(bound: DataFrame, names: tuple[str, ...] = C.STANDARD_HEADER) -> DataFrame:
    """Well-formed lines with one text column per standard header name."""
    have = set(bound.columns)

    def text(h: str) -> Column:
        pos = POS_PREFIX + C.snake(h)
        return _text_at(F.col(pos)) if pos in have else field(h)

    place = [c for c in ("line_id", "feed", "line_no", "batch") if c in have]
    return bound.where("_well_formed").select(*place, *[text(h).alias(C.snake(h)) for h in names])


def typed(
    text_rows: DataFrame,
    overrides: Mapping[str, str] | None = None,
    names: tuple[str, ...] = C.STANDARD_HEADER,
    keep: tuple[str, ...] = ("line_id", "feed", "line_no"),
) -> DataFrame:
    """Type bound text columns by name: four text columns, the rest doubles.

    ``overrides`` maps column names to ``"bigint"`` (sign and digits only),
    ``"string"`` (text as found) or ``"double"``; others follow the rule.
    """
    overrides = dict(overrides or {})
    out = []
    for h in names:
        c = C.snake(h)
        kind = overrides.get(c, "string" if h in C.TEXT_HEADERS else "double")
        if kind == "string":
            out.append(F.col(c).alias(c))
        elif kind in ("bigint", "long", "int", "integer"):
            out.append(numbers.lenient_long(c).alias(c))
        else:
            out.append(numbers.lenient_double(c).alias(c))
    return text_rows.select(*[k for k in keep if k in text_rows.columns], *out)


def scan_lines(lines: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Raw lines to typed readings, one row per well-formed data line."""
    return typed(bind_text(with_headers(lines)), overrides)


def rejects(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read cleanly, with the reason.

    ``field_count`` when the line has another number of fields than its
    header; otherwise ``not_a_number`` when a non-empty field of any numeric
    header column (the extra ones included) is not a number.
    """
    text_names = F.array(*[F.lit(h) for h in C.TEXT_HEADERS])
    bad_number = F.exists(
        F.arrays_zip(F.col(HEADER).alias("h"), F.col(FIELDS).alias("f")),
        lambda x: ~F.array_contains(text_names, x["h"]) & (x["f"] != "") & ~numbers.is_number(x["f"]),
    )
    bound = with_headers(lines)
    reason = F.when(~F.col("_well_formed"), "field_count").when(bad_number, "not_a_number")
    return bound.select("line_id", "feed", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def measure_check(lines: DataFrame, measures: list[str]) -> DataFrame:
    """Per feed and requested name: is it a field of the feed's header?"""
    return (
        feed_headers(lines)
        .select("feed", HEADER, F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
        .select("feed", "measure", F.array_contains(HEADER, F.col("measure")).alias("known"))
    )


def unknown_measure_feeds(lines: DataFrame, measure: str) -> DataFrame:
    """Feeds whose header lacks ``measure``; empty when the run may start."""
    return measure_check(lines, [measure]).where(~F.col("known")).select("feed")


def require_measure(lines: DataFrame, measure: str = C.DEFAULT_MEASURE) -> None:
    """Stop before any data line is read when a feed's header lacks ``measure``."""
    header = C.HEADER_OF.get(measure, measure)
    feeds = [r["feed"] for r in unknown_measure_feeds(lines, header).limit(3).collect()]
    if feeds:
        raise ValueError(f"measure {header!r} is missing from the header of feed {', '.join(map(str, feeds))}")


def header_check(lines: DataFrame, standard: tuple[str, ...] = C.STANDARD_HEADER) -> DataFrame:
    """Per feed: field count, standard order, missing and extra names."""
    std = F.array(*[F.lit(h) for h in standard])
    h = F.col(HEADER)
    return feed_headers(lines).select(
        "feed",
        F.size(h).cast("int").alias("n_fields"),
        (h == std).alias("standard_order"),
        F.filter(std, lambda x: ~F.array_contains(h, x)).alias("missing"),
        F.filter(h, lambda x: ~F.array_contains(std, x)).alias("extra"),
    )
