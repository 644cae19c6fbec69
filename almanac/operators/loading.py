"""Adding readings to a table so that no reading time is loaded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.operators import bounds
from almanac.sources import lines as L

BLANK, MALFORMED, HELD, REPEATED, LOADED = CLASSES = ("blank", "malformed", "held", "repeated", "loaded")
TIME = (C.STATION, C.TIMESTAMP)


def same_time(a: str, b: str) -> Column:
    """Equal reading times of the frames aliased ``a`` and ``b``; null equals null."""
    return F.col(f"{a}.{C.STATION}").eqNullSafe(F.col(f"{b}.{C.STATION}")) & F.col(f"{a}.{C.TIMESTAMP}").eqNullSafe(F.col(f"{b}.{C.TIMESTAMP}"))


def classified_lines(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Every line but the headers with its ``class``, and its readings where it is well formed.

    The first class that fits counts: ``blank``; ``malformed``, with another
    number of fields than the feed's header; ``held``, if ``readings`` has its
    station and timestamp; ``repeated``, if a well-formed line with a smaller
    ``line_id`` has them; else ``loaded``.

    The lines' reading times are reduced to one row each before they meet the
    readings, so neither a frequent station nor missing names gather in one task.
    """
    clean = L.csvtext.strip_carriage_return("line")
    data = lines.where("line_no <> 1").withColumn(L.FIELDS, L.csvtext.split_fields(clean)).withColumn("_blank", L.csvtext.is_blank(clean))
    bound = data.join(L.header_positions(L.feed_headers(lines)), "feed", "left")
    bound = bound.withColumn("_sound", ~F.col("_blank") & F.coalesce(F.size(L.FIELDS) == F.size(L.HEADER), F.lit(False)))
    sound = L.typed(L.bind_text(bound.withColumn("_well_formed", F.col("_sound"))))
    times = sound.groupBy(*TIME).agg(F.min("line_id").alias("first"))
    held = times.alias("t").join(readings.select(*TIME).alias("r"), same_time("t", "r"), "left_semi").withColumn("held", F.lit(True))
    times = times.alias("t").join(held.alias("h"), same_time("t", "h"), "left").select("t.*", "h.held")
    kind = F.when(F.col("t.held"), HELD).when(F.col("s.line_id") > F.col("t.first"), REPEATED).otherwise(LOADED)
    sound = sound.alias("s").join(times.alias("t"), same_time("s", "t")).select("s.*", kind.alias("class"))
    unsound = bound.where(~F.col("_sound")).select("line_id", "feed", "line_no", "line", F.when(F.col("_blank"), BLANK).otherwise(MALFORMED).alias("class"))
    return sound.unionByName(unsound, allowMissingColumns=True)


def class_counts(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per feed: its lines without the header, in all and of each class."""
    counts = classified.groupBy("feed").agg(F.count("*").alias("n_lines"), *(F.count_if(F.col("class") == c).alias(c) for c in CLASSES))
    return lines.select("feed").distinct().join(counts, "feed", "left").na.fill(0)


def missing_readings(exports: DataFrame, readings: DataFrame) -> DataFrame:
    """The sound rows of ``exports`` that fill reading times which ``readings`` lacks, one each.

    Station and timestamp compare in lower case and without outer blanks; rows
    without them fill nothing.  Of several sound rows of a time the one with the
    smallest file name and line stands.
    """
    key = [F.lower(F.trim(F.col(c))).alias(f"_{c}") for c in TIME]
    sound = exports.where(~bounds.is_faulty()).select("*", *key).dropna(subset=[f"_{c}" for c in TIME])
    names = [f"_{c}" for c in TIME]
    new = sound.join(readings.select(*key), names, "left_anti")
    row = F.struct(C.SOURCE_FILE, C.LINE_NO, *(c for c in exports.columns if c not in (C.SOURCE_FILE, C.LINE_NO)))
    return new.groupBy(*names).agg(F.min(row).alias("row")).select(*(F.col("row")[c].alias(c) for c in exports.columns))
