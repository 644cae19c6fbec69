"""Places of rows in the input, which break ties between equal times of day.

When two readings of a station-day share the extreme time of day, the one that
came first in the input wins.  Two columns say where a row came from: ``_source``,
a text that orders whole inputs (a file's name, for instance), and ``_seq``, a
whole number within that source (a line or arrival number).

Summaries first reduce each source by itself.  Time and number then fit one
decimal key, so that this step stays a hash aggregate that combines rows before
they are shuffled.  Only the few rows left, one for each source of a day, are
compared by the source's text.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import columns as C

SOURCE = "_source"
SEQ = "_seq"
PLACE = (SOURCE, SEQ)
#: Farther apart than any two 64-bit sequence numbers.
STRIDE = Decimal(2**64)
#: What Spark makes of a time times ``STRIDE`` plus a number.
KEY_TYPE = "decimal(28,0)"


def number_sequence(df: DataFrame, col: str, origin: int = 0) -> DataFrame:
    """Rows of one source, placed by a whole-number column (line id, arrival number).

    Rows of a lower ``origin`` (0 to 9) win ties against those of a higher one.
    """
    return df.withColumn(SOURCE, F.lit(str(origin))).withColumn(SEQ, F.col(col).cast("long"))


def file_line_sequence(df: DataFrame, file_col: str = C.SOURCE_FILE, line_col: str = C.LINE_NO, origin: int = 0) -> DataFrame:
    """Rows placed by file name, then line; both columns are replaced by their place."""
    source = F.concat(F.lit(str(origin)), F.coalesce(F.col(file_col).cast("string"), F.lit("")))
    return df.withColumn(SOURCE, source).withColumn(SEQ, F.col(line_col).cast("long")).drop(file_col, line_col)


def place(df: DataFrame) -> tuple[Column, Column | None]:
    """``(source, number)`` of a frame's rows; without these columns all rows are one source without order."""
    return F.col(SOURCE) if SOURCE in df.columns else F.lit(""), F.col(SEQ) if SEQ in df.columns else None


def _key(t: Column, seq: Column | None) -> Column:
    return t if seq is None else t.cast("decimal(6,0)") * F.lit(STRIDE) + F.coalesce(seq, F.lit(0)).cast("decimal(20,0)")


def first_key(t: Column, seq: Column | None) -> Column:
    """Order key within a source whose minimum is the earliest time, then the lowest number; null without a time."""
    return _key(t, seq)


def last_key(t: Column, seq: Column | None) -> Column:
    """Order key within a source whose minimum is the latest time, then the lowest number; null without a time."""
    return _key(-t, seq)
