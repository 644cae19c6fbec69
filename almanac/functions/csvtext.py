"""CSV line text as Spark expressions.

Lines arrive without their line break.  A field ends at a comma outside
double quotes; enclosing quotes are removed and doubled inner quotes become
one.  Splitting is a single regular expression evaluated in the JVM, so a
line never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it, read from the left; a quote that is never
# closed takes the rest of the line into its field.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = _col(line)
    # Comparing the end takes a fraction of the time of a pattern, which is tried at each character.
    return F.when(F.endswith(c, F.lit("\r")), F.left(c, F.length(c) - 1)).otherwise(c)


def is_blank(line: Column | str) -> Column:
    """True for an empty or whitespace-only line (after the CR is dropped)."""
    return _col(line).rlike(r"^\s*$")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes; a doubled quote inside becomes one."""
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        F.replace(field, F.lit('"'), F.lit(""))
    )


def split_fields(line: Column | str) -> Column:
    """``array<string>`` of the line's fields, quotes removed, empties kept.

    Most lines hold no double quote; they take a plain split on commas, and
    only quoted lines pay for the quote-aware pattern.
    """
    c = _col(line)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD), F.lit(1)), unquote)
    return F.when(F.instr(c, '"') == 0, F.split(c, ",", -1)).otherwise(quoted)


def number_text(value: Column) -> Column:
    """A double as CSV text: shortest exact decimal, ``.0`` on whole numbers.

    Null stays null (a CSV writer prints it empty), NaN prints ``NaN``.
    Spark's double-to-string cast is already the shortest round-tripping form;
    for very large or small magnitudes it has an exponent (``-1.25E-4``), and
    the decimal point is then moved within its digits.
    """
    s = value.cast("string")
    part = lambda k: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", k)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0\z", ""))
    power = part(4).try_cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(part(1), F.left(whole, power + 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~s.contains("E"), s).when(power < 0, small).otherwise(large)
