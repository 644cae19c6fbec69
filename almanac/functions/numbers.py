"""Number text: which strings are numbers, and lenient or strict casts.

A number is an optional sign, digits, an optional fraction and an optional
exponent, with no blanks.  ``NA``, ``n/a``, ``--``, ``nan`` or a blank are not
numbers.  Casting is done by Spark's own cast after the shape check, so it is
exact and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the text is a number; null stays null."""
    return _col(text).rlike(NUMBER_PATTERN)


def lenient_double(text: Column | str) -> Column:
    """The text as a double, or null when it is empty or not a number."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def lenient_long(text: Column | str) -> Column:
    """The text as a bigint when it is a sign and digits only, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def strict_double(text: Column | str, what: str = "value") -> Column:
    """The text as a double; null when empty; a task error when not a number."""
    t = _col(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("double"))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {what}: "), t)).cast("double"))
    )
