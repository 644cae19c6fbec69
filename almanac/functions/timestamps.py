"""Date and time of day from text timestamps and measurement IDs.

Timestamps are local text such as ``12/31/2016 11:00:00 PM`` with no zone.
A measurement ID is the station name without spaces, then ``yyyyMMdd``, then
the 24-hour time ``kkmm`` in which midnight is written ``2400`` of the same
date.  Nothing is parsed into a zoned timestamp, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a clock timestamp: MM/dd/yyyy hh:mm:ss AM|PM.
CLOCK_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(ts: Column | str) -> Column:
    """Text before the first space (all of it if none; null if null)."""
    return F.get(F.split(_col(ts), " ", 2), 0)


def time_12h(ts: Column | str) -> Column:
    """Text after the first space; null when there is no space."""
    return F.get(F.split(_col(ts), " ", 2), 1)


def id_time_of_day(mid: Column | str) -> Column:
    """Last four ID characters as an integer (``2400`` for midnight).

    Null when the ID is null, shorter than four characters, or its last four
    characters are not all ASCII digits.
    """
    tail = F.right(_col(mid), F.lit(4))
    return F.when(tail.rlike("^[0-9]{4}\\z"), tail.try_cast("long"))


def station_day_key(mid: Column | str) -> Column:
    """The ID without its last four characters; null if shorter than four."""
    m = _col(mid)
    return F.when(F.length(m) >= 4, F.left(m, F.length(m) - 4))


def station_id(mid: Column | str) -> Column:
    """The ID without its date and time, its last twelve characters; null if nothing is left."""
    m = _col(mid)
    return F.when(F.length(m) > 12, F.left(m, F.length(m) - 12))


def id_date(mid: Column | str) -> Column:
    """The eight characters before the ID's time, when they are all digits."""
    m = _col(mid)
    d = F.substring(F.left(m, F.greatest(F.length(m) - 4, F.lit(0))), -8, 8)
    return F.when((F.length(m) >= 12) & d.rlike("^[0-9]{8}\\z"), d)


# 1-based start and length of each field in a text matching CLOCK_PATTERN,
# which fixes every field's width.
CLOCK_FIELDS = {"month": (1, 2), "day": (4, 2), "year": (7, 4), "hour": (12, 2), "minute": (15, 2), "second": (18, 2), "half": (21, 2)}


def _clock_fields(ts: Column | str) -> dict[str, Column]:
    """Fields of a clock timestamp; meaningful only where ``valid`` holds.

    One pattern test checks the shape; the fields are then fixed-position
    substrings, so each row runs one regular expression instead of eight.
    """
    t = _col(ts)
    part = {name: F.substring(t, start, length) for name, (start, length) in CLOCK_FIELDS.items()}
    hour12 = part["hour"].try_cast("int")
    hour24 = (hour12 % 12) + F.when(part["half"] == "PM", 12).otherwise(0)
    time = F.try_make_timestamp_ntz(
        part["year"].try_cast("int"),
        part["month"].try_cast("int"),
        part["day"].try_cast("int"),
        hour24,
        part["minute"].try_cast("int"),
        part["second"].try_cast("int"),
    )
    readable = t.rlike(CLOCK_PATTERN) & hour12.between(1, 12)
    return {**part, "hour24": hour24, "time": F.when(readable, time), "valid": readable & time.isNotNull()}


def clock_time(ts: Column | str) -> Column:
    """A readable clock timestamp as a time without zone, else null."""
    return _clock_fields(ts)["time"]


def hour_number(time: Column) -> Column:
    """The clock hour of a time without zone, counted from the start of 1970."""
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def hour_start(hours: str) -> Column:
    """The start of an hour counted from 1970, without a time zone; takes an SQL expression."""
    return F.expr(f"timestampadd(HOUR, {hours}, timestamp_ntz'1970-01-01 00:00:00')")


def clock_seconds(ts: Column | str) -> Column:
    """Seconds since the start of the day of a clock timestamp.

    12:00:00 AM is 0, the start of the day.  Null when the text does not
    read as ``MM/dd/yyyy hh:mm:ss AM|PM`` or names an impossible date/time.
    """
    f = _clock_fields(ts)
    secs = f["hour24"] * 3600 + f["minute"].try_cast("int") * 60 + f["second"].try_cast("int")
    return F.when(f["valid"], secs.cast("long"))


def clock_hhmm(ts: Column | str) -> Column:
    """24-hour ``hhmm`` of a clock timestamp, with 12:mm AM as ``2400 + mm``.

    This is the convention measurement IDs use, so the two can be compared.
    Seconds are ignored; null when the timestamp is unreadable.
    """
    f = _clock_fields(ts)
    hour = F.when(f["hour24"] == 0, 24).otherwise(f["hour24"])
    return F.when(f["valid"], (hour * 100 + f["minute"].try_cast("int")).cast("long"))


def clock_date(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a readable clock timestamp, else null."""
    f = _clock_fields(ts)
    return F.when(f["valid"], F.concat(f["year"], f["month"], f["day"]))


def calendar_date(date_txt: Column | str) -> Column:
    """A ``MM/dd/yyyy`` date text as a date; null when it does not read so."""
    d = _col(date_txt)
    m = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    return F.when(
        d.rlike(m),
        F.try_make_timestamp_ntz(
            F.regexp_extract(d, m, 3).try_cast("int"),
            F.regexp_extract(d, m, 1).try_cast("int"),
            F.regexp_extract(d, m, 2).try_cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).cast("date"),
    )
