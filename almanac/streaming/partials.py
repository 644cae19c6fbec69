"""Partial summary aggregates kept in streaming state.

A partial is ``(n, lo, hi, first_t, first_s, first_v, last_t, last_s,
last_v)``: the row count, min and max (null and NaN skipped), and the
boundary rows' time, sequence and value.  ``first`` is the smallest time,
then smallest sequence; ``last`` the largest time, then smallest sequence.
Values may be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

STATE_SCHEMA = (
    "n long, lo double, hi double, first_t long, first_s long, first_v double, last_t long, last_s long, last_v double"
)
FIELDS = tuple(field.split()[0] for field in STATE_SCHEMA.split(", "))
#: A partial is made for each of these.
KEYS = ["day_key", "batch", "station_name", "Date"]
SCHEMA = "day_key string, batch long, station_name string, Date string, " + STATE_SCHEMA
_KEEP_NULLS = pc.ScalarAggregateOptions(skip_nulls=False)


def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partials of the rows of each record batch, for ``mapInArrow``.

    Rows have ``KEYS``, a value ``v``, and time ``t``, sequence ``s`` and value
    ``end``, which are null in rows without a time, as these are no boundary.
    A day's rows mostly stand together, so this leaves few rows for each.
    """
    order = [(key, "ascending") for key in KEYS]
    boundary = [(c, "first", _KEEP_NULLS) for c in ("t", "s", "end")]
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        # Rows without a time come last in both orders.
        upward, downward = (rows.sort_by([("t", way), ("s", "ascending")]).group_by(KEYS, use_threads=False) for way in ("ascending", "descending"))
        first = upward.aggregate([([], "count_all"), ("v", "min"), ("v", "max"), *boundary]).sort_by(order)
        last = downward.aggregate(boundary).sort_by(order)
        ends = ("t_first", "s_first", "end_first")
        values = [first[c] for c in ("count_all", "v_min", "v_max", *ends)] + [last[c] for c in ends]
        yield from pa.table([*(first[key] for key in KEYS), *values], names=[*KEYS, *FIELDS]).to_batches()


def _least(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return min(a, b)


def _greatest(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def combine(a: tuple, b: tuple) -> tuple:
    """Merge two partials; the result is the partial of both row sets."""
    n = (a[0] or 0) + (b[0] or 0)
    lo, hi = _least(a[1], b[1]), _greatest(a[2], b[2])
    fa, fb = a[3:6], b[3:6]
    if fb[0] is None:
        first = fa
    elif fa[0] is None:
        first = fb
    else:
        first = fb if (fb[0], fb[1]) < (fa[0], fa[1]) else fa
    la, lb = a[6:9], b[6:9]
    if lb[0] is None:
        last = la
    elif la[0] is None:
        last = lb
    else:
        last = lb if (-lb[0], lb[1]) < (-la[0], la[1]) else la
    return (n, lo, hi, *first, *last)


def summary_values(p: tuple) -> tuple:
    """(min, max, first, last) of a partial."""
    return (p[1], p[2], p[5], p[8])
