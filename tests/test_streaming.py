"""Streams over small hand-built line files: release, flush, reopen, restart."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.operators import prepare
from almanac.streaming import partials

from .conftest import clock_text, measurement_id

HEADER = ",".join(C.STANDARD_HEADER)


def data_line(station, date, hour, temp):
    values = {
        "Station Name": station,
        "Measurement Timestamp": clock_text(date, hour),
        "Air Temperature": "" if temp is None else str(temp),
        "Measurement ID": measurement_id(station, date, hour),
    }
    return ",".join(values.get(h, "") for h in C.STANDARD_HEADER)


def land(folder, batches):
    """Write each batch of (feed, line) pairs as one file, in order."""
    os.makedirs(folder, exist_ok=True)
    line_id, line_no = 0, {}
    for b, batch in enumerate(batches, start=1):
        rows = []
        for feed, text in batch:
            line_id += 1
            line_no[feed] = line_no.get(feed, 0) + 1
            rows.append((line_id, feed, line_no[feed], text, b))
        pdf = pd.DataFrame(rows, columns=["line_id", "feed", "line_no", "line", "batch"]).astype(
            {"line_id": "int64", "line_no": "int32", "batch": "int64"}
        )
        path = os.path.join(folder, f"batch-{b:04d}.parquet")
        pdf.to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + b, 1_600_000_000 + b))


def day_lines(feed, station, date, hours, temp=lambda h: float(h)):
    return [(feed, data_line(station, date, h, temp(h))) for h in hours]


@pytest.fixture
def folders(scratch):
    return {k: os.path.join(scratch, k) for k in ("landing", "out", "ck", "out2", "ck2")}


def _land_more(folder, batches, start):
    line_id = sum(len(b) for b in batches[: start - 1])
    line_no = {"f1": line_id}
    for b in range(start, len(batches) + 1):
        rows = []
        for feed, text in batches[b - 1]:
            line_id += 1
            line_no[feed] += 1
            rows.append((line_id, feed, line_no[feed], text, b))
        pdf = pd.DataFrame(rows, columns=["line_id", "feed", "line_no", "line", "batch"]).astype(
            {"line_id": "int64", "line_no": "int32", "batch": "int64"}
        )
        path = os.path.join(folder, f"batch-{b:04d}.parquet")
        pdf.to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + b, 1_600_000_000 + b))


def counted(parsed):
    return parsed.groupBy(C.STATION, C.DATE).agg(F.count("*").alias("n"), F.sum(C.DEFAULT_MEASURE).alias("total"))


def upper_case(rows):
    return prepare.parse_times(rows).withColumn(C.STATION, F.upper(C.STATION))


def csv_file(folder, name, header, rows, at):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([",".join(header), *(",".join(r.get(h, "") for h in header) for r in rows)]) + "\n")
    os.utime(os.path.join(folder, name), (at, at))


def test_rows_of_a_day_are_put_together_before_the_state():
    # Made-up readings: two at the same time, one without a time, and a day with neither station nor time.
    big = (5 << 40) + 1
    rows = [
        ("k", 1, "Oak", "d", 4.0, 900, big + 2, 4.0), ("k", 1, "Oak", "d", None, 900, big, None), ("k", 1, "Oak", "d", 7.0, 100, big + 1, 7.0),
        ("k", 1, "Oak", "d", -3.0, None, None, None), ("k", 2, "Oak", "d", 1.0, 900, big + 3, 1.0), ("k", 1, None, "d", 2.0, None, None, None),
    ]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.float64()]
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*partials.KEYS, "v", "t", "s", "end"])
    found = [tuple(r.values()) for part in partials.of_rows(iter([batch])) for r in part.to_pylist()]
    assert found == [
        ("k", 1, "Oak", "d", 4, -3.0, 7.0, 100, big + 1, 7.0, 900, big, None),
        ("k", 1, None, "d", 1, 2.0, 2.0, None, None, None, None, None, None),
        ("k", 2, "Oak", "d", 1, 1.0, 1.0, 900, big + 3, 1.0, 900, big + 3, 1.0),
    ]
