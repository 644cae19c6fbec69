"""Every batch job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import math
import os

import duckdb
import pytest

from almanac.plans import jobs, reference_sql


def bag(rows):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v

    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def connect(folder):
    con = duckdb.connect()
    for t in ("readings", "late_readings", "logger_readings", "reading_lines", "station_sites"):
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return connect(sf001)


@pytest.fixture(scope="module")
def odd_root(data_root):
    """The small tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return connect(odd_root)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_equals_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    rel = duck.sql(reference_sql.reference_sql(name))
    assert df.columns == list(rel.columns)
    assert bag(df.collect()) == bag(rel.fetchall())


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_equals_reference_sql_on_odd_rows(spark, odd_root, duck_odd, name):
    df = getattr(jobs, name)(spark, odd_root)
    rel = duck_odd.sql(reference_sql.reference_sql(name))
    assert df.columns == list(rel.columns)
    assert bag(df.collect()) == bag(rel.fetchall())


def test_wide_summary_holds_the_daily_summary(spark, odd_root):
    wide = jobs.daily_summary_all_stations_wide(spark, odd_root).collect()
    assert len({r["Date"] for r in wide}) == len(wide)
    for row in wide:
        names = [s["station_name"] for s in row["stations"]]
        assert names == sorted(names, key=lambda x: (x is not None, (x or "").encode()))
    entries = [(s[0], r["Date"], *s[1:]) for r in wide for s in r["stations"]]
    assert bag(entries) == bag(jobs.daily_summary(spark, odd_root).collect())


def test_sorted_summary_order(spark, sf001):
    keys = [(r[1], r[0]) for r in jobs.sorted_summary(spark, sf001).select("station_name", "Date").collect()]
    enc = [tuple(("" if x is None else x).encode("utf-8") for x in k) for k in keys]
    assert enc == sorted(enc)
