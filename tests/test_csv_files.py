"""A folder of CSV files to its daily summary.  The rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from almanac.plans import jobs


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_files_bind_by_their_own_header(spark, scratch):
    write(
        scratch,
        "b.csv",
        "Station Name,Measurement Timestamp,Air Temperature,Measurement ID\n"
        '"Pier, North",01/02/2017 01:00:00 AM,1.5,"Pier, North201701020100"\r\n'
        "\n  \n"
        '"Pier, North",01/02/2017 02:00:00 AM,ERR,"Pier, North201701020200"\n'
        "cut short,01/02/2017\n",
    )
    write(
        scratch,
        "a.csv",
        "Measurement ID,Air Temperature,Extra,Station Name,Measurement Timestamp\r\n"
        '"Pier, North201701020100",7,x,"Pier, North",01/02/2017 01:00:00 AM\n'
        "Île201701022400,-3,,Île,01/02/2017 12:00:00 AM",
    )
    rows = {tuple(r) for r in jobs.csv_files_summary(spark, scratch).collect()}
    assert rows == {("Pier, North", "01/02/2017", 1.5, 7.0, 7.0, None), ("Île", "01/02/2017", -3.0, -3.0, -3.0, -3.0)}


def test_lines_keep_their_order_when_files_are_split(spark, scratch):
    lines = [f"S,01/02/2017 01:00:00 AM,{k},S201701020100" for k in range(2000)]
    write(scratch, "a.csv", "\n".join(["Station Name,Measurement Timestamp,Air Temperature,Measurement ID", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = [tuple(r) for r in jobs.csv_files_summary(spark, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [("S", "01/02/2017", 0.0, 1999.0, 0.0, 0.0)]


def test_missing_measure_stops_the_job(spark, scratch):
    write(scratch, "a.csv", "Station Name,Measurement Timestamp,Measurement ID\nS,01/02/2017 01:00:00 AM,S201701020100\n")
    with pytest.raises(ValueError, match="Air Temperature"):
        jobs.csv_files_summary(spark, scratch)
