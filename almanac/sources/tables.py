"""Readings tables stored as Parquet.

``readings`` holds typed rows as loaded from headed CSV files, with the file
name and line each came from.  ``late_readings`` holds rows that arrived
after the main load, with an arrival number.  ``reading_lines`` holds raw CSV
text, one line per row, grouped into feeds.  ``logger_readings`` holds rows as
the stations' loggers export them, not yet checked.  ``station_sites`` registers
where stations stand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from almanac.session import new_work_dir


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under ``root``; later ``select``s prune the columns read."""
    return spark.read.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "late_readings")


def logger_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logger_readings")


def station_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_sites")


def reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_lines")


def kept(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the session's work folder and read back, for results that several steps need."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
