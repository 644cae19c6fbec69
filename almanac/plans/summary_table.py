"""A daily summary table maintained by merging late readings.

The table holds mergeable state (see :mod:`almanac.operators.merge`) in one folder
for each calendar day; dates that don't read as one share a folder.  A version of
the table is a manifest, a small text file that lists the folders it consists of.

A merge reads and rewrites only the days that the late rows touch, into new
folders, and then puts the next manifest in place with one rename.  Until then
readers see the old version, so a merge that fails midway changes nothing.  A
manifest names the micro-batch it merged, if there was one.  Folders of untouched
days stay as they are, and those of older versions are left to the owner.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.functions import timestamps as ts
from almanac.operators import merge
from almanac.sources.tables import kept

DAY = "day"
OTHER_DATES = "other"
# Version number, then the micro-batch merged by it.
_VERSION = re.compile(r"^v(\d+)(?:-batch(\d+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[tuple[int, int | None, str]]:
    """``(version, micro-batch, manifest name)`` of every committed version, oldest first."""
    fs, root, _ = _fs(spark, f"{table}/versions")
    if not fs.exists(root):
        return []
    found = [_VERSION.match(status.getPath().getName()) for status in fs.listStatus(root)]
    return sorted((int(m[1]), int(m[2]) if m[2] else None, m[0]) for m in found if m)


def day_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each day in the current version, below ``table``."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version of summary table {table}")
    lines = spark.read.text(f"{table}/versions/{versions[-1][2]}").collect()
    return dict(r["value"].split("\t") for r in lines if r["value"])


def _write_manifest(spark: SparkSession, table: str, folders: dict[str, str], batch_id: int | None) -> int:
    """Put the next version in place; fails if another writer was faster."""
    versions = committed_versions(spark, table)
    number = (versions[-1][0] if versions else 0) + 1
    name = f"v{number:06d}" + ("" if batch_id is None else f"-batch{batch_id}")
    fs, draft, jvm = _fs(spark, f"{table}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray("".join(f"{day}\t{folder}\n" for day, folder in sorted(folders.items())), "utf-8"))
    out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{table}/versions/{name}")
    fs.mkdirs(final.getParent())
    if fs.exists(final) or not fs.rename(draft, final):
        raise OSError(f"could not commit version {number} of summary table {table}")
    return number


def _with_day(state: DataFrame) -> DataFrame:
    return state.withColumn(DAY, F.coalesce(F.date_format(ts.calendar_date(C.DATE), "yyyy-MM-dd"), F.lit(OTHER_DATES)))


def _write_days(spark: SparkSession, table: str, state: DataFrame) -> dict[str, str]:
    """Write a state's rows, a folder a day, and return these folders by day."""
    written = f"days/{uuid.uuid4().hex}"
    # Adaptive execution puts small days together in a task and splits large ones.
    _with_day(state).hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{table}/{written}")
    fs, root, _ = _fs(spark, f"{table}/{written}")
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return {name.removeprefix(f"{DAY}="): f"{written}/{name}" for name in names}


def _read_days(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], merge.STATE_SCHEMA)
    return spark.read.schema(merge.STATE_SCHEMA).parquet(*(os.path.join(table, f) for f in folders))


def read_state(spark: SparkSession, table: str) -> DataFrame:
    return _read_days(spark, table, list(day_folders(spark, table).values()))


def build(spark: SparkSession, table: str, state: DataFrame) -> int:
    """Write the first version from the main load's state."""
    return _write_manifest(spark, table, _write_days(spark, table, state), None)


def merge_late(spark: SparkSession, table: str, late_state: DataFrame, batch_id: int | None = None) -> int:
    """Merge late rows' state by (station_name, Date), updating or inserting."""
    current, late = day_folders(spark, table), kept(late_state, "late_state")
    touched = {r[DAY] for r in _with_day(late).select(DAY).distinct().collect()}
    held = _read_days(spark, table, [folder for day, folder in current.items() if day in touched])
    return _write_manifest(spark, table, current | _write_days(spark, table, merge.combine(held, late, "full")), batch_id)


def merge_batch(spark: SparkSession, table: str, batch_id: int, late_state: DataFrame) -> int | None:
    """Merge one micro-batch's late state exactly once.

    A replayed micro-batch that a committed version already holds is skipped;
    merges made outside the stream don't count as micro-batches.
    """
    if any(batch == batch_id for _, batch, _ in committed_versions(spark, table)):
        return None
    return merge_late(spark, table, late_state, batch_id)


def read_summary(spark: SparkSession, table: str, label: str = "temp") -> DataFrame:
    return merge.state_to_summary(read_state(spark, table), label)
