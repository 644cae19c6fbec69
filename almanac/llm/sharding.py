"""Shards of bounded size by extendible hashing.

Documents are hashed, and a shard is a prefix of hash bits.  The directory
starts with as many bits as the total size calls for; only shards over the limit
take another bit, until each fits.  Sizes are first summed up by a longer prefix,
so that splitting reads a small table, never the documents again.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.shared import ROW_KEY, packed, stored

#: Bits that one pass over the cell sizes can add to a shard's prefix.
STEP = 8


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """``docs`` with ``shard`` (its hash bits as text), and the document's ``n_bytes``.

    The texts of a shard take at most ``limit`` bytes.  A text longer than that
    has a shard of its own, ``big-`` and its hash.  Equal rows have equal hashes;
    where these alone exceed the limit, each task numbers its own and deals as many
    as surely fit to a part of its own, ``bits-task-part``.  Null texts take no bytes.
    Columns ``shard`` and ``n_bytes`` of the input are replaced.
    """
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    rows = packed(docs).select("row", *ROW_KEY, size.alias("bytes"), F.lpad(F.bin("row_key1"), 64, "0").alias("bits"))
    sizes = rows.where(F.col("bytes") <= limit).groupBy("bits").agg(F.sum("bytes").alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, ceil(log2(max(1, total / limit))))
    directory, open_cells = None, sizes
    while True:
        cell = min(64, depth + STEP)
        cells = stored(open_cells.groupBy(F.substring("bits", 1, cell).alias("cell")).agg(F.sum("bytes").alias("bytes")), "cells")
        prefixes = F.explode(F.sequence(F.lit(depth), F.lit(cell)))
        at = cells.select("cell", "bytes", prefixes.alias("depth")).withColumn("shard", F.expr("substring(cell, 1, depth)"))
        fits = at.groupBy("depth", "shard").agg(F.sum("bytes").alias("bytes")).where((F.col("bytes") <= limit) | (F.col("depth") == 64))
        chosen = at.drop("bytes").join(fits, ["depth", "shard"]).groupBy("cell")
        chosen = stored(chosen.agg(F.min_by("shard", "depth").alias("shard"), F.min_by("bytes", "depth").alias("shard_bytes")), "shards")
        directory = chosen if directory is None else directory.unionByName(chosen)
        left = cells.join(chosen, "cell", "left_anti")
        if left.isEmpty():
            break
        open_cells = sizes.join(left.select("cell"), F.substring("bits", 1, cell) == F.col("cell"), "left_semi")
        depth = cell
    lengths = [r[0] for r in directory.select(F.length("cell")).distinct().collect()]
    found = rows.where(F.col("bytes") <= limit)
    parts = []
    for length in lengths:
        own = directory.where(F.length("cell") == length)
        parts.append(found.join(own, F.substring("bits", 1, length) == F.col("cell")))
    named = rows.where(F.col("bytes") > limit).select("row", "bytes", F.concat(F.lit("big-"), "bits").alias("name"))
    for each in parts:
        named = named.unionByName(each.where(F.col("shard_bytes") <= limit).select("row", "bytes", F.col("shard").alias("name")))
        full = each.where(F.col("shard_bytes") > limit).withColumn("task", F.spark_partition_id())
        number = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row_key2")) - 1
        part = F.floor(number / F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1))))
        named = named.unionByName(full.select("row", "bytes", F.concat_ws("-", "shard", "task", part).alias("name")))
    own = [c for c in docs.columns if c not in ("shard", "n_bytes")]
    return named.select(*(F.col("row")[c].alias(c) for c in own), F.col("name").alias("shard"), F.col("bytes").alias("n_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder ``shard=...`` under ``path`` for each shard, written by one task each."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
