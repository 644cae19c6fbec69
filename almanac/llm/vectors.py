"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector belongs to every filter it leans towards
by more than a set limit.  Directions are the products of two random codes, one for
each half of the dimensions, so a vector's filters are listed from the scores of
its halves instead of trying all; ``CODES`` independent rotations keep vectors
that one code serves badly from being missed.  The number of directions
follows the number of vectors, which keeps chance meetings in a filter few.

Vectors that share a filter are candidates.  Each first meets one hub of its
filters: vectors within half the limit's angle of one hub all link with each
other and are counted as a group.  Only vectors of different groups are then
compared as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.shared import components, stored

#: Rotations, and filters that a vector has in each of them on average.  Of pairs
#: with a cosine of 0.95 in 64 dimensions, 99 in 100 then share ten filters or more.
CODES, HITS = 5, 16
#: Directions of a half-code for the square root of the number of vectors.
SPREAD = 10
#: Most scores of half-codes that a task holds at once.
SCORES = 1 << 21


@lru_cache(maxsize=16)
def directions(dims: int, size: int, code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """A random rotation, ``size`` directions for each half, and the limit that gives ``HITS`` filters."""
    rng = np.random.default_rng([dims, size, code])
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    half = dims // 2
    codes = [rng.standard_normal((size, n)) for n in (half, dims - half)]
    one, two = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) / 2**0.5 for x in codes)
    trial = rng.standard_normal((200, dims))
    trial /= np.linalg.norm(trial, axis=1, keepdims=True)
    low, high = 0.0, 1.0
    first, second = trial[:, :half] @ one.T, np.sort(trial[:, half:] @ two.T, axis=1)
    for _ in range(20):
        limit = (low + high) / 2
        hits = sum(size * size - np.searchsorted(b, limit - a).sum() for a, b in zip(first, second)) / len(trial)
        low, high = (limit, high) if hits > HITS else (low, limit)
    return turn, one, two, low


def filters(vectors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(vector, filter)`` for every direction that a unit vector leans towards by the limit."""
    dims, found = vectors.shape[1], []
    for code in range(CODES):
        turn, one, two, limit = directions(dims, size, code)
        turned = vectors @ turn
        first, second = turned[:, : dims // 2] @ one.T, turned[:, dims // 2 :] @ two.T
        who, left = np.nonzero(first >= (limit - second.max(axis=1))[:, None])
        for part in np.array_split(np.arange(len(who)), len(who) * size // (1 << 22) + 1):
            row, right = np.nonzero(first[who[part], left[part]][:, None] + second[who[part]] >= limit)
            found.append((who[part][row], ((left[part][row] * size + right) * CODES + code) * 4096 + dims % 4096))
    return tuple(np.concatenate(x) for x in zip(*found))


def _filtered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    step = max(1, SCORES // size)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            ids, lists = part.column("id").to_numpy(), part.column("v")
            lengths = lists.value_lengths().to_numpy()
            for dims in np.unique(lengths):
                own = np.flatnonzero(lengths == dims)
                vectors = lists.take(pa.array(own)).flatten().to_numpy().reshape(len(own), dims)
                who, name = filters(vectors, size)
                yield pa.RecordBatch.from_arrays([pa.array(ids[own[who]]), pa.array(name.astype(np.int64))], ["id", "filter"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(c) for c in ("va", "vb"))
            starts = a.offsets.to_numpy()[:-1] - a.offsets[0].as_py()
            cosine = np.add.reduceat(a.flatten().to_numpy() * b.flatten().to_numpy(), starts)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(cosine)], ["a", "b", "cosine"])


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding)``.

    Vectors link when their cosine, in double precision, is ``least`` or more.
    ``component_id`` is the smallest ``vec_id`` reachable over links, ``kept``
    marks that vector.

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, and so do rows without ``vec_id`` (null component, kept) and
    vectors of different lengths.  Rows that share a ``vec_id`` are one vector
    with the links of each.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    rows = rows.where("id is not null and size(v) > 0").where(sound).where(largest > 0).select("id", F.transform("v", lambda x: x / largest).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    units = stored(rows.withColumn("norm", norm).select("id", F.transform("v", lambda x: x / F.col("norm")).alias("v")), "vectors")
    size = max(16, ceil(SPREAD * units.count() ** 0.5))
    entries = stored(units.mapInArrow(lambda x: _filtered(x, size), "id long, filter long"), "filters")

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(units.toDF("a", "va"), "a").join(units.toDF("b", "vb"), "b").where(F.size("va") == F.size("vb"))
        return both.select("a", "b", "va", "vb").mapInArrow(_cosines, "a long, b long, cosine double")

    hubs = entries.groupBy("filter").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = entries.join(hubs, "filter").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    near = compared(near).where(F.col("cosine") >= cos(acos(least) / 2) + 1e-9)
    groups = stored(near.groupBy("a").agg(F.min("b").alias("hub")).withColumnRenamed("a", "id"), "groups")

    own = entries.join(hubs.select("filter"), "filter").join(groups, "id", "left").select("filter", "id", F.coalesce("hub", "id").alias("hub"))
    other = own.toDF("filter", "b", "hub_b")
    pairs = own.toDF("filter", "a", "hub_a").join(other, "filter").where("a < b and hub_a <> hub_b").select("a", "b").distinct()
    pairs = stored(compared(pairs).where(F.col("cosine") >= least).select("a", "b").distinct(), "links")

    members = units.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("hub", "id").alias("hub"))
    sizes = members.groupBy("hub").agg((F.count("*") - 1).alias("inside"))
    across = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("across"))
    joined = components(pairs.unionByName(groups.select(F.col("id").alias("a"), F.col("hub").alias("b"))))
    links = members.join(sizes, "hub").join(across, "id", "left").join(joined, "id", "left")
    links = links.select(F.col("id").alias("vec_id"), (F.col("inside") + F.coalesce("across", F.lit(0))).alias("n_links"), "component")
    out = vectors.select(F.col("vec_id").cast("long")).join(links, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    kept = F.coalesce(component == F.col("vec_id"), F.lit(True))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), kept.alias("kept"))
