"""Exact nearest vectors by inner product, without random access to their components.

For each block of vectors, every component has a sorted list.  All lists are read
at equal depth and from both ends, since a query's sign decides which end favours
it; one reading serves all queries.  What has been read of a vector gives bounds
for its score: a component still unread adds at most the value that its list has
come to, and at least the list's last one.  Vectors whose upper bound is below
the lower bound of the worst leader are out.  Once few can still qualify, their
final scores are computed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.leaders import Leaders, ranked
from almanac.llm.shared import stored

#: Vectors in a block, and queries that are answered together; more go in several rounds.
BLOCK, QUERIES = 4096, 1 << 14
#: A step reads this part of every list.  A query reads on while more than one vector in ``FEW`` can qualify.
STEPS, FEW = 4, 32
#: Queries whose bounds are kept at once.
TILE = 256
SCALE = 1024


def whole(vectors: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """A row of whole numbers for each vector, ``floor(SCALE * component)``."""
    flat = np.concatenate([x.flatten().to_numpy() for x in getattr(vectors, "chunks", [vectors])] or [np.empty(0)])
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, dims)


class Block:
    """Vectors with each component's list of them, in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.lists = np.take_along_axis(vectors, self.order, axis=0).astype(float)

    def search(self, own: np.ndarray, queries: np.ndarray, leaders: Leaders, first: int = 0) -> int:
        """Add the block's leaders for queries that ``leaders`` has from ``first`` on; returns how many scores were computed whole."""
        rows, dims = self.vectors.shape
        least, most = self.lists[0], self.lists[-1]
        # What has been read from the upper and the lower ends; the rest stands at the list's last value.
        top, bottom = np.tile(least, (rows, 1)), np.tile(most, (rows, 1))
        rising, falling = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        # Sums of floats are exact below 2**53.
        slack = 1e-9 * (np.abs(queries) @ np.maximum(np.abs(least), np.abs(most)))
        column, size, step, whole_scores = np.arange(dims), leaders.scores.shape[1], -(-rows // STEPS), 0
        reading = np.arange(len(queries))
        for start in range(0, rows, step):
            end = min(start + step, rows)
            for side, part in ((top, slice(rows - end, rows - start)), (bottom, slice(start, end))):
                side[self.order[part], column] = self.lists[part]
            high, low = np.maximum(top, self.lists[rows - end]), np.minimum(bottom, self.lists[end - 1])
            upper = rising[reading] @ high.T + falling[reading] @ low.T
            lower = rising[reading] @ top.T + falling[reading] @ bottom.T
            other = self.ids != own[reading, None]
            bound = leaders.scores[first + reading, -1].astype(float)
            if rows > size:
                bound = np.maximum(bound, np.partition(np.where(other, lower, -np.inf), -size, axis=1)[:, -size])
            open_ = other & (upper + 2 * slack[reading, None] >= bound[:, None])
            done = (open_.sum(axis=1) <= rows // FEW) | (end == rows)
            query, vector = np.nonzero(open_ & done[:, None])
            scores = np.einsum("ij,ij->i", self.vectors[vector], queries[reading[query]])
            whole_scores += len(scores)
            borders = np.searchsorted(query, np.arange(len(reading) + 1))
            for k in np.flatnonzero(np.diff(borders)):
                part = slice(borders[k], borders[k + 1])
                leaders.add(first + reading[k], scores[part], self.ids[vector[part]])
            reading = reading[~done]
            if not len(reading):
                break
        return whole_scores


def _search(batches: Iterator[pa.RecordBatch], own: np.ndarray, queries: np.ndarray, best: int, room: int) -> Iterator[pa.RecordBatch]:
    leaders, dims = Leaders(len(own), best), queries.shape[1]

    def close(rows: pa.Table) -> None:
        block = Block(rows.column("vec_id").to_numpy(), whole(rows.column("v"), dims))
        for at in range(0, len(own), TILE):
            block.search(own[at : at + TILE], queries[at : at + TILE], leaders, at)

    waiting = []
    for batch in batches:
        while batch.num_rows:
            waiting.append(batch.slice(0, room - sum(x.num_rows for x in waiting)))
            batch = batch.slice(waiting[-1].num_rows)
            if sum(x.num_rows for x in waiting) == room:
                close(pa.Table.from_batches(waiting))
                waiting = []
    if waiting:
        close(pa.Table.from_batches(waiting))
    query, vector, score = leaders.taken()
    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(vector), pa.array(score)], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``best`` of all other vectors by inner product.

    Both tables hold ``vec_id, embedding``.  Components count as whole numbers,
    ``floor(1024 * x)``, so scores are exact; equal ones go to the smaller
    ``vec_id``.  Rows with the query's own ``vec_id`` are not among its answers.

    Vectors that are null or empty, hold null or non-finite numbers or lack a
    ``vec_id`` take no part; vectors of different lengths don't meet.  Vectors
    that share a ``vec_id`` are answers each, and queries that do are one, the
    smallest.  Other columns are ignored.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = lambda x: x.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null and size(v) > 0").where(usable)
    asked = stored(sound(queries).groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for dims, n in asked.groupBy(F.size("v")).count().collect():
        rounds = -(-n // QUERIES)
        for k in range(rounds):
            part = asked.where((F.size("v") == dims) & (F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == k)).toArrow()
            sent = vectors.sparkSession.sparkContext.broadcast((part.column("vec_id").to_numpy(), whole(part.column("v"), dims)))
            rows = sound(vectors).where(F.size("v") == dims).mapInArrow(lambda x, sent=sent: _search(x, *sent.value, best, BLOCK), "query_id long, vec_id long, score long")
            found = found.unionByName(stored(ranked(rows, "query_id", "vec_id", best).select("query_id", "rank", "vec_id", "score"), "nearest"))
            sent.unpersist()
    return found
