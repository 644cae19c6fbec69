"""Ranked search for texts by the Best Position Algorithm.

A document's score for an item adds up the impacts of the item's terms in it.
For each block of documents, every term has a list of them by falling impact.
A search reads its terms' lists side by side and looks up each new document's
impact in all of them directly.  That also shows the places where the document
stands in the other lists; up to a list's best position, every place has been
seen.  A document not seen yet can't exceed the sum of the impacts after the best
positions, so the search of a block ends once this falls below the worst of the
leaders so far, those of earlier blocks included.  It goes on while they are
equal, as an equal score may still win by its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.leaders import Leaders, ranked
from almanac.llm.shared import stored
from almanac.llm.words import BREAKS, chunks, distinct, words

#: Bytes of items that are searched for together; larger tables go in several rounds.
ITEM_BYTES = 1 << 21
#: Impacts that a task looks up directly: terms of all items times documents of a block.
CELLS = 1 << 24
#: Places read from each list at first; every further step reads twice as many.
STRIDE = 16


class Items(NamedTuple):
    """Items to search for: the terms of all, and for each item where its terms stand there and how often it has them."""

    rows: pa.Table
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def read_items(rows: pa.Table) -> Items:
    found = words(rows.column("text").combine_chunks(), lower=True, breaks=BREAKS)
    vocabulary = distinct(found.hashes)
    own = [np.unique(found.hashes[a:b], return_counts=True) for a, b in zip(found.first, found.first[1:])]
    return Items(rows, vocabulary, [np.searchsorted(vocabulary, x) for x, _ in own], [n for _, n in own])


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = len(vocabulary)
    for batch in chunks(batches, "text"):
        found = words(batch.column("text"), lower=True, breaks=BREAKS)
        at = np.minimum(np.searchsorted(vocabulary, found.hashes), size - 1)
        known = vocabulary[at] == found.hashes
        keys, count = np.unique(found.doc[known] * size + at[known], return_counts=True)
        borders = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * size).astype(np.int32))
        lists = [pa.ListArray.from_arrays(borders, pa.array(x.astype(np.int32))) for x in (keys % size, count)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.first)), *lists], ["doc_id", "length", "terms", "counts"])


class Block:
    """Impact lists of one block of documents: ``docs`` by term, then falling impact; ``first`` is where each term's begin."""

    def __init__(self, rows: pa.Table, size: int, documents: int, total: int):
        length = rows.column("length").to_numpy()
        norm = 100 - 25 + (25 * length * documents) // total
        lists = rows.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(length)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy(), rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        impact = (1_000_000_000 * count) // (1000 * count + 12 * norm[doc])
        order = np.lexsort((-impact, term))
        self.ids = rows.column("doc_id").to_numpy()
        self.docs, self.impacts = np.append(doc[order], len(length)), np.append(impact[order], 0)
        self.first = np.searchsorted(term[order], np.arange(size + 1))
        self.direct = np.zeros((size, len(length)), np.int32)
        self.direct[term, doc] = impact

    def search(self, terms: np.ndarray, weights: np.ndarray, leaders: Leaders, item: int) -> int:
        """Add the block's leaders for one item; returns how many documents were looked up."""
        first, end = self.first[terms], self.first[terms + 1]
        seen = np.zeros(len(self.ids) + 1, bool)
        best, at, stride = first.copy(), first, STRIDE
        lookups = 0
        while True:
            places = at[:, None] + np.arange(stride)
            new = distinct(self.docs[places[places < end[:, None]]])
            new = new[~seen[new]]
            seen[new] = True
            lookups += len(new)
            scores = weights @ self.direct[np.ix_(terms, new)].astype(np.int64)
            leaders.add(item, scores[scores > 0], self.ids[new[scores > 0]])
            at, stride = np.minimum(at + stride, end), 2 * stride
            moving = np.arange(len(best))
            while len(moving):
                ahead = np.minimum(best[moving, None] + np.arange(STRIDE), end[moving, None])
                unseen = ~seen[self.docs[ahead]] | (ahead == end[moving, None])
                best[moving] += np.where(unseen.any(axis=1), unseen.argmax(axis=1), STRIDE)
                moving = moving[~unseen.any(axis=1)]
            beyond = np.where(best < end, self.impacts[best], 0)
            if (at == end).all() or weights @ beyond < leaders.least(item):
                return lookups


def _search(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, documents: int, total: int, best: int, room: int) -> Iterator[pa.RecordBatch]:
    size = len(items.vocabulary)
    leaders, waiting = Leaders(len(items.terms), best), []

    def close() -> None:
        block = Block(pa.Table.from_batches(waiting), size, documents, total)
        for item, (terms, times) in enumerate(zip(items.terms, items.times)):
            if len(terms):
                block.search(terms, weights[terms] * times, leaders, item)
        waiting.clear()

    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, room - sum(x.num_rows for x in waiting))
            waiting.append(part)
            batch = batch.slice(part.num_rows)
            if sum(x.num_rows for x in waiting) == room:
                close()
    if waiting:
        close()
    item, doc, score = leaders.taken()
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])


def _found(docs: DataFrame, items: Items, best: int) -> DataFrame:
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(items._replace(rows=None))
    index = docs.mapInArrow(lambda x: _postings(x, sent.value.vocabulary), "doc_id long, length long, terms array<int>, counts array<int>")
    index = stored(index.where("length > 0"), "postings")
    documents, total = index.agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(items.vocabulary), np.int64)
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    room = max(1, min(CELLS // len(items.vocabulary), 1 << 15))
    rows = index.where(F.size("terms") > 0).mapInArrow(lambda x: _search(x, sent.value, weights, documents, total, best, room), "item long, doc_id long, score long")
    names = spark.createDataFrame(items.rows.select(["item_id"]).append_column("item", pa.array(range(items.rows.num_rows), pa.int64())))
    return stored(ranked(rows, "item", "doc_id", best).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "found")


def search(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents for each row of ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and any non-ASCII characters, A-Z
    in lower case.  Rare terms weigh more, and long documents need more of them.
    Only scores above 0 count; equal ones go to the smaller ``doc_id``.

    Null and blank texts have no terms and neither find nor are found.  Documents
    without ``doc_id`` are left out, and those that share one are ranked each.
    Equal items are one; items that share an ``item_id`` but not the text are
    searched for each.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("text is not null").distinct()
    rounds = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    found = docs.sparkSession.createDataFrame([], items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema)
    for k in range(rounds):
        part = read_items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).toArrow())
        if len(part.vocabulary):
            found = found.unionByName(_found(docs, part, best))
    return found
