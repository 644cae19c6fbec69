"""Collocations from a weighted de Bruijn graph of words.

An edge is a phrase of ``WORDS`` words that joins two overlapping shorter ones,
its weight the number of times it occurs.  Every word of the corpus opens one
edge, or a shorter end where its piece of text stops sooner.  Only these longest
phrases are counted over the corpus; the count of any shorter one is the flow
through its node, the edges and ends that begin with it.

A phrase can't be more frequent than the phrases in it, so edges also end where
they would get too rare.  To know where, passes before the last count pairs of
words, then triples of frequent pairs, by their hashes.  Frequent ones are marked
in a bit field of ``FIELD`` bits; two phrases that share a bit cost some work and
change no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.shared import stored
from almanac.llm.words import STEP, Words, chunks, joined, mix, words

WORDS = 4
#: Bits that mark frequent phrases: 16 MB, whatever the corpus.
FIELD = 1 << 27
#: Bits of a phrase's hash that a count by hash leaves out, so that it takes less space.
SHORTER = 24
#: Parts of a language that are ranked on their own before its best phrases meet.
PARTS = 64

_BYTES = np.arange(256)
#: Bytes that end a piece of text, and those that end a word.
PIECE_ENDS = np.isin(_BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
WORD_ENDS = PIECE_ENDS | np.isin(_BYTES, [0x20, 0x09])


def phrases(batch: pa.RecordBatch, size: int, frequent: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch with the longest phrase that each opens, ``size`` words at most: its length and hash.

    Phrases stay within a piece of text, and all shorter ones in them are marked as ``frequent``.
    """
    found = words(batch.column("text"), lower=True, breaks=WORD_ENDS)
    ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[found.data])])
    linked = np.zeros(len(found.doc), bool)
    linked[:-1] = (found.doc[1:] == found.doc[:-1]) & (ends[found.end[:-1]] == ends[found.start[1:]])
    length, name = np.ones(len(linked), np.int32), found.hashes ^ batch.column("tongue").to_numpy().view(np.uint64)[found.doc]
    for k in range(1, size):
        at = np.flatnonzero(length == k)
        at = at[linked[at + k - 1]]
        at = at[length[at + 1] >= k]
        longer = mix(name[at] * STEP + found.hashes[at + k])
        if k + 1 < size:
            slot = (longer >> np.uint64(SHORTER)) % np.uint64(FIELD)
            marked = (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, longer = at[marked], longer[marked]
        length[at], name[at] = k + 1, longer
    return found, length, name


def mark_frequent(docs: DataFrame, size: int, least: int, frequent: np.ndarray) -> None:
    """Mark the phrases of ``size`` words that occur ``least`` times in a language, given the shorter ones."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            _, length, name = phrases(batch, size, sent.value)
            yield pa.RecordBatch.from_arrays([pa.array((name[length == size] >> np.uint64(SHORTER)).view(np.int64))], ["name"])

    counts = docs.mapInArrow(run, "name long").groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    slot = F.col("name") % FIELD
    bits = counts.groupBy(F.floor(slot / 8).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(name % {FIELD} % 8 as int))")).alias("bits"))
    marked = bits.toArrow()
    frequent[marked.column("at").to_numpy()] |= marked.column("bits").to_numpy().astype(np.uint8)
    sent.unpersist()


def edges(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, n``: the longest phrase from every word of ``docs(lang, text)``, with its count."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("tongue", F.xxhash64("lang"))
    frequent = np.zeros(FIELD // 8, np.uint8)
    for size in range(2, WORDS):
        mark_frequent(rows, size, least, frequent)
    sent = rows.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found, length, name = phrases(batch, WORDS, sent.value)
            _, first, count = np.unique(name, return_index=True, return_counts=True)
            columns = [batch.column("lang").take(pa.array(found.doc[first])), joined(found, first, length[first]), pa.array(length[first]), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    opened = rows.mapInArrow(run, "lang string, phrase string, size int, n long")
    return opened.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def first_words(phrase: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def flows(edges: DataFrame, least: int) -> DataFrame:
    """Exact counts of all phrases up to an edge's length that occur ``least`` times or more.

    The phrase without words, with which all begin, has the number of a language's words.
    """
    nodes = edges.select("lang", "phrase", F.explode(F.sequence(F.lit(0), "size")).alias("size"), "n")
    nodes = nodes.select("lang", first_words("phrase", F.col("size")).alias("phrase"), "size", "n")
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def compacted(counts: DataFrame, share: int) -> DataFrame:
    """The phrases of two words or more, without nodes on paths that hardly branch.

    A node that passes ``share`` in a hundred of its flow to one phrase around it
    says nothing that this phrase doesn't, so it is merged into it.
    """
    size = F.col("size")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.array_join(F.slice("words", i, k), " "))))
    longer = counts.where("size > 2").withColumn("words", F.split("phrase", " "))
    around = longer.select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("through"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    through = F.coalesce(wide("through"), F.lit(0).cast("decimal(20,0)"))
    branching = through * 100 < wide("n") * share
    return counts.where("size > 1").join(around, ["lang", "phrase"], "left").where(branching).drop("through")


def collocations(docs: DataFrame, least: int = 30, share: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language of ``docs(lang, text)``, by how firmly they hold together.

    Words stand between blanks, with A-Z in lower case; phrases never cross
    punctuation or line ends.  A phrase of ``a`` occurrences, ``least`` or more,
    is cut in two where ``2,000,000 * a / (l + r)`` is lowest, ``l`` and ``r``
    being the occurrences of its parts; that is its ``score``.  Phrases that
    mostly occur in one longer phrase (see :func:`compacted`) are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the language's
    words.  Rows without ``lang`` form the language ``und``; null and blank texts
    have no words; repeated rows count each time; other columns are ignored.
    """
    counts = stored(flows(edges(docs, least), least), "phrase-counts")
    phrases = compacted(counts, share).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = cuts.withColumn("l_part", first_words("phrase", F.col("cut"))).withColumn("r_part", first_words("phrase", F.col("cut") - F.col("size")))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    order = "order by score desc, a desc, phrase"
    part_rank = F.expr(f"row_number() over (partition by lang, pmod(xxhash64(phrase), {PARTS}) {order})")
    leading = scored.withColumn("part_rank", part_rank).where(F.col("part_rank") <= best)
    ranked = leading.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})").cast("long")).where(F.col("rank") <= best)
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
