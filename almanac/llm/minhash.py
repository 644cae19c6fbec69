"""Near-duplicate documents by b-bit MinHash.

Every document becomes the set of its word shingles.  ``HASHES`` minima per
set form ``BANDS`` band keys; documents sharing a key are candidates.  Of each
minimum only ``BITS`` low bits are kept, packed into longs, and the share of
agreeing minima, corrected for chance agreement, estimates the similarity.
Candidates whose estimate could belong to a true pair are confirmed on their
full shingle sets, and confirmed links give the components.

Documents with equal sets are one class, represented by the smallest id.  In a
bucket of candidates each class is compared with one hub first, the member that
meets the most others.  Classes that this leaves outside the bucket's main
component are then compared with all classes around it, block by block.  So a
group of thousands of near copies is joined through its hubs, and only copies
too far from a hub cost a pass over their group.

A pair at the similarity limit shares no band with a chance of 5e-8 and is
turned away by the estimate with one of about 1e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.shared import components, stored
from almanac.llm.words import chunks, distinct, mix, runs, words

HASHES, BANDS, BITS = 128, 32, 4
ROWS = HASHES // BANDS
PACKED = HASHES * BITS // 64
#: Bytes of text in a block of strays and in a block of the classes they meet.
STRAY_BLOCK, CLASS_BLOCK = 1 << 18, 1 << 17
FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

SIGNATURE = "doc_id long, n_shingles long, set_key1 long, set_key2 long, packed array<long>, bands array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, one text after the other, and their borders.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    found = words(texts, lower=True)
    every = runs(found.hashes, size)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= size:
            sets.append(distinct(every[a : b - size + 1]))
        else:
            sets.append(runs(found.hashes[a:b], b - a)[: b - a])
    borders = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), borders


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        shingles, borders = shingle_sets(batch.column("text"), size)
        count = np.diff(borders)
        full = np.flatnonzero(count)
        minima = np.zeros((HASHES, batch.num_rows), np.uint32)
        keys = np.zeros((2, batch.num_rows), np.uint64)
        if len(full):
            start, short = borders[full], (shingles >> np.uint64(32)).astype(np.uint32)
            for k, factor in enumerate(FACTORS):
                minima[k, full] = np.minimum.reduceat(short * factor, start)
            keys[0, full] = np.add.reduceat(mix(shingles), start)
            keys[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), start)
        low = mix(minima.astype(np.uint64)) & np.uint64(2**BITS - 1)
        shifts = np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
        packed = (low.reshape(PACKED, 64 // BITS, -1) << shifts[None, :, None]).sum(axis=1, dtype=np.uint64)
        bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], batch.num_rows, axis=1)
        for row in range(ROWS):
            bands = mix(bands ^ minima[row::ROWS].astype(np.uint64)) + bands
        lists = lambda x: pa.ListArray.from_arrays(
            pa.array(np.arange(x.shape[1] + 1) * len(x), pa.int32()), pa.array(np.ascontiguousarray(x.T).ravel().view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count), *(pa.array(k.view(np.int64)) for k in keys), lists(packed), lists(bands)],
            ["doc_id", "n_shingles", "set_key1", "set_key2", "packed", "bands"],
        )


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, set keys, packed low bits and band keys of every document."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _signatures(batches, size), SIGNATURE)


def agreeing(left: str, right: str) -> Column:
    """How many minima agree in their kept bits, from two packed signatures."""
    ones = int("1".rjust(BITS, "0") * (64 // BITS), 2)
    differ = F.lit(0)
    for k in range(PACKED):
        x = F.col(left)[k].bitwiseXOR(F.col(right)[k])
        step = 1
        while step < BITS:
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
            step *= 2
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(ones)))
    return F.lit(HASHES) - differ


def least_agreeing(percent: int) -> int:
    """Fewest agreeing minima that a pair of this similarity shows, five deviations below its mean."""
    chance = 2.0**-BITS
    agree = percent / 100 + (1 - percent / 100) * chance
    return int(HASHES * agree - 5 * (HASHES * agree * (1 - agree)) ** 0.5)


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text_a"):
        sets = [shingle_sets(batch.column(c), size) for c in ("text_a", "text_b")]
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            x, y = (s[b[i] : b[i + 1]] for s, b in sets)
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(lambda x: _confirmed(x, size, percent), "a long, b long")


def _block_links(block: pa.Table, size: int, percent: int) -> pa.Table:
    """Links of a block's strays with its other texts, from counts of common shingles."""
    ids, parts = (block.column(c).to_numpy() for c in ("id", "part"))
    stray = block.column("stray").to_numpy(zero_copy_only=False)
    shingles, borders = shingle_sets(block.column("text").combine_chunks(), size)
    count = np.diff(borders)
    owner = np.repeat(np.arange(len(ids)), count)
    other = ~stray[owner]
    order = np.argsort(shingles[other])
    sorted_shingles, owner = shingles[other][order], owner[other][order]
    found = []
    for i in np.flatnonzero(stray):
        own = shingles[borders[i] : borders[i + 1]]
        low, high = (np.searchsorted(sorted_shingles, own, side) for side in ("left", "right"))
        many = high - low
        at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        common = np.bincount(owner[at], minlength=len(ids))
        linked = (100 * common >= percent * (count + count[i] - common)) & (parts != parts[i]) & ~stray
        found += [(min(ids[i], ids[k]), max(ids[i], ids[k])) for k in np.flatnonzero(linked)]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def stray_links(around: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the strays of each neighbourhood and all its classes of other components.

    ``around(main, id, part)`` lists the classes near the component ``main``;
    those with another ``part`` are its strays.  Both sides are cut into blocks
    of bounded text size, and each block of strays meets each block of classes.
    """
    sized = around.join(texts.select("id", F.octet_length("text").alias("bytes")), "id")
    stray = F.col("part") != F.col("main")
    sizes = sized.groupBy("main").agg(
        F.ceil(F.sum(F.when(stray, F.col("bytes"))) / STRAY_BLOCK).alias("rows"), F.ceil(F.sum("bytes") / CLASS_BLOCK).alias("columns")
    )
    sized = sized.join(sizes.where("rows > 0"), "main")
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    strays = sized.where(stray).select("main", "id", "part", block("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("stray"))
    classes = sized.select("main", "id", "part", every("rows").alias("row"), block("columns").alias("column"), F.lit(False).alias("stray"))
    blocks = strays.unionByName(classes).join(texts, "id")
    return blocks.groupBy("main", "row", "column").applyInArrow(lambda x: _block_links(x, size, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their
    sets of ``size``-word shingles, A-Z folded to a-z.  ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.

    Null and blank texts have no shingles and link with nothing.  A row without
    ``doc_id`` links with nothing, has a null component and is kept.  Rows that
    repeat a ``doc_id`` are one document of several texts: a link of any of them
    counts for all.  Other columns are ignored.
    """
    marks = stored(signatures(docs, size), "signatures")
    sets = marks.where("doc_id is not null and n_shingles > 0")
    key = ["set_key1", "set_key2", "n_shingles"]
    classes = sets.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("packed").alias("packed"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    bits = classes.select("id", "packed")

    entries = classes.select("id", F.explode("bands").alias("band"))
    met = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(met, "band"), "buckets")
    crowd = entries.groupBy("id").agg(F.sum("n").alias("crowd"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(crowd.select("id"), "id", "left_semi")
    texts = stored(texts, "texts")
    hubs = entries.join(crowd, "id").groupBy("band").agg(F.max_by("id", F.struct("crowd", "id")).alias("hub"))
    close = agreeing("packed_a", "packed_b") >= least_agreeing(percent)
    pairs = entries.join(hubs, "band").where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(bits.toDF("a", "packed_a"), "a").join(bits.toDF("b", "packed_b"), "b").where(close)
    links = stored(confirmed(pairs.select("a", "b"), texts, size, percent), "links")

    # Classes outside their bucket's main component may still link with its other classes.
    labelled = entries.join(components(links), "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    parts = labelled.groupBy("band", "part").agg(F.count("*").alias("n")).groupBy("band")
    parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    around = labelled.join(parts.where("parts > 1 and n > 2").select("band", "main"), "band").select("main", "id", "part").distinct()
    links = links.unionByName(stray_links(stored(around, "strays"), texts, size, percent))

    # Every document hangs from its class; repeated ids tie their classes together.
    member = sets.select("doc_id", *key).join(classes.select("id", *key), key).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    joined = components(links.unionByName(member.where("a <> b")))
    out = marks.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
