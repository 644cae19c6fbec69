"""Passages of ``WINDOW`` words that already stand earlier, behind a count-min sketch.

Documents are dealt into blocks.  First, every block marks its windows in a
count-min sketch: ``DEPTH`` rows of cells, as wide as the corpus calls for.  The
sketch is cut into ranges of cells; each range merges the cells that the blocks
hit and tells every block which of its cells others hit too.  Merged counts can
only be too high, so a window with a cell that nothing else hit occurs once.

Only the windows left go to an exact grouping: a block sends each one's 64-bit
hash once, with the document it is first in, and hears which stand in earlier
documents of other blocks.  Both passes send packed lists of numbers, one for a
block and range, so a window that a third of all documents share costs each
block one number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.words import distinct, mix, runs, words

WINDOW = 20
DEPTH = 2
#: Cells of a sketch row for each byte of text.
CELLS_PER_BYTE = 2
#: Most bytes of text in a block; small corpora have smaller ones.
BLOCK_BYTES = 1 << 24

def shrunk(values: np.ndarray) -> bytes:
    """Ascending whole numbers as their steps, bytes of equal weight together, which shuffles compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), "zstd", asbytes=True) + len(values).to_bytes(4, "little")


def grown(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[-4:], "little")
    flat = np.frombuffer(pa.decompress(packed[:-4], 8 * count, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(flat.reshape(8, count).T).view(np.uint64).ravel(), dtype=np.uint64)


class Block:
    """Windows of one block's texts: ``hashes``, and the word each starts with."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by([("place", "ascending"), ("text", "ascending")])
        self.place = table.column("place").to_numpy()
        self.words = words(table.column("text").combine_chunks())
        every = runs(self.words.hashes, WINDOW)
        doc = self.words.doc
        self.start = np.flatnonzero(doc[: len(every)] == doc[WINDOW - 1 :]) if len(every) else np.empty(0, np.int64)
        self.hashes = every[self.start]

    def cells(self, row: int, width: int) -> np.ndarray:
        return mix(self.hashes + np.uint64(row * 0x9E37 + 1)) % np.uint64(width)


def _messages(block: int, numbers: np.ndarray, parts: int, space: int, **more: np.ndarray) -> pa.Table:
    """Ascending numbers below ``space``, cut into ``parts`` equal ranges, a row for each that has any."""
    borders = np.searchsorted(numbers, np.array([space * k // parts for k in range(1, parts)], np.uint64))
    borders = np.concatenate([[0], borders, [len(numbers)]]).astype(np.int64)
    full = np.flatnonzero(np.diff(borders))
    cut = lambda pack: pa.array([pack(borders[k], borders[k + 1]) for k in full], pa.binary())
    lists = {name: cut(lambda a, b, x=x: x[a:b].tobytes()) for name, x in more.items()}
    ends = {"block": pa.array(np.full(len(full), block), pa.int32()), "part": pa.array(full, pa.int32())}
    return pa.table(ends | {"numbers": cut(lambda a, b: shrunk(numbers[a:b]))} | lists)


def _gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a range, and the borders between its messages."""
    lists = [grown(x) for x in table.column("numbers").to_pylist()]
    return np.concatenate(lists), np.cumsum([0, *map(len, lists)])


def _mark(table: pa.Table, blocks: int, width: int) -> pa.Table:
    block = Block(table)
    cells = distinct(np.concatenate([block.cells(row, width) + np.uint64(row * width) for row in range(DEPTH)]))
    return _messages(table.column("block")[0].as_py(), cells, blocks, DEPTH * width)


def _merge(table: pa.Table) -> pa.Table:
    """For each block, a bit for each of its cells: whether another block hit it too."""
    cells, borders = _gathered(table)
    order = np.argsort(cells)
    same = cells[order][1:] == cells[order][:-1]
    shared = np.zeros(len(cells), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    bits = [np.packbits(shared[a:b]).tobytes() for a, b in zip(borders, borders[1:])]
    counts = pa.array(np.diff(borders), pa.int32())
    return pa.table({"block": table.column("block"), "part": table.column("part"), "n": counts, "shared": pa.array(bits, pa.binary())})


def _candidates(table: pa.Table, answers: pa.Table, blocks: int, width: int) -> pa.Table:
    """The block's windows that its cells' counts leave possible, once each, with their first document."""
    if not answers.num_rows:
        return pa.table({"block": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), **{c: pa.array([], pa.binary()) for c in ("numbers", "place")}})
    block, answers = Block(table), answers.sort_by("part")
    bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for n, x in zip(answers["n"].to_pylist(), answers["shared"].to_pylist())]
    own = [block.cells(row, width) + np.uint64(row * width) for row in range(DEPTH)]
    cells, back, hits = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    again = (np.concatenate(bits) | (hits > 1))[back].reshape(DEPTH, -1).all(axis=0)
    hashes, first = np.unique(block.hashes[again], return_index=True)
    place = block.place[block.words.doc[block.start[again][first]]]
    return _messages(table.column("block")[0].as_py(), hashes, blocks, 1 << 64, place=place)


def _earlier(table: pa.Table) -> pa.Table:
    """For each block, the windows that an earlier document of another block holds."""
    hashes, borders = _gathered(table)
    place = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("place").to_pylist()])
    order = np.lexsort((place, hashes))
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    lists = [shrunk(hashes[a:b][later[a:b]]) for a, b in zip(borders, borders[1:])]
    return pa.table({"block": table.column("block"), "part": table.column("part"), "numbers": pa.array(lists, pa.binary())})


def _cut(table: pa.Table, answers: pa.Table) -> pa.Table:
    block = Block(table)
    found = block.words
    elsewhere = distinct(_gathered(answers)[0]) if answers.num_rows else np.empty(0, np.uint64)
    _, first = np.unique(block.hashes, return_index=True)
    gone = np.ones(len(block.hashes), bool)
    gone[first] = np.isin(block.hashes[first], elsewhere)
    edge = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(edge, block.start[gone], 1)
    np.add.at(edge, block.start[gone] + WINDOW, -1)
    keep = np.cumsum(edge[:-1]) == 0
    # Kept words with one blank after each but a text's last.
    length = (found.end - found.start)[keep]
    doc = found.doc[keep]
    blank = np.append(doc[1:] == doc[:-1], False)[: len(doc)].astype(np.int64)
    begin = np.cumsum(length + blank) - length - blank
    text = np.full(int((length + blank).sum()), ord(" "), np.uint8)
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(begin, length) + inside] = found.data[np.repeat(found.start[keep], length) + inside]
    rows = block.table.num_rows
    borders = np.concatenate([[0], np.cumsum(np.bincount(doc, length + blank, minlength=rows))]).astype(np.int32)
    n_words = np.diff(found.first)
    n_kept = np.bincount(doc, minlength=rows)
    kept = pa.StringArray.from_buffers(rows, pa.py_buffer(borders), pa.py_buffer(text))
    return pa.table({"doc_id": block.table.column("doc_id"), "text": kept, "n_words": pa.array(n_words), "n_removed": pa.array(n_words - n_kept)})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for each row of ``docs(doc_id, text)``.

    Takes out every word covered by a window of ``WINDOW`` words that also
    starts earlier: in a smaller ``doc_id``, or earlier in the same text.  The
    words left are joined by one blank.  Windows are judged on the input.

    Null and blank texts give an empty text.  Rows that share a ``doc_id`` count
    in order of their texts, so the later of two equal rows loses its windows;
    rows without ``doc_id`` come after all others.  Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, int(total**0.5 / 128), total // BLOCK_BYTES)
    width = max(1024, total * CELLS_PER_BYTE)
    last = F.lit(2**63 - 1) - F.pmod(F.xxhash64("text"), F.lit(2**40))
    place = F.coalesce(F.col("doc_id").cast("long"), last).alias("place")
    dealt = docs.select(F.col("doc_id").cast("long"), "text", place)
    dealt = dealt.select(F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "place", "text")
    texts, sent, ends = dealt.groupBy("block"), "numbers binary", "block int, part int"
    cells = texts.applyInArrow(lambda x: _mark(x, blocks, width), f"{ends}, {sent}")
    answers = cells.groupBy("part").applyInArrow(_merge, f"{ends}, n int, shared binary")
    windows = texts.cogroup(answers.groupBy("block")).applyInArrow(lambda x, y: _candidates(x, y, blocks, width), f"{ends}, {sent}, place binary")
    answers = windows.groupBy("part").applyInArrow(_earlier, f"{ends}, {sent}")
    return texts.cogroup(answers.groupBy("block")).applyInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")
