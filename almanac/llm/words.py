"""Words of whole Arrow text columns as flat numpy arrays.

A column of texts becomes one byte buffer; word borders, 64-bit word hashes
and the document of each word are found for all texts at once, so tasks that
need every word of a corpus stay free of per-word Python work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21


class Words(NamedTuple):
    """Words of a column in reading order.

    ``hashes``: 64-bit hash of each word; ``doc``: index of its text in the
    column; ``start`` and ``end``: its bytes in ``data``; ``first``: position
    in these arrays at which each text's words begin, with the total at the end.
    """

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that end a word: the blank and tab to carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A to Z as a to z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's borders in them; null counts as empty."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    borders = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    borders = borders.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[borders[0] : borders[-1]], borders - borders[0]


#: Blanks, ASCII punctuation and control characters.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = BLANKS) -> Words:
    """All words of a text column, split at the bytes marked in ``breaks``; ``lower`` folds A-Z first."""
    data, borders = buffers(texts)
    if lower:
        data = LOWER[data]
    inside = ~breaks[data]
    n = len(data)
    if not inside.any():
        empty = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), empty, empty, empty, np.zeros(len(texts) + 1, np.int64), data)
    opens, closes = np.ones(n + 1, bool), np.ones(n + 1, bool)
    opens[1:n] = ~inside[:-1]
    opens[borders] = True
    closes[: n - 1] = ~inside[1:]
    closes[borders[borders > 0] - 1] = True
    start = np.flatnonzero(inside & opens[:n])
    end = np.flatnonzero(inside & closes[:n]) + 1
    length = end - start
    begin = np.cumsum(length) - length
    powers = np.full(length.max(), STEP, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(begin[-1] + length[-1]) - np.repeat(begin, length)
    hashes = mix(np.add.reduceat(BYTE_CODES[data[inside]] * powers[place], begin))
    first = np.searchsorted(start, borders)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(hashes, doc, start, end, first, data)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries, one for each start."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size if len(total) else 0):
        total = total * STEP + hashes[k : k + len(total)]
    return mix(total)


def joined(found: Words, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The text of each run of ``size`` words from ``start`` on, with one blank between words."""
    last = np.cumsum(size)
    at = np.arange(last[-1] if len(last) else 0) - np.repeat(last - size, size) + np.repeat(start, size)
    length = found.end[at] - found.start[at]
    blank = np.ones(len(at), np.int64)
    blank[last - 1] = 0
    stop = np.cumsum(length + blank)
    begin = stop - length - blank
    text = np.full(stop[-1] if len(stop) else 0, ord(" "), np.uint8)
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(begin, length) + inside] = found.data[np.repeat(found.start[at], length) + inside]
    borders = np.append(0, stop[last - 1]).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(borders), pa.py_buffer(text))


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` text bytes, never splitting a text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, borders = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(borders, borders[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
