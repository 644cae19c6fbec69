"""SentencePiece encoding and decoding in vectorised merge rounds.

Texts become one flat array of symbols, cut into words; equal words are encoded
once.  Each round finds every word's best-ranked pair, merges its occurrences
from the left in all words at once, and closes the gaps, until no word has a
pair left.  Where a merge makes an even better pair possible, the later merges of
that word wait, so the result equals merging one pair at a time.

Byte-pair models with byte fallback, the identity normaliser and a dummy prefix
are supported; others are refused.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.words import STEP, buffers, chunks, mix

BLANK = 0x2581
NONE = np.int32(2**31 - 1)
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a Protocol Buffers message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield field, data[at : at + size]
        at += size


class Model:
    """Vocabulary and merge table of a model file's bytes."""

    def __init__(self, data: bytes):
        fields = list(_fields(data))
        pieces = [dict(_fields(x)) for n, x in fields if n == 1]
        trainer, normalizer = (next((dict(_fields(x)) for n, x in fields if n == k), {}) for k in (2, 3))
        kinds = np.array([p.get(3, NORMAL) for p in pieces])
        plain = normalizer.get(1) == b"identity" and normalizer.get(3, 1) == 1 and normalizer.get(4, 1) == 0
        if trainer.get(3) != 2 or not trainer.get(35) or not plain or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only byte-pair models with byte fallback, identity normaliser and dummy prefix can be read")
        texts = [p[1].decode() for p in pieces]
        score = np.array([np.frombuffer(p.get(2, bytes(4)), "<f4")[0] for p in pieces])
        self.rank = np.unique(-score, return_inverse=True)[1].astype(np.int32)
        self.end = texts.index("</s>")
        self.byte_ids = np.array([texts.index(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {t: i for i, t in enumerate(texts) if kinds[i] == NORMAL}
        self.symbol = -1 - np.arange(0x110000, dtype=np.int32)
        for t, i in ids.items():
            if len(t) == 1:
                self.symbol[ord(t)] = i
        self.cut_at_blanks = not any(a != chr(BLANK) and b == chr(BLANK) for t in ids for a, b in zip(t, t[1:]))
        found = {ids[t[:k]] << 32 | ids[t[k:]]: i for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        self.keys, self.merged, self.probes = np.full(1 << 20, -1, np.int64), np.full(1 << 20, -1, np.int32), 1
        left, left_id = np.array([*found], np.int64), np.array([*found.values()], np.int32)
        slot = self._slot(left)
        while len(left):
            free = self.keys[slot] < 0
            self.keys[slot[free]], self.merged[slot[free]] = left[free], left_id[free]
            rest = self.keys[slot] != left
            left, left_id, slot = left[rest], left_id[rest], (slot[rest] + 1) & 0xFFFFF
            self.probes += bool(len(left))
        surface = [t.replace(chr(BLANK), " ").encode() for t in texts]
        for i, kind in enumerate(kinds):
            if kind != NORMAL:
                surface[i] = {BYTE: lambda t: bytes([int(t[3:5], 16)]), CONTROL: lambda t: b""}.get(kind, lambda t: " ⁇ ".encode())(texts[i])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.size = np.array([*map(len, surface)])
        self.begin = np.cumsum(self.size) - self.size
        self.opens_blank = np.array([k == NORMAL and t[0] == chr(BLANK) for k, t in zip(kinds, texts)])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], np.int32(-1))
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0) & (left >= 0) & (right >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & 0xFFFFF
            here = self.keys[slot[open_]]
            out[open_] = np.where(here == keys[open_], self.merged[slot[open_]], out[open_])
            open_ = open_[(here != keys[open_]) & (here >= 0)]
        out[(left < 0) | (right < 0)] = -1
        return out

    def ranks(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged >= 0, self.rank[merged], NONE)


@lru_cache(maxsize=2)
def model(data: bytes) -> Model:
    return Model(data)


def spread(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Places ``begin, begin + 1, ...`` of each entry, one entry after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def merge_rounds(m: Model, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each word until no pair is left; ``word`` numbers the words in order."""
    merged = np.full(len(symbols), -1, np.int32)
    merged[:-1] = np.where(word[1:] == word[:-1], m.pair(symbols[:-1], symbols[1:]), -1)
    rank, done = m.ranks(merged), []
    while len(symbols):
        start = np.flatnonzero(np.diff(word, prepend=-1))
        length = np.diff(start, append=len(word))
        best = np.minimum.reduceat(rank, start)
        alive = np.repeat(best < NONE, length)
        if not alive.all():
            done.append((word[~alive], symbols[~alive]))
            word, symbols, merged, rank = (x[alive] for x in (word, symbols, merged, rank))
            if not len(symbols):
                break
            length, best = length[best < NONE], best[best < NONE]
            start = np.cumsum(length) - length
        at = np.flatnonzero(rank == np.repeat(best, length))
        # In a row of overlapping pairs, such as a a a, every other one merges.
        opens = np.diff(at, prepend=-2) != 1
        at = at[(at - at[opens][np.cumsum(opens) - 1]) % 2 == 0]
        if (word[at][1:] == word[at][:-1]).any():
            at = at[_in_turn(m, symbols, word, merged, rank, at)]
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        place = np.cumsum(keep)[at] - 1
        word, symbols, merged, rank = (x[keep] for x in (word, symbols, merged, rank))
        near = np.zeros(len(symbols) + 1, bool)
        near[place] = near[place - 1] = True
        touched = np.flatnonzero(near[:-1])
        after = np.minimum(touched + 1, len(symbols) - 1)
        fresh = np.where((word[touched] == word[after]) & (after > touched), m.pair(symbols[touched], symbols[after]), np.int32(-1))
        merged[touched], rank[touched] = fresh, m.ranks(fresh)
    if not done:
        return word, symbols
    word, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return word[order], symbols[order]


def _in_turn(m: Model, symbols: np.ndarray, word: np.ndarray, merged: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which merges may happen in one round: none after one that makes a better pair in its word."""
    new, best = merged[at], rank[at]
    after, before = np.minimum(at + 2, len(symbols) - 1), np.maximum(at - 1, 0)
    right = np.where((at + 2 < len(symbols)) & (word[after] == word[at]), m.pair(new, symbols[after]), np.int32(-1))
    previous = np.where(np.diff(at, prepend=-9) == 2, np.roll(new, 1), symbols[before])
    left = np.where((at > 0) & (word[before] == word[at]), m.pair(previous, new), np.int32(-1))
    better = (np.minimum(m.ranks(left), m.ranks(right)) < best).astype(np.int64)
    earlier = np.cumsum(better) - better
    first = np.diff(word[at], prepend=-1) != 0
    return earlier == earlier[first][np.cumsum(first) - 1]


def encode(m: Model, texts: pa.Array) -> pa.ListArray:
    """The ids of every text with an end id; null counts as empty."""
    data, borders = buffers(texts)
    opens = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[borders]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    points[points == ord(" ")] = BLANK
    full = np.flatnonzero(np.diff(opens))
    points = np.insert(points, opens[full], BLANK)
    opens = opens + np.concatenate([[0], np.cumsum(np.diff(opens) > 0)])
    if not len(points):
        ids, borders = np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    else:
        first = np.zeros(len(points), bool)
        if m.cut_at_blanks:
            first[1:] = (points[1:] == BLANK) & (points[:-1] != BLANK)
        first[opens[:-1][full]] = True
        start = np.flatnonzero(first)
        length = np.diff(start, append=len(points))
        powers = np.full(length.max(), STEP, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        codes = mix((points + 1).astype(np.uint64)) * powers[np.arange(len(points)) - np.repeat(start, length)]
        _, example, same = np.unique(mix(np.add.reduceat(codes, start)), return_index=True, return_inverse=True)
        symbols = m.symbol[points[spread(start[example], length[example])]]
        word, symbols = merge_rounds(m, symbols, np.repeat(np.arange(len(example)), length[example]))
        unknown = np.flatnonzero(symbols < 0)
        size = np.ones(len(symbols), np.int64)
        kinds, which = np.unique(symbols[unknown], return_inverse=True)
        as_bytes = [m.byte_ids[list(chr(-1 - k).encode())] for k in kinds.tolist()]
        size[unknown] = np.array([*map(len, as_bytes)], np.int64)[which] if len(unknown) else 0
        flat = np.repeat(symbols, size)
        if len(unknown):
            flat[flat < 0] = np.concatenate([as_bytes[k] for k in which])
        count = np.bincount(word, size, minlength=len(example)).astype(np.int64)
        ids = flat[spread((np.cumsum(count) - count)[same], count[same])]
        total = np.concatenate([[0], np.cumsum(count[same])])
        borders = total[np.searchsorted(start, opens)]
    ids = np.insert(ids, borders[1:], m.end).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array((borders + np.arange(len(borders))).astype(np.int32)), pa.array(ids))


def decode(m: Model, lists: pa.ListArray) -> pa.Array:
    """The text of every id list; bytes that form no character become U+FFFD."""
    ids = lists.flatten().to_numpy()
    count = np.diff(lists.offsets.to_numpy())
    begin, size = m.begin[ids], m.size[ids].copy()
    first = (np.cumsum(count) - count)[count > 0]
    drop = first[m.opens_blank[ids[first]]]
    begin[drop] += 1
    size[drop] -= 1
    data = m.surface[spread(begin, size)].tobytes()
    borders = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count)])]
    try:
        data.decode()
        return pa.StringArray.from_buffers(len(lists), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data))
    except UnicodeDecodeError:
        return pa.array([data[a:b].decode(errors="replace") for a, b in zip(borders, borders[1:])], pa.string())


def _load(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_ids_and_text(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs(doc_id, text)``.

    ``ids`` are the text's pieces and an end id, ``decoded`` the text that these
    ids give back.  Null and empty texts have the end id alone.  Rows are taken
    one by one, so missing and repeated ids change nothing; other columns are
    ignored.  ``path`` names the model file, by default the one in
    ``TOKENIZER_DIR``; it is read once, where the job starts.
    """
    data = _load(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model(data)
        for batch in chunks(batches, "text"):
            ids = encode(m, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decode(m, ids)], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
