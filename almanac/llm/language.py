"""Language identification from character n-grams.

A text's letters, lower-cased, give runs of one to three characters, hashed to
``SIZE`` numbers and weighted by how rare they are over all training documents.
A multinomial logistic regression with an elastic-net penalty learns from a
bounded sample for each language; one temperature, fitted on a part kept aside,
makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.ftrl import bounded_sample, in_training, softmax, train
from almanac.llm.words import buffers, chunks

SIZE = 1 << 13
COUNTS = "lang string, grams array<int>, counts array<int>"
#: Documents of each language that training reads.
SAMPLE = 1000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each code point's lower-case letter, 0 where it is none."""
    lower = lambda c: ord(c.lower()[0]) if c.isalpha() else 0
    return np.array([lower(chr(i)) for i in range(0x110000)], np.int64)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """For each text how often each hashed n-gram occurs; None if it has no letter."""
    data, borders = buffers(texts)
    opens = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[borders]
    points = letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    for a, b in zip(opens, opens[1:]):
        one = points[a:b]
        if not one.any():
            yield None
            continue
        two = one[:-1] * 8191 + one[1:] * 127 + 1
        three = one[:-2] * 131071 + one[1:-1] * 8191 + one[2:] * 127 + 2
        yield sum(np.bincount(x % 1000003 % SIZE, minlength=SIZE) for x in (one, two, three))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(SIZE + 1, np.int64), 0
    for batch in chunks(batches, "text"):
        for counts in gram_counts(batch.column("text")):
            if counts is not None:
                total[:SIZE] += counts > 0
                total[SIZE] += 1
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["gram", "n"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        for lang, counts in zip(batch.column("lang"), gram_counts(batch.column("text"))):
            if counts is not None:
                at = np.flatnonzero(counts)
                lists = [pa.array([x.tolist()], pa.list_(pa.int32())) for x in (at, counts[at])]
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), *lists], ["lang", "grams", "counts"])


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    value = np.sqrt(counts) * rarity
    return value / max(np.sqrt((value * value).sum()), 1e-9)


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the rarity of each n-gram, and weights already divided by the temperature."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null").where(in_training())
    seen = known.select("text").mapInArrow(_document_counts, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    total = np.zeros(SIZE + 1)
    for gram, n in seen:
        total[gram] = n
    rarity = np.log((1 + total[SIZE]) / (1 + total[:SIZE])) + 1
    picked = bounded_sample(known.select("doc_id", "lang"), "lang", SAMPLE).select("doc_id").distinct()
    rows = known.join(F.broadcast(picked), "doc_id").select("lang", "text").mapInArrow(_counts, COUNTS).toArrow()
    langs = sorted(set(rows.column("lang").to_pylist()))
    if not langs:
        return [], rarity, np.zeros((SIZE, 0))
    grams, counts = ([x.values.to_numpy() for x in rows.column(c)] for c in ("grams", "counts"))
    values = [weighted(c, rarity[g]) for g, c in zip(grams, counts)]
    label = np.array([langs.index(x) for x in rows.column("lang").to_pylist()])
    aside = np.arange(len(label)) % 5 == 0
    pick = lambda x, keep: [v for v, k in zip(x, keep) if k]
    weights = train(pick(grams, ~aside), pick(values, ~aside), label[~aside], len(langs), SIZE, rate=1.0, l1=0.01, l2=0.01, epochs=3)
    scores = np.array([v @ weights[g] for g, v in zip(pick(grams, aside), pick(values, aside))])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(scores)), label[aside]] + 1e-12).mean()
    return langs, rarity, weights / min(np.geomspace(0.05, 20, 60), key=loss)


def languages(docs: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs(doc_id, text, lang)``.

    Learns from texts with a ``lang`` outside the held-out fifth.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text when no
    language is known.  Rows are judged one by one, so missing and repeated ids
    change nothing; other columns are ignored.
    """
    langs, rarity, weights = language_model(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            name, score = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            for i, counts in enumerate(gram_counts(batch.column("text"))):
                if counts is not None and langs:
                    at = np.flatnonzero(counts)
                    chance = softmax(weighted(counts[at], rarity[at]) @ weights[at])
                    name[i], score[i] = langs[chance.argmax()], chance.max()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(name), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
