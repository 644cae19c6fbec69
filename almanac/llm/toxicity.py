"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are a text's words, the beginnings of its words (which inflected forms
share), pairs of neighbours and pairs with one word between them (skip-grams),
hashed to ``SIZE`` numbers.  Training keeps few weights, and only those go to the
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.ftrl import bounded_sample, in_training, train
from almanac.llm.words import BREAKS, BYTE_CODES, STEP, Words, chunks, distinct, mix, words

SIZE = 1 << 20
#: Labelled documents that training reads, for each label.
SAMPLE = 4000
#: Bytes of the word beginnings that are features of their own.
STEMS = (4, 6, 8)


def stem_hashes(found: Words) -> list[np.ndarray]:
    """A hash of each word's beginning, for every length in ``STEMS``."""
    total, hashes = np.zeros(len(found.start), np.uint64), []
    for k in range(max(STEMS) if len(total) else 0):
        at = np.minimum(found.start + k, found.end - 1)
        total = total * STEP + np.where(found.start + k < found.end, BYTE_CODES[found.data[at]], np.uint64(0))
        if k + 1 in STEMS:
            hashes.append(mix(total))
    return hashes


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` for every word, word beginning, neighbour pair and skip-gram; feature 0 is everyone's."""
    found = words(texts, lower=True, breaks=BREAKS)
    doc, name = [np.arange(len(texts))], [np.zeros(len(texts), np.int64)]
    for hashes in (found.hashes, *stem_hashes(found)):
        doc.append(found.doc)
        name.append((hashes % np.uint64(SIZE - 1)).astype(np.int64) + 1)
    for gap in (1, 2):
        same = found.doc[gap:] == found.doc[:-gap]
        pair = mix(found.hashes[:-gap] * STEP + found.hashes[gap:] + np.uint64(gap))[same]
        doc.append(found.doc[gap:][same])
        name.append((pair % np.uint64(SIZE - 1)).astype(np.int64) + 1)
    return np.concatenate(doc), np.concatenate(name)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        doc, name = hashed_grams(batch.column("text"))
        keys = distinct(doc * SIZE + name)
        borders = np.searchsorted(keys, np.arange(batch.num_rows + 1) * SIZE).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(borders), pa.array((keys % SIZE).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "features"])


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log-odds of every feature, learned from a bounded sample of labelled training documents."""
    labelled = labels.select("doc_id", F.col("toxic").alias("label")).where("label is not null").where(in_training())
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(labelled, "label", SAMPLE)), "doc_id")
    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(_features, "label int, features array<int>").toArrow()
    lists = [x.values.to_numpy() for x in rows.column("features")]
    label = rows.column("label").to_numpy()
    # The rarer label's rows repeat until they are about half as many as the other's.
    own = [np.flatnonzero(label == k) for k in (0, 1)]
    own = [np.tile(x, max(1, round(len(y) / max(1, len(x)) / 2))) for x, y in (own, own[::-1])]
    order = np.concatenate(own)
    weights = train([lists[i] for i in order], None, label[order], 2, SIZE, rate=1.0, l1=8.0, epochs=3)
    return weights[:, 1] - weights[:, 0]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``; higher is likelier toxic.

    ``labels(doc_id, toxic)`` marks some documents; none of the held-out ones is
    learned from.  Null and blank texts get the score of a text without any
    telling word, and without labels every score is 0.5.  Rows are scored one by
    one, so missing and repeated ids change nothing; other columns are ignored.
    """
    weights = toxicity_weights(docs, labels)
    at = np.flatnonzero(weights)
    kept = weights[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.zeros(SIZE)
        full[at] = kept
        for batch in chunks(batches, "text"):
            doc, name = hashed_grams(batch.column("text"))
            telling = full[name] != 0
            keys = distinct(doc[telling] * SIZE + name[telling])
            odds = np.bincount(keys // SIZE, full[keys % SIZE], minlength=batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
