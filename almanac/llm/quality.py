"""Document quality by co-training two views.

One classifier sees only the text's content: shares of capitals, punctuation and
digits, word lengths, repetition.  The other sees only the page's metadata:
source, declared language and length.  Both start from a bounded sample of labelled
documents.  Over ``ROUNDS`` rounds each then labels all unlabelled documents it is
sure of.  Spark counts these labels for every feature of the other view, which
gives that view its evidence for the next round.  At the end the views are weighed
on labelled documents kept aside and combined into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.ftrl import bounded_sample, in_training, train
from almanac.llm.shared import stored
from almanac.llm.words import BLANKS, buffers, chunks, distinct, words

ROUNDS, SURE, BINS, SOURCES = 2, 0.95, 16, 1024
#: Labelled documents that training reads for each label.
SAMPLE = 4000

_BYTES = np.arange(256)
SHARES = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    BLANKS,
    _BYTES == 10,
    _BYTES >= 128,
    np.isin(_BYTES, [*b"!?"]),
    np.isin(_BYTES, [*b".,;:"]),
    np.isin(_BYTES, [*b"|<>{}[]()/\\=_*#@&%$+~^\"'`-"]),
]
CONTENT = len(SHARES) + 4


def content(texts: pa.Array) -> np.ndarray:
    """A row of ``CONTENT`` numbers for each text: shares of byte kinds, word lengths, repetition, size."""
    data, borders = buffers(texts)
    size = np.maximum(np.diff(borders), 1)
    found = words(texts, lower=True)
    count = np.diff(found.first)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[borders]) / size for kind in SHARES]
    length = np.bincount(found.doc, found.end - found.start, minlength=len(texts)) / np.maximum(count, 1)
    unlike = [len(distinct(found.hashes[a:b])) / max(b - a, 1) for a, b in zip(found.first, found.first[1:])]
    short = np.bincount(found.doc, found.end - found.start <= 3, minlength=len(texts)) / np.maximum(count, 1)
    return np.column_stack([*shares, length, unlike, short, np.log1p(count)])


def metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Feature numbers for each row's source, language and length; missing values are a kind of their own."""
    kind = lambda c, at: [at + crc32(repr(x).encode()) % SOURCES for x in batch.column(c).to_pylist()]
    length = [2 * SOURCES + (0 if x is None else 1 + max(0, int(x)).bit_length()) for x in batch.column("n_chars").to_pylist()]
    return np.column_stack([kind("source", 0), kind("lang", SOURCES), length, np.full(batch.num_rows, 2 * SOURCES + 99)])


def fitted(odds: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights that turn columns of odds into calibrated ones, from a start that trusts the first column alone."""
    odds = np.column_stack([odds, np.ones(len(odds))])
    start = np.eye(odds.shape[1])[0]
    weights = start.copy()
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(odds @ weights, -30, 30)))
        slope = odds.T @ (chance - label) + 0.1 * (weights - start)
        weights -= np.linalg.solve((odds.T * (chance * (1 - chance))) @ odds + 0.1 * np.eye(len(start)), slope)
    return weights


def chances(odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds @ weights[:-1] + weights[-1], -30, 30)))


class Views:
    """The two classifiers: weights from labelled documents, evidence from each other, and their calibration."""

    SIZES = (CONTENT * BINS + 1, 2 * SOURCES + 100)

    def __init__(self, shape: np.ndarray, meta: np.ndarray, label: np.ndarray):
        """Learn from labelled rows; a quarter is kept aside to calibrate on."""
        self.edges = np.quantile(shape, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        own, aside = np.arange(len(label)) % 4 != 0, np.arange(len(label)) % 4 == 0
        views = (self.binned(shape), meta)
        weights = [train(list(v[own]), None, label[own], 2, size, l1=0.1, epochs=3) for v, size in zip(views, self.SIZES)]
        self.weights = [w[:, 1] - w[:, 0] for w in weights]
        self.aside, self.aside_label = [v[aside] for v in views], label[aside]
        self.learn([np.zeros((size, 2)) for size in self.SIZES])

    def learn(self, counts: list[np.ndarray]) -> None:
        """Take in how many documents with each feature the other view labelled 0 and 1."""
        self.evidence = []
        for seen in counts:
            # The last feature of a row is everyone's, so the largest count is that of all documents.
            share = np.log((seen + 1) / (seen.max(axis=0) + 2))
            self.evidence.append((share[:, 1] - share[:, 0]) * (seen.max(axis=0).min() > 0))
        odds = [self.odds(k, v) for k, v in enumerate(self.aside)]
        self.calibration = [fitted(x, self.aside_label) for x in odds]
        self.mixture = fitted(np.column_stack(odds), self.aside_label)

    def binned(self, shape: np.ndarray) -> np.ndarray:
        bins = [k * BINS + np.searchsorted(e, shape[:, k], "right") for k, e in enumerate(self.edges)]
        return np.column_stack([*bins, np.full(len(shape), CONTENT * BINS)])

    def odds(self, k: int, features: np.ndarray) -> np.ndarray:
        """A column for the weights of view ``k`` and one for its evidence."""
        return np.clip(np.column_stack([w[features].sum(axis=1) for w in (self.weights[k], self.evidence[k])]), -8, 8)

    def score(self, shape: np.ndarray, meta: np.ndarray) -> np.ndarray:
        return chances(np.column_stack([self.odds(0, self.binned(shape)), self.odds(1, meta)]), self.mixture)

    def labelled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For rows ``content, meta``: how often each feature of a view goes with a label that the other view is sure of."""
        counts = [np.zeros((size, 2), np.int64) for size in self.SIZES]
        for batch in batches:
            if batch.num_rows:
                views = [batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("content", "meta")]
                for k, features in enumerate(views):
                    chance = chances(self.odds(k, features), self.calibration[k])
                    for label, sure in enumerate((chance <= 1 - SURE, chance >= SURE)):
                        counts[1 - k][:, label] += np.bincount(views[1 - k][sure].ravel(), minlength=self.SIZES[1 - k])
        for view, seen in enumerate(counts):
            feature, label = np.nonzero(seen)
            columns = [np.full(len(feature), view), feature, label, seen[feature, label]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["view", "feature", "label", "n"])


def _labelled_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        lists = [pa.array(list(x), pa.list_(kind)) for x, kind in ((content(batch.column("text")), pa.float64()), (metadata(batch), pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), *lists], ["label", "shape", "meta"])


def learned_views(docs: DataFrame, labels: DataFrame) -> Views | None:
    """The classifiers, from a bounded sample of labelled documents and all unlabelled ones; None without both labels."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null")
    fields = docs.select("doc_id", "text", "source", "lang", "n_chars")
    picked = F.broadcast(bounded_sample(known.where(in_training()), "label", SAMPLE))
    sample = fields.join(picked, "doc_id").select("text", "source", "lang", "n_chars", F.col("label").cast("int"))
    rows = sample.mapInArrow(_labelled_views, "label int, shape array<double>, meta array<long>").toArrow()
    label = rows.column("label").to_numpy()
    if not {0, 1} <= set(label.tolist()):
        return None
    views = Views(*(np.stack([x.values.to_numpy() for x in rows.column(c)]) for c in ("shape", "meta")), label)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            lists = [pa.array(list(x.astype(np.int32)), pa.list_(pa.int32())) for x in (views.binned(content(batch.column("text"))), metadata(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "content", "meta"])

    # Texts are read once and stay where they are; only their features meet the labels.
    every = fields.withColumn("doc_id", F.col("doc_id").cast("long")).where(in_training()).mapInArrow(features, "doc_id long, content array<int>, meta array<int>")
    unlabelled = stored(every.join(known.select("doc_id"), "doc_id", "left_anti").select("content", "meta"), "unlabelled_features")
    for _ in range(ROUNDS):
        found = unlabelled.mapInArrow(views.labelled, "view long, feature long, label long, n long")
        found = found.groupBy("view", "feature", "label").agg(F.sum("n").alias("n")).toArrow()
        counts = [np.zeros((size, 2)) for size in views.SIZES]
        for view, feature, value, n in zip(*(found.column(c).to_pylist() for c in ("view", "feature", "label", "n"))):
            counts[view][feature, value] = n
        views.learn(counts)
    return views


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows of ``docs(doc_id, text, lang, source, n_chars)`` with ``quality_score``, from 0 (poor) to 1.

    ``labels(doc_id, quality)`` marks some documents good (1) or poor (0); those
    of the held-out fifth are never learned from.  Null texts count as empty, and
    missing metadata as a value of its own.  If the labels lack one of the two
    kinds, every score is 1.  Rows are scored one by one, so missing and repeated
    ids change nothing.  Other columns pass through; a ``quality_score`` of the
    input is replaced.
    """
    views = learned_views(docs, labels)
    rest = docs.drop("quality_score")
    schema = rest.withColumn("quality_score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            score = views.score(content(batch.column("text")), metadata(batch)) if views else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "quality_score"])

    return rest.mapInArrow(run, schema)
