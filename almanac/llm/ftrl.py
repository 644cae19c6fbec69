"""Follow-the-regularised-leader training of sparse linear classifiers.

Each coordinate has its own learning rate, and an L1 penalty keeps the weights of
uninformative features at exactly zero (McMahan et al., 2013).  Training runs on
a bounded sample where the job starts; the weights are what tasks receive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(
    features: list[np.ndarray], values: list[np.ndarray] | None, labels: np.ndarray, classes: int, size: int,
    rate: float = 0.1, l1: float = 1.0, l2: float = 1.0, epochs: int = 4,
) -> np.ndarray:
    """Weights ``(size, classes)`` from each row's feature numbers, their values (1 if None) and its class."""
    gradients, squares, weights = (np.zeros((size, classes)) for _ in range(3))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            at, value = features[i], 1.0 if values is None else values[i][:, None]
            w = weights[at]
            error = softmax((w * value).sum(axis=0))
            error[labels[i]] -= 1
            g = value * error[None, :] * np.ones((len(at), 1))
            n = squares[at]
            new = n + g * g
            z = gradients[at] + g - (np.sqrt(new) - np.sqrt(n)) / rate * w
            gradients[at], squares[at] = z, new
            weights[at] = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(new)) / rate + l2))
    return weights


def in_training() -> Column:
    """Whether a document may be learned from; a fifth, by checksum of its id, is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 0, F.lit(False))


def bounded_sample(labelled: DataFrame, label: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each label at most, picked by hash of ``doc_id``."""
    counts = labelled.groupBy(label).agg(F.count("*").alias("label_rows"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return labelled.join(counts, label).where(share * F.col("label_rows") < bound).drop("label_rows")
