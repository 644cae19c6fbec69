"""The best few rows of many queries, gathered in tasks and then over all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a place that nobody has taken yet.
NOBODY = -(2**63) + 1


class Leaders:
    """The ``size`` best scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, size: int):
        self.scores = np.full((queries, size), NOBODY)
        self.ids = np.full((queries, size), 2**63 - 1)

    def least(self, query: int) -> int:
        """The score that a newcomer must reach."""
        return int(self.scores[query, -1])

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.scores[query, -1]
        if near.any():
            scores, ids = np.append(self.scores[query], scores[near]), np.append(self.ids[query], ids[near])
            order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[query], self.ids[query] = scores[order], ids[order]

    def taken(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of every place taken."""
        query, place = np.nonzero(self.scores != NOBODY)
        return query, self.ids[query, place], self.scores[query, place]


def ranked(rows: DataFrame, query: str, answer: str, size: int) -> DataFrame:
    """The ``size`` best rows of each query over all tasks, with their ``rank`` from 1."""
    rank = F.expr(f"row_number() over (partition by {query} order by score desc, {answer})")
    return rows.withColumn("rank", rank).where(F.col("rank") <= size)
