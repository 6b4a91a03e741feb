"""Labelled documents: which ones a model may learn from, and turning evidence into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str | Column, folds: int) -> Column:
    """A fixed fold number from the id's text: 0 to ``folds - 1``; 0 where the id is NULL."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, the same ones in every run.

    The ids are picked first, by hash, so only the texts of the sample move.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def logistic(evidence: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one value, by Newton's method."""
    x = np.stack([np.ones(len(evidence)), evidence], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (labels - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])
