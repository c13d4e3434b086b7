"""Samples of labelled documents that the classifiers learn from, and the calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier learns from at most.
SAMPLE_DOCUMENTS = 20_000


def is_held_out(id_col: str = "doc_id") -> Column:
    """The quarter of all ids whose labels no classifier may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, label) of up to ``limit`` labelled documents outside the held-out quarter.

    The documents are those whose hashed ids come first, so every run learns
    from the same ones. Rows without a label are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~is_held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    # At most ``limit`` rows of two numbers.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def logistic_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) that turn margins into chances of label 1, fitted with smoothed targets.

    With one class only, the slope is 0 and the offset gives that class's smoothed share.
    """
    ones = float(labels.sum())
    zeros = len(labels) - ones
    if not ones or not zeros:
        return 0.0, float(np.log((ones + 1) / (zeros + 1)))
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    scale = np.array([0.0, np.log((ones + 1) / (zeros + 1))])

    def loss(s):
        z = x @ s
        return float((np.logaddexp(0, z) - target * z).sum() + 1e-3 * s[0] ** 2)

    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        gradient = x.T @ (chance - target) + [2e-3 * scale[0], 0]
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([2e-3, 1e-9])
        step, size = np.linalg.solve(curve, gradient), 1.0
        while loss(scale - size * step) > loss(scale) and size > 1e-6:
            size /= 2
        scale = scale - size * step
        if abs(size * step).max() < 1e-7:
            break
    return float(scale[0]), float(scale[1])


def chance(margins: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    """Chance of label 1 for each margin."""
    return 1 / (1 + np.exp(-np.clip(scale[0] * margins + scale[1], -30, 30)))
