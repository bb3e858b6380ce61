"""Labelled documents to fit classifiers on, and a one-curve calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.text import saved

# Of five folds by checksum of the document's id, this one is never learned from.
FOLDS = 5
HELD_OUT = 0


def held_out(doc_id: Column) -> Column:
    """True for documents whose label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    They are drawn by a hash of the id, so the share of each label stays as it
    is and the same tables give the same sample. Rows without an id, a label
    or a text are left out. ``rows`` bounds what is joined and saved.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return saved(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"))


def logistic_fit(features: np.ndarray, labels: np.ndarray, steps: int = 40, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic curve over ``features`` (one row each), the constant last, by Newton's method.

    With rows of one label only, the curve gives the share of that label,
    smoothed; without rows, it gives one half.
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return np.r_[np.zeros(features.shape[1]), np.log(share / (1 - share))]
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.c_[(features - mean) / scale, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return np.r_[weights[:-1] / scale, weights[-1] - (weights[:-1] * mean / scale).sum()]


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The fitted curve's value, from 0 to 1, for each row of ``features``."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
