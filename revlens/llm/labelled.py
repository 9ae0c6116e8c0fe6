"""Bounded labelled samples and score calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``per_class`` labelled documents of each class.

    Rows of ``labels`` without an id or a 0/1 label don't count, nor do ids with two different
    labels. Documents are chosen by a hash of their id, so the same table gives the same sample.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_top"))
        .where("label = _top")
    )
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class rows of two numbers.
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_id"), "label"))
    texts = docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("text"))
    once = Window.partitionBy("_doc").orderBy(F.xxhash64("text"))
    found = texts.join(chosen, F.col("_doc") == F.col("_id")).withColumn("_n", F.row_number().over(once))
    return found.where("_n = 1").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int"))


def held_out(remainder: int, of: int):
    """True for documents kept apart from training by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights (the last one is the intercept) of a logistic curve, by Newton's method.

    With one class only, or no rows, the curve is flat at the smoothed share of ones.
    """
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ones = float(labels.sum())
    weights[-1] = np.log((ones + 1) / (len(labels) - ones + 1))
    if ones in (0, len(labels)):
        return weights
    penalty = np.full(len(weights), ridge)
    for _ in range(50):
        p = probability(features, weights)
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -40, 40)))
