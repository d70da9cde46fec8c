"""Bounded samples of labelled documents, and the small logistic models fitted to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most documents per class that a model learns from, and the longest text among them.
SAMPLE_PER_CLASS = 2000
SAMPLE_MAX_CHARS = 20_000


def held_out(id_column: str):
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, per_class: int = SAMPLE_PER_CLASS,
                    max_chars: int = SAMPLE_MAX_CHARS) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``2 * per_class`` documents outside the held-out fifth.

    The label rows are chosen by a hash of their id, so the sample is the same
    in each run. Only the chosen ids and texts reach the driver.
    """
    usable = labels.filter(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    one = usable.groupBy("doc_id").agg(F.max(label_column).alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [one.filter(F.col("label") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col("doc_id"), F.col("text")).filter(
        F.col("text").isNotNull() & (F.char_length("text") <= max_chars))
    first = Window.partitionBy("doc_id").orderBy("text")
    # At most 2 * per_class ids: a bounded table, small enough to broadcast.
    rows = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .withColumn("nth", F.row_number().over(first)).filter("nth = 1")
            .orderBy("doc_id").select("text", "label").collect())
    return [r.text for r in rows], np.array([r.label for r in rows], float)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton steps; the last is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        chance = sigmoid(x @ weights)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge * len(x) * np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (chance - labels) + ridge * len(x) * weights)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
