"""A bounded sample of labelled texts, and a small calibrated model over it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Longer texts are no examples, so that one of them cannot fill the sample.
LONGEST = 1 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, allowed: Column, per_class: int, max_bytes: int
) -> DataFrame:
    """Up to ``per_class`` texts of each class (columns ``text``, ``label``, ``order``).

    ``allowed`` says of a ``doc_id`` whether its label may be used.  Texts come
    in a pseudo-random order and only as many as have ``max_bytes`` together,
    so the sample fits one machine whatever the corpus.  Texts of more than
    :data:`LONGEST` bytes are passed over, as are null texts.  Null, contradictory
    and other labels than 0 and 1 do not count.
    """
    agreed = (
        labels.where(allowed & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("order"))
    )
    chosen = agreed.where("label = 0").orderBy("order").limit(per_class)
    chosen = chosen.union(agreed.where("label = 1").orderBy("order").limit(per_class))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST)
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])  # at most 2 * per_class rows
    size = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy("order"))
    return rows.withColumn("size", size).where(F.col("size") <= max_bytes // 2).select("text", "label", "order")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the last one is the constant) by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def predict_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
