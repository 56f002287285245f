"""Labelled documents for training, chosen the same way at every size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(df: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``text`` and ``label`` of at most ``most`` labelled rows outside the held-out fifth, with ``part`` (0 to 4).

    Rows are taken in the order of a hash of their id, so the choice doesn't depend on how the
    tables are stored. The bound also makes the chosen ids small enough to broadcast.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
              .select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    return (df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label", F.pmod(F.xxhash64("id"), F.lit(5)).cast("int").alias("part")))


class Adam:
    """Gradient descent with a step size of its own for each parameter."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self._parameters, self._rate, self._n = parameters, rate, 0
        self._mean = [np.zeros_like(p) for p in parameters]
        self._square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._n += 1
        for p, g, m, s in zip(self._parameters, gradients, self._mean, self._square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self._rate * (m / (1 - 0.9**self._n)) / (np.sqrt(s / (1 - 0.999**self._n)) + 1e-8)
