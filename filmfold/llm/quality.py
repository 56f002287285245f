"""Text quality from word vectors and a small neural network.

Word vectors come from random indexing: every word, and every word form (its kinds of characters, and
whether it repeats the word before), has a fixed random direction, and its vector is the sum of its
neighbours' directions over all documents. A document's words are averaged into one vector, from
which a two-layer network tells the chance of good quality. The chance is calibrated by a temperature
fitted on documents that the network did not see.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import attach, summed
from filmfold.llm.labelled import Adam, held_out, labelled_texts
from filmfold.llm.words import BY_SPACE, Words, mix

#: Words and forms share a table of vectors by hash.
WORDS, FORMS, WIDTH = 1 << 14, 1 << 10, 32
#: Labelled documents that the network learns from at most, and its hidden units.
TRAINING_ROWS, HIDDEN = 20_000, 24

_KINDS = np.arange(256, dtype=np.uint64)  # other characters are kinds of their own
for _first, _last, _kind in ((0x30, 0x3A, 0x30), (0x41, 0x5B, 0x41), (0x61, 0x7B, 0x61), (0x80, 0x100, 0x61)):
    _KINDS[_first:_last] = _kind
_KINDS = mix(_KINDS + np.uint64(1))


def _directions() -> tuple[np.ndarray, np.ndarray]:
    """Two random axes for each table row, with a sign each."""
    random = np.random.default_rng(7)
    return random.integers(0, WIDTH, (WORDS + FORMS, 2)), random.choice([-1.0, 1.0], (WORDS + FORMS, 2))


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Return for each word its row in the vector table and that of its form."""
    words = Words(texts, BY_SPACE)
    kinds = _KINDS[words.raw]
    changes = np.concatenate([[True], kinds[1:] != kinds[:-1]]) if len(kinds) else np.zeros(0, bool)
    if len(words.starts):
        changes[words.starts] = True
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(changes, kinds, 0), dtype=np.uint64)])
    forms = total[words.ends] - total[words.starts]
    again = np.zeros(len(forms), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    forms = mix(forms + again) % np.uint64(FORMS) + np.uint64(WORDS)
    return (words.hashes % np.uint64(WORDS)).astype(np.int64), forms.astype(np.int64), words


def _contexts(texts: pa.Array) -> np.ndarray:
    axes, signs = _directions()
    named, forms, words = units(texts)
    owner = words.texts()
    together = np.flatnonzero(owner[1:] == owner[:-1])
    total = np.zeros((WORDS + FORMS) * WIDTH)
    for row in (named, forms):
        left, right = row[together], row[together + 1]
        for a, b in ((left, right), (right, left)):
            for k in range(2):
                total += np.bincount(a * WIDTH + axes[b, k], signs[b, k], len(total))
    return total


def word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """Sum up the neighbours of every word over all texts of ``df``; rows are scaled to length 1."""
    table = summed(df, text, _contexts, (WORDS + FORMS) * WIDTH).reshape(-1, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Average the vectors of each text's words and forms side by side; texts without words are zeros."""
    named, forms, words = units(texts)
    counts = words.counts()
    some = np.flatnonzero(counts)
    result = np.zeros((len(counts), 2 * WIDTH), np.float32)
    if len(some):
        for k, row in enumerate((named, forms)):
            result[some, k * WIDTH:(k + 1) * WIDTH] = np.add.reduceat(vectors[row], words.offsets[some]) / counts[some, None]
    return result


class Network(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, shift, outer, bias = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ inner + shift) @ outer + bias

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.logits(pooled) / self.temperature, -60, 60)))


def _fit(pooled: np.ndarray, labels: np.ndarray, check: np.ndarray, vectors: np.ndarray, steps: int = 500) -> Network:
    """Train on the rows outside ``check``; choose on those in it the temperature of the smallest log loss."""
    random = np.random.default_rng(11)
    layers = [random.normal(0, 0.2, (pooled.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.2, HIDDEN), np.zeros(1)]
    network = Network(vectors, pooled.mean(0), pooled.std(0) + 1e-4, layers, 1.0)
    x, y = ((pooled - network.mean) / network.scale)[~check], labels[~check]
    adam = Adam(layers, 0.01)
    for _ in range(steps):
        inner, shift, outer, bias = layers
        hidden = np.tanh(x @ inner + shift)
        wrong = (1 / (1 + np.exp(-np.clip(hidden @ outer + bias, -60, 60))) - y) / len(y)
        back = np.outer(wrong, outer) * (1 - hidden * hidden)
        adam.step([x.T @ back + 1e-4 * inner, back.sum(0), hidden.T @ wrong + 1e-4 * outer, np.array([wrong.sum()])])
    logits, truth = network.logits(pooled[check]), labels[check]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean() if len(truth) else abs(t - 1)
    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 61), key=loss)))


def train(df: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Learn vectors from all texts, and the network from at most ``rows`` that ``labels.quality`` marks 0 or 1.

    The held-out fifth of the ids lends its texts to the vectors but no label. Without labels every
    score is one half.
    """
    vectors = word_vectors(df)
    found, name = attach(labelled_texts(df, labels, "quality", rows), "text", ["label", "part"], "pooled array<float>",
                         lambda texts: [pa.FixedSizeListArray.from_arrays(pool(texts, vectors).ravel(), 2 * WIDTH).cast(pa.list_(pa.float32()))])
    table = found.select("label", "part", F.col(name)["pooled"].alias("pooled")).toArrow()
    if not table.num_rows:
        return Network(vectors, np.zeros(1), np.ones(1), [np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    pooled = table["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * WIDTH).astype(np.float64)
    order = np.lexsort(pooled.T)  # rows arrive in any order
    return _fit(pooled[order], table["label"].to_numpy()[order].astype(float), table["part"].to_numpy()[order] == 0, vectors)


def score_quality(df: DataFrame, network: Network, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for each row's whole text."""
    scored, found = attach(df, text, [key], "score double", lambda texts: [network.chances(pool(texts, network.vectors))])
    return scored.select(key, f"{found}.score").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from the labelled ones outside the held-out fifth."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(documents, train(documents, labels), threshold=0.3)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
