"""Severity of toxic language by cumulative-link ordinal regression.

A document's sparse features are the distinct words and word beginnings it holds. One weight per
feature is shared by all grades; ordered thresholds turn the weighted sum into the chance that the
severity lies above each grade. The expected severity is the sum of these chances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import attach, by_bytes
from filmfold.llm.labelled import Adam, labelled_texts
from filmfold.llm.words import Words, mix

#: Bytes of the word beginnings that count as features, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Labelled documents that the model learns from, and features that it keeps, at most.
TRAINING_ROWS, FEATURES = 50_000, 4_000
#: Grades above "clean".
GRADES = 3


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one for each grade

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Chance that the severity lies above each grade, a column for each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -60, 60)))


def _every_feature(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    owner, hashes, owners = words.texts(), [words.hashes], [words.texts()]
    for n in BEGINNINGS:
        longer = words.ends - words.starts > n
        first = words.starts[longer]
        hashes.append(mix(words.spans(first, first + n) + np.uint64(n)))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _distinct(features: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((features, owners))
    features, owners = features[order], owners[order]
    new = np.ones(len(features), bool)
    new[1:] = (features[1:] != features[:-1]) | (owners[1:] != owners[:-1])
    return features[new], owners[new]


def known_features(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's features in the texts, once for each text, as indexes with the texts' indexes."""
    features, owners = _every_feature(texts)
    if not len(vocabulary) or not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary >> np.uint64(48)] = True
    kept = maybe[features >> np.uint64(48)]
    features, owners = features[kept], owners[kept]
    at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
    known = vocabulary[at] == features
    return _distinct(at[known], owners[known])


def _telling_features(texts: DataFrame, most: int) -> np.ndarray:
    """Choose the features whose share differs most between toxic and clean documents, by the chi-square statistic."""
    def count(batches):
        for batch in by_bytes(batches, "text"):
            features, owners = _distinct(*_every_feature(batch.column("text")))
            toxic = batch.column("label").to_numpy()[owners] > 0
            names, which = np.unique(features, return_inverse=True)
            both = np.bincount(which, minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(both),
                                              pa.array(np.bincount(which, toxic, len(names)).astype(np.int64))], ["feature", "n", "toxic"])

    rows, toxic = texts.agg(F.count("*"), F.coalesce(F.sum((F.col("label") > 0).cast("int")), F.lit(0))).first()
    share = toxic / max(rows, 1)
    spread = F.col("n") * share * (1 - share) * (1 - F.col("n") / (rows + 1.0))
    counted = (texts.select("text", "label").mapInArrow(count, "feature bigint, n bigint, toxic bigint")
               .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter("n >= 5"))
    gap = F.col("toxic") - F.col("n") * share
    best = (counted.filter(gap != 0).select("feature", (gap * gap / (spread + 1e-9)).alias("chi"))
            .filter("chi > 15").orderBy(F.desc("chi"), "feature").limit(most).collect())
    return np.sort(np.array([r["feature"] for r in best], np.int64).view(np.uint64))


def _fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood.

    The labels only say toxic or not. Toxic documents are graded by how many toxic features they
    hold, in groups of about equal size.
    """
    telling = np.bincount(columns, labels[rows] > 0, size) > 0.5 * np.bincount(columns, minlength=size)
    held = np.bincount(rows, telling[columns], len(labels))
    cuts = np.quantile(held[labels > 0], np.arange(1, GRADES) / GRADES) if (labels > 0).any() else np.zeros(GRADES - 1)
    grades = np.where(labels > 0, 1 + np.searchsorted(cuts, held, "left"), 0)
    weights, first, gaps = np.zeros(size), np.array([2.0]), np.zeros(GRADES - 1)
    adam = Adam([weights, first, gaps], 0.05)
    over = (grades[:, None] > np.arange(GRADES)).astype(float)
    for _ in range(steps):
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        sums = np.bincount(rows, weights[columns], len(labels))
        wrong = (Model(columns, weights, thresholds).above(sums) - over) / len(labels)
        slope = -wrong.sum(0)
        adam.step([np.bincount(columns, wrong.sum(1)[rows], size) + 1e-5 * weights, np.array([slope.sum()]),
                   np.array([slope[k + 1:].sum() for k in range(GRADES - 1)]) * np.exp(gaps)])
    return weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def train(df: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> Model:
    """Learn from at most ``rows`` documents that ``labels.toxic`` marks 0 or 1. Without any, nothing is toxic."""
    texts = labelled_texts(df, labels, "toxic", rows)
    vocabulary = _telling_features(texts, features)

    def hold(batches):
        for batch in by_bytes(batches, "text"):
            at, owners = known_features(batch.column("text"), vocabulary)
            offsets = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(at.astype(np.int32)))],
                                             ["label", "features"])

    held = texts.select("text", "label").mapInArrow(hold, "label int, features array<int>").toArrow()
    if not held.num_rows or not len(vocabulary):
        return Model(vocabulary[:0], np.zeros(0), np.full(GRADES, 60.0))
    lists = held["features"].combine_chunks()
    sizes = np.array([len(x) for x in lists])
    weights, thresholds = _fit(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(), held["label"].to_numpy(), len(vocabulary))
    return Model(vocabulary, weights, thresholds)


def score(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's expected severity (0 to the number of grades), and the chance that it is toxic at all."""
    at, owners = known_features(texts, model.features)
    above = model.above(np.bincount(owners, model.weights[at], len(texts)))
    return above.sum(1), above[:, 0]


def drop_toxic(df: DataFrame, model: Model, text: str = "text", most: float = 0.5) -> DataFrame:
    """Return the rows of ``df`` that are toxic with a chance below ``most``; all columns stay, null texts count as clean."""
    scored, found = attach(df, text, df.columns, "severity double, chance double", lambda texts: score(texts, model))
    return scored.filter(F.col(found)["chance"] < most).drop(found)


def severity(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, expected ``severity``, ``chance`` of any toxicity and ``toxic`` (chance of one half or more)."""
    scored, found = attach(df, text, [key], "severity double, chance double", lambda texts: score(texts, model))
    return scored.select(key, f"{found}.*").withColumn("toxic", F.col("chance") >= 0.5)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document with a model learned from the labelled ones."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return severity(documents, train(documents, labels))
