"""Toxicity grades from a cumulative-link (proportional odds) regression.

A document's sparse features are the distinct words and word beginnings it
holds. One weight per feature is shared by all grades; ordered thresholds cut
the weighted sum into grades: ``P(grade <= k) = sigmoid(threshold_k - w.x)``.
"""

from __future__ import annotations

import math
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.rows import documents, words_of
from ridegrid.sources.tables import read_table

STEM_LETTERS = 4
STRIP = b".,;:!?\"'()[]"
# Labelled documents the model is fitted on, at most; scoring covers every document.
TRAINING_ROWS = 8_000


def word_features(text: str | None) -> set[bytes]:
    """Distinct lower-cased words without edge punctuation, and their first letters marked ``*``."""
    words = {w.strip(STRIP) for w in set(words_of(text))}
    words.discard(b"")
    return words | {w[:STEM_LETTERS] + b"*" for w in words if len(w) > STEM_LETTERS}


@dataclass
class GradeModel:
    """Feature weights and ascending thresholds between grades 0, 1, 2, ..."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """``P(grade = k)`` per row for the given weighted sums."""
        below = 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - sums[:, None], -50, 50)))
        edges = np.hstack([np.zeros((len(sums), 1)), below, np.ones((len(sums), 1))])
        return np.diff(edges, axis=1)

    def weighted_sums(self, texts) -> np.ndarray:
        weights, known = self.weights, self.weights.keys()
        return np.array([math.fsum(weights[f] for f in word_features(t) & known) for t in texts])


@dataclass
class FeatureRows:
    """Which features each training row holds, four bytes for each one held.

    ``held`` has the places in ``names`` of every row's features, row after row, and
    ``sizes`` how many each row has.
    """

    names: list[bytes]
    held: np.ndarray
    sizes: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each entry of ``held``."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def counts(self, among: np.ndarray) -> np.ndarray:
        """For each feature, how many of the rows marked in ``among`` hold it."""
        return np.bincount(self.held[np.repeat(among, self.sizes)], minlength=len(self.names))


def severity_grades(features: FeatureRows, toxic: np.ndarray) -> np.ndarray:
    """Grades for two-valued labels: 0 for clean rows, 1 or 2 for toxic ones.

    A toxic row is graded 2 when it holds more features that only toxic rows
    use (three rows at least) than the median toxic row.
    """
    marks = (features.counts(toxic > 0) >= 3) & (features.counts(toxic == 0) == 0)
    held = np.bincount(features.rows()[marks[features.held]], minlength=len(toxic))
    middle = np.median(held[toxic > 0]) if toxic.any() else 0
    return np.where(toxic > 0, 1 + (held > middle), 0)


def fit_grades(features: FeatureRows, grades: np.ndarray, min_rows: int = 4,
               min_contrast: float = 4.0, l2: float = 0.02, steps: int = 400) -> GradeModel:
    """Fit by gradient steps on the penalised log-likelihood.

    Only features in at least ``min_rows`` rows are weighed, and only where their
    share among graded rows differs from that among clean ones by
    ``min_contrast`` standard errors, so that long clean texts don't add up noise.
    """
    top = int(grades.max()) if len(grades) else 0
    if top == 0:
        return GradeModel({}, np.array([20.0]))
    positive = grades > 0
    share = positive.mean()
    hits = features.counts(positive)
    seen = hits + features.counts(~positive)
    telling = (seen >= min_rows) & (np.abs(hits - seen * share) > min_contrast * np.sqrt(seen * share * (1 - share)))
    places = sorted(np.flatnonzero(telling).tolist(), key=features.names.__getitem__)
    chosen = [features.names[i] for i in places]
    column = np.zeros(len(features.names), np.int64)
    column[places] = np.arange(len(places))
    weighed = telling[features.held]
    row, col = features.rows()[weighed], column[features.held[weighed]]
    weights = np.zeros(len(chosen))
    # Thresholds are a first value and positive gaps, which keeps them in order.
    free = np.concatenate([[2.0], np.zeros(top - 1)])
    moments = [np.zeros(len(chosen) + top), np.zeros(len(chosen) + top)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        cuts = np.concatenate([[-np.inf], np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])), [np.inf]])
        sums = np.bincount(row, weights[col], minlength=len(grades))
        high, low = sigmoid(cuts[grades + 1] - sums), sigmoid(cuts[grades] - sums)
        mass = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / mass, low * (1 - low) / mass
        by_weight = np.bincount(col, (slope_high - slope_low)[row], minlength=len(chosen)) + l2 * weights
        by_cut = np.array([slope_low[grades == k].sum() - slope_high[grades == k - 1].sum()
                           for k in range(1, top + 1)])
        by_free = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        slope = np.concatenate([by_weight, by_free])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:len(chosen)]
        free -= move[len(chosen):]
    cuts = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
    return GradeModel(dict(zip(chosen, weights.tolist())), cuts)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit on at most ``max_rows`` labelled documents, picked by a hash of their id.

    Labels are ``(doc_id, toxic)``; rows with a null in either are left out.
    """
    picked = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .sort(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    @F.pandas_udf("binary")
    def features_of(texts: pd.Series) -> pd.Series:
        return pd.Series([b" ".join(word_features(t)) for t in texts], dtype=object)

    # Texts stay in the tasks; only their distinct features are gathered.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(features_of("text").alias("features"), "toxic")
    known, held, sizes, toxic = {}, array("i"), [], []
    for r in rows.toLocalIterator():
        own = bytes(r.features).split()
        held.extend([known.setdefault(x, len(known)) for x in own])
        sizes.append(len(own))
        toxic.append(r.toxic)
    features, toxic = FeatureRows(list(known), np.asarray(held), np.array(sizes, int)), np.array(toxic, dtype=int)
    return fit_grades(features, severity_grades(features, toxic) if len(toxic) else toxic)


def grade_toxicity(docs: DataFrame, model: GradeModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``grade`` (likeliest), ``severity`` (expected grade), ``toxic_probability``
    and ``toxic`` (that probability reaches ``threshold``) for every row of ``docs``.

    Whole texts count; null and empty texts have no features and get the base
    grade. Repeated rows are graded alike; other columns are ignored.
    """
    grade = grader(model)
    return (docs.select("doc_id", grade("text").alias("g"))
            .select("doc_id", "g.grade", "g.severity", "g.toxic_probability",
                    (F.col("g.toxic_probability") >= threshold).alias("toxic")))


def grader(model: GradeModel):
    """A vectorised function from texts to grade, expected severity and toxic probability."""
    @F.pandas_udf("grade int, severity double, toxic_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chance = model.probabilities(model.weighted_sums(texts))
        return pd.DataFrame({"grade": chance.argmax(axis=1), "toxic_probability": 1 - chance[:, 0],
                             "severity": chance @ np.arange(chance.shape[1])})
    return grade


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows graded toxic; one pass over the texts, no shuffle."""
    grade = grader(train_toxicity(docs, labels))
    return docs.filter(grade("text")["toxic_probability"] < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the labelled documents of ``folder`` and grade every document."""
    docs = documents(spark, folder)
    return grade_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
