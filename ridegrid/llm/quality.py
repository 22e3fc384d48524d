"""Document quality from regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Each class has a
mean and a covariance, shrunk toward its diagonal, both gathered by Spark over
all labelled rows; a text's score is the posterior that follows from the two
Gaussian log-densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.llm.rows import documents
from ridegrid.sources.tables import read_table

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
SPACES = b" \t\n\r\x0b\f"
STATISTICS = ("length", "word_length", "distinct_words", "repeats", "capitals", "digits",
              "marks", "mark_endings", "line_length", "distinct_lines", "bare_marks")


def text_statistics(text: str | None) -> list[float]:
    """The values named in :data:`STATISTICS`; shares are on a log scale, so that
    a few odd characters in a clean text differ from none, and many from a few."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = len(words), max(len(raw), 1)
    lines = raw.split(b"\n")
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    marks = len(raw.translate(None, LETTERS + DIGITS + SPACES))
    share = lambda part, whole: math.log(0.01 + part / max(whole, 1))
    return [math.log1p(n), math.log1p(size / max(n, 1)),
            len(set(words)) / max(n, 1) ** 0.85,
            share(sum(map(bytes.__eq__, words, words[1:])), n),
            share(without(UPPER), size), share(without(DIGITS), size), share(marks, size),
            share(sum(not w[-1:].isalnum() and w[-1] < 128 for w in words), n),
            math.log1p(n / len(lines)), len(set(lines)) / len(lines),
            share(sum(len(w) == 1 and not w.isalnum() and w[0] < 128 for w in words), n)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts], dtype=object)


@dataclass
class QualityModel:
    """Per class: log prior, mean and inverse Cholesky factor of the covariance."""

    classes: list[tuple[float, np.ndarray, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        if len(self.classes) < 2:
            return np.full(len(x), self.classes[0][0] if self.classes else 0.5)
        density = []
        for log_prior, mean, factor in self.classes:
            distance = (((x - mean) @ factor.T) ** 2).sum(axis=1)
            density.append(log_prior + np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(rows: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on every ``(stats, quality)`` row; each task sends only its sums.

    With one class present, every score is that class; with none, 0.5.
    """
    d = len(STATISTICS)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {0: np.zeros(1 + d + d * d), 1: np.zeros(1 + d + d * d)}
        for frame in frames:
            for label, part in frame.groupby("quality"):
                x = np.stack(part["stats"].to_list())
                totals[int(label)] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        for label, values in totals.items():
            yield pd.DataFrame({"quality": label, "at": range(len(values)), "value": values})

    gathered = (rows.filter("quality in (0, 1)").select("quality", "stats")
                .mapInPandas(sums, "quality int, at int, value double")
                .groupBy("quality", "at").agg(F.sum("value").alias("value")).toPandas())
    totals = {label: part.sort_values("at")["value"].to_numpy() for label, part in gathered.groupby("quality")}
    totals = {label: t for label, t in sorted(totals.items()) if t[0] > 0}
    if len(totals) < 2:
        return QualityModel([(float(label), np.zeros(d), np.eye(d)) for label in totals])
    every = sum(t[0] for t in totals.values())
    classes = []
    for t in totals.values():
        mean = t[1:1 + d] / t[0]
        spread = t[1 + d:].reshape(d, d) / t[0] - np.outer(mean, mean)
        own = np.diag(np.diag(spread)) + np.eye(d) * 1e-3
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * own + np.eye(d) * 1e-6)
        classes.append((math.log(t[0] / every), mean, np.linalg.inv(factor)))
    return QualityModel(classes)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5,
                  threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Labels ``(doc_id, quality)`` of rows whose ``crc32(doc_id) mod folds`` is 0
    are held out of the fit. Scores depend on the text alone; null texts count as
    empty. Rows with a null id are scored and never used in the fit, rows with
    repeated ids are scored alike, other columns are ignored.
    """
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    rows = (docs.select("doc_id", F.coalesce(rest == 0, F.lit(False)).alias("held_out"),
                        statistics("text").alias("stats")).checkpoint())
    known = labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    model = fit_quality(rows.filter("not held_out").join(known, "doc_id"))

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(stats.to_list())) if len(stats) else [], dtype=float)

    return (rows.select("doc_id", "held_out", score("stats").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`score_quality` over every document of ``folder``."""
    return score_quality(documents(spark, folder), read_table(spark, folder, "labels"))
