"""Hard negatives for contrastive training, from exact integer products of embeddings.

Vectors are rounded down to integers and multiplied modulo a few small primes, in
single precision: each such product is exact. The Chinese remainder theorem gives the
signed scores back. An anchor's hard negatives score just below one of its positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.vectors import grid, query_blocks, usable_vectors
from ridegrid.sources.tables import read_table

# Components are multiplied in runs of this length, and so many scores are held at once (16 MB).
RUN, SCORES = 4096, 1 << 21
NONE = -(1 << 62)  # below every score


def residue_primes(length: int, bound: int) -> list[int]:
    """Large primes whose centred residues have exact single-precision products over ``length``
    components, enough of them to tell apart all scores from ``-bound`` to ``bound`` with room to spare."""
    chosen: list[int] = []
    candidate = 2 * isqrt((1 << 24) // max(1, min(length, RUN))) + 1
    while prod(chosen) <= 4 * bound:
        candidate -= 1 - candidate % 2
        if all(candidate % d for d in range(3, isqrt(candidate) + 1, 2)):
            chosen.append(candidate)
        candidate -= 2
    return chosen


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Integer vectors modulo each prime, between minus and plus half of it."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def _centred(values: np.ndarray, p: int) -> np.ndarray:
    return values - np.float32(p) * np.rint(values * np.float32(1 / p))


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` with all rows of ``right``, given as :func:`residues`."""
    total = np.zeros((len(left[0]), len(right[0])), np.int64)
    for at in range(0, left[0].shape[1], RUN):
        digits: list[np.ndarray] = []
        radix = 1
        for p, a, b in zip(primes, left, right):
            # The next digit of the score, to a base of all primes so far.
            digit = _centred(a[:, at:at + RUN] @ b[:, at:at + RUN].T, p)
            for q, known in zip(primes, digits):
                inverse = (pow(q, -1, p) + p // 2) % p - p // 2
                digit = _centred(_centred(digit - known, p) * np.float32(inverse), p)
            digits.append(digit)
            total += digit.astype(np.int64) * radix
            radix *= p
    return total


class Leaders:
    """The best-scored rows for each of many lists; ties go to the smaller id."""

    def __init__(self, lists: int, most: int):
        self.scores, self.ids = np.full((lists, most), NONE), np.zeros((lists, most), np.int64)

    def add(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the best of ``scores`` (overwritten; :data:`NONE` where a row takes no part) into the
        lists ``at``. ``ids`` name its columns in ascending order."""
        most, rows = self.scores.shape[1], np.arange(len(scores))
        found = [self.scores[at]], [self.ids[at]]
        for _ in range(min(most, scores.shape[1])):
            best = scores.argmax(axis=1)
            found[0].append(scores[rows, best][:, None])
            found[1].append(ids[best][:, None])
            scores[rows, best] = NONE
        all_scores, all_ids = np.hstack(found[0]), np.hstack(found[1])
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :most]
        self.scores[at] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[at] = np.take_along_axis(all_ids, order, axis=1)

    def table(self, **keys: np.ndarray) -> pd.DataFrame:
        """One row for each place taken: the list's keys, ``id`` and ``score``."""
        taken = self.scores > NONE
        row = np.nonzero(taken)[0]
        return pd.DataFrame({k: v[row] for k, v in keys.items()} | {"id": self.ids[taken], "score": self.scores[taken]})


def _best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each list over all tasks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor, scale: int = 256, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` holds ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on them. Each
    component x becomes ``floor(scale * x)``; a score is the inner product with the anchor, and equal
    scores go by the smaller id. For each anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels are returned whose score lies between ``low`` and
    ``high`` percent of the positive's, both included. Fewer are returned where there are fewer.

    Rows with a null id, label or vector or with a null or non-finite component take no part. Repeated
    rows count once, shorter vectors as if they ended in zeros, other columns are ignored, and an empty
    table gives an empty result. Vectors too long for scores of 55 bits raise an error. All anchors meet
    all rows, a bounded block of anchors at a time.
    """
    spark = rows.sparkSession
    rows = usable_vectors(rows.filter("label is not null")).select(
        "vec_id", F.col("label").cast("long").alias("label"), "embedding").checkpoint()
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2.0)))
    length, bound = rows.agg(F.max(F.size("embedding")), F.max(squares)).first()
    length, bound = length or 0, int(bound or 0)
    if bound >= 1 << 55:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    # No score exceeds the largest squared length.
    primes = residue_primes(length, bound + 1)
    whole = lambda column: np.floor(grid(column, length) * scale).astype(np.int64)

    def scored(frames: Iterator[pd.DataFrame], anchors: list[np.ndarray]) -> Iterator[tuple[slice, pd.DataFrame, np.ndarray]]:
        """Scores of every row with every anchor, a bounded number at a time."""
        for frame in frames:
            frame = frame.sort_values("vec_id")
            step = max(1, SCORES // max(1, len(frame)))
            right = residues(whole(frame["embedding"]), primes)
            for at in range(0, len(anchors[0]), step):
                part = slice(at, min(at + step, len(anchors[0])))
                yield part, frame, exact_products([a[part] for a in anchors], right, primes)

    result = None
    for block in query_blocks(rows.filter(is_anchor), length):
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        sent = spark.sparkContext.broadcast(residues(whole(block["embedding"]), primes))

        def same_label(frames: Iterator[pd.DataFrame], ids=ids, labels=labels, sent=sent) -> Iterator[pd.DataFrame]:
            leaders = Leaders(len(ids), positives)
            for at, frame, scores in scored(frames, sent.value):
                same = labels[at, None] == frame["label"].to_numpy()
                other = ids[at, None] != frame["vec_id"].to_numpy()
                leaders.add(at, np.where(same & other, scores, NONE), frame["vec_id"].to_numpy())
            yield leaders.table(anchor=np.arange(len(ids)))

        found = _best(rows.mapInPandas(same_label, "anchor int, id long, score long"), ["anchor"], positives).toPandas()
        # By place among an anchor's positives; a window without positive is empty.
        positive, score = np.zeros((2, positives, len(ids)), np.int64)
        least, most = np.ones_like(score), np.zeros_like(score)
        place = found["rank"].to_numpy() - 1, found["anchor"].to_numpy()
        positive[place], score[place] = found["id"], found["score"]
        least[place], most[place] = -(-found["score"] * low // 100), found["score"] * high // 100
        windows = spark.sparkContext.broadcast((positive, score, least, most))

        def other_labels(frames: Iterator[pd.DataFrame], ids=ids, labels=labels, sent=sent, windows=windows) -> Iterator[pd.DataFrame]:
            positive, score, least, most = windows.value
            leaders = [Leaders(len(ids), negatives) for _ in range(positives)]
            for at, frame, scores in scored(frames, sent.value):
                scores[labels[at, None] == frame["label"].to_numpy()] = NONE
                for n, held in enumerate(leaders):
                    inside = (scores >= least[n, at, None]) & (scores <= most[n, at, None])
                    held.add(at, np.where(inside, scores, NONE), frame["vec_id"].to_numpy())
            for n, held in enumerate(leaders):
                yield held.table(anchor_id=ids, positive_id=positive[n], positive_score=score[n])

        mined = _best(rows.mapInPandas(other_labels, "anchor_id long, positive_id long, positive_score long, id long, score long"),
                      ["anchor_id", "positive_id"], negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).checkpoint()
        result = mined if result is None else result.union(mined)
    if result is None:
        result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                           "positive_score long, negative_score long")
    return result


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`hard_negatives` for every fiftieth embedding; every seventh is first moved to the next of the ten labels."""
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
