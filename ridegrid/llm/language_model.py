"""A hidden Markov language model over word classes, and a unigram base beside it.

Frequent words are classes of their own; all others share classes by their
ending, within which a word's share comes from its count over all training
texts. Baum-Welch counts are gathered from every training text and summed by
Spark; the scaled forward recursion gives a text's exact probability.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.rows import documents, words_of

END = b"\n"  # no word holds white space
STATES = 8
OWN_CLASSES = 2048
ENDINGS = 512
# Words whose counts travel with each task (4 MB); the counts of all others are joined.
HEAD_WORDS = 1 << 18
# Training reads long texts in runs of this many tokens, so many at a time. A run starts with the last token of
# the one before it, so no move between states is lost; scoring never cuts a text.
RUN, RUNS_AT_ONCE = 256, 2048
# The first guess is fitted on about START_RUNS runs (1 MB). Then one text in 16, one in 4 and at last all texts are
# gone through again and again until a round raises their log likelihood by no more than LEAST_RISE of it. Most
# rounds are needed far from the end, where a share of the texts shows the way as well as all of them.
START_RUNS, START_ROUNDS, SHARES, LEAST_RISE = 2048, 12, (16, 4, 1), 1e-4


def word_code(word: bytes) -> int:
    """A 64-bit code: nine bits for the ending's class, the others a hash of the word."""
    code = zlib.crc32(word[-3:]) % ENDINGS << 55 | xxhash.xxh64_intdigest(word) >> 9
    return code - (1 << 64) if code >> 63 else code


@dataclass
class StateModel:
    start: np.ndarray     # states of a text's first token
    spread: np.ndarray    # states of all tokens
    move: np.ndarray      # states x states
    emit: np.ndarray      # classes x states

    @classmethod
    def of(cls, counts: np.ndarray, classes: int) -> StateModel:
        """Probabilities from flat expected counts, lightly smoothed."""
        k = STATES
        start, move, emit = counts[:k] + 1, counts[k:k + k * k].reshape(k, k) + 1, counts[k + k * k:].reshape(classes, k) + 0.05
        return cls(start / start.sum(), emit.sum(axis=0) / emit.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _lanes(texts: list[np.ndarray]):
    """Texts side by side, longest first: order, flat tokens, their starts, active texts by step."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    return order, np.concatenate([texts[i] for i in order]), starts, active


def log10_likelihood(texts: list[np.ndarray], model: StateModel) -> np.ndarray:
    """Scaled forward recursion over whole texts of class ids, none of them empty."""
    order, flat, starts, active = _lanes(texts)
    total, alpha = np.zeros(len(texts)), None
    for t, m in enumerate(active):
        alpha = (model.start if t == 0 else alpha[:m] @ model.move) * model.emit[flat[starts[:m] + t]]
        scale = alpha.sum(axis=1)
        total[:m] += np.log10(scale)
        alpha /= scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(texts: list[np.ndarray], model: StateModel, whole: np.ndarray | None = None) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions, flat, and last the texts' log10 likelihood.

    Where ``whole`` is false, a text goes on from a run that already counted its first token.
    """
    k, classes = STATES, len(model.emit)
    order, flat, starts, active = _lanes(texts)
    whole = np.ones(len(texts), bool) if whole is None else whole[order]
    # One column for each token, all first tokens before all second ones. Single precision
    # is enough within a text and twice as fast; what is summed over texts is double.
    words = np.concatenate([flat[starts[:m] + t] for t, m in enumerate(active)])
    ends = np.cumsum(active)
    move = model.move.astype(np.float32)
    seen = np.take(np.ascontiguousarray(model.emit.T, np.float32), words, axis=1)
    held, scale = np.empty_like(seen), np.empty(len(words), np.float32)
    opening = np.where(whole, model.start[:, None], model.spread[:, None]).astype(np.float32)
    for t, (m, end) in enumerate(zip(active, ends)):
        here, back = slice(end - m, end), ends[t - 1] - active[t - 1] if t else 0
        alpha = (move.T @ held[:, back:back + m] if t else opening) * seen[:, here]
        alpha.sum(axis=0, out=scale[here])
        np.divide(alpha, scale[here], out=held[:, here])
    seen /= scale
    moves, beta = np.zeros((k, k)), np.ones((k, 0), np.float32)
    for t in range(len(active) - 1, -1, -1):
        m, ahead, first = active[t], beta.shape[1], ends[t] - active[t]
        after = np.ones((k, m), np.float32)
        if ahead:
            weighted = beta * seen[:, ends[t]:ends[t] + ahead]
            moves += held[:, first:first + ahead] @ weighted.T
            np.matmul(move, weighted, out=after[:, :ahead])
        beta = after
        held[:, first:first + m] *= beta
    held[:, :active[0]] *= whole
    likelihood = np.log10(scale).sum(dtype=float) - np.log10(scale[:active[0]][~whole]).sum(dtype=float)
    emit = np.stack([np.bincount(words, of_state, classes) for of_state in held], axis=1)
    return np.concatenate([held[:, :active[0]].sum(axis=1, dtype=float), (moves * model.move).ravel(), emit.ravel(),
                           [likelihood]])


def _gathered(packed: Iterable[bytes], model: StateModel) -> np.ndarray:
    """Summed :func:`expected_counts` of all texts, a bounded number of runs at a time."""
    runs = ((text[at:at + RUN], at == 0) for text in (np.frombuffer(p, "<u2") for p in packed)
            for at in range(0, max(1, len(text) - 1), RUN - 1))
    total = np.zeros(STATES + STATES**2 + model.emit.size + 1)
    while part := list(islice(runs, RUNS_AT_ONCE)):
        total += expected_counts([run for run, _ in part], model, np.array([whole for _, whole in part]))
    return total


def word_counts(texts: DataFrame) -> DataFrame:
    """``code`` and ``n`` for every word of all texts, and for the end of a text."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        table = lambda: pd.DataFrame({"code": [word_code(w) for w in seen], "n": list(seen.values())}, dtype="int64")
        for frame in frames:
            for text in frame["text"]:
                seen.update(words_of(text))
                seen[END] += 1
                if len(seen) > 500_000:
                    yield table()
                    seen.clear()
        yield table()

    return (texts.select("text").mapInPandas(count, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


def _frequent(counts: DataFrame) -> pd.DataFrame:
    """The words of ``counts`` above the lowest frequency that at most :data:`HEAD_WORDS` of them
    reach, most frequent first."""
    band = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(band.alias("band")).count().toPandas().sort_values("band", ascending=False)
    held = sizes["band"][sizes["count"].cumsum() <= HEAD_WORDS]
    head = counts.filter(band >= int(held.min())) if len(held) else counts.limit(0)
    return head.toPandas().sort_values(["n", "code"], ascending=[False, True], ignore_index=True)


def score_texts(docs: DataFrame, folds: int = 7, held_fold: int = 2) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score`` for every row of ``docs``.

    Rows with ``crc32(doc_id) mod folds = held_fold`` are held out of all training
    counts. Tokens are the A-Z lower-cased words between ASCII white space, then one
    end. ``base_score`` sums the add-one unigram log10 probabilities, ``score`` is the
    model's log10 probability of the whole text. Null texts count as empty, rows with a
    null id are trained on, repeated rows score alike, other columns are ignored; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    rows = docs.select("doc_id", "text", F.coalesce(rest == held_fold, F.lit(False)).alias("held_out"))
    counts = word_counts(rows.filter("not held_out")).checkpoint()
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    head = _frequent(counts)
    own = head["code"].to_numpy()[:OWN_CLASSES]
    ending = lambda codes: (codes.view(np.uint64) >> np.uint64(55)).astype(np.int64)
    by_ending = counts.groupBy(F.shiftrightunsigned("code", 55).alias("k")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    mass = np.ones(ENDINGS)
    mass[by_ending["k"]] += by_ending["n"] + by_ending["v"]
    np.subtract.at(mass, ending(own), head["n"].to_numpy()[:OWN_CLASSES] + 1)
    classes = len(own) + ENDINGS
    sort = np.argsort(head["code"].to_numpy())
    codes, seen = head["code"].to_numpy()[sort], head["n"].to_numpy()[sort]
    own_class = np.where(sort < len(own), sort, -1)
    tables = spark.sparkContext.broadcast((codes, np.log10(seen + 1.0), own_class, np.log10(mass)))

    @F.pandas_udf("n_tokens long, n_known long, base double, inner double, classes binary, rare array<bigint>")
    def classed(texts: pd.Series) -> pd.DataFrame:
        codes, logs, own_class, log_mass = tables.value
        # Each distinct word is looked up once and then known by its place in these arrays.
        known, size = {}, 1 << 19
        code, log, share = np.zeros(size, np.int64), np.zeros(size), np.zeros(size)
        kind, found = np.zeros(size, "<u2"), np.zeros(size, bool)
        out = []
        for text in texts:
            words = words_of(text) + [END]
            new = [w for w in set(words) if w not in known]
            if len(known) + len(new) > size:
                known.clear()
                new = list(set(words))
                if len(new) > size:
                    size = len(new)
                    code, log, share, kind, found = (np.resize(x, size) for x in (code, log, share, kind, found))
            if new:
                to = slice(len(known), len(known) + len(new))
                known.update(zip(new, range(to.start, to.stop)))
                line = np.fromiter(map(word_code, new), np.int64, len(new))
                at = np.minimum(np.searchsorted(codes, line), max(len(codes) - 1, 0))
                here = codes[at] == line if len(codes) else np.zeros(len(line), bool)
                mine = np.where(here, own_class[at] if len(codes) else -1, -1)
                code[to], found[to], log[to] = line, here, np.where(here, logs[at] if len(codes) else 0, 0.0)
                kind[to] = np.where(mine < 0, ending(line) + classes - ENDINGS, mine)
                share[to] = np.where(mine < 0, log[to] - log_mass[ending(line)], 0.0)
            at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            here = found[at]
            out.append((len(at), here.sum(), log[at].sum(), share[at].sum(), kind[at].tobytes(), code[at[~here]]))
        return pd.DataFrame(out, columns=["n_tokens", "n_known", "base", "inner", "classes", "rare"])

    # Written once: the row key must not change between the joins below.
    coded = (rows.select("doc_id", "held_out", classed("text").alias("c")).select("doc_id", "held_out", "c.*")
             .withColumn("row_key", F.monotonically_increasing_id()).checkpoint())
    model = _fit(coded.filter("not held_out").select("doc_id", "classes"), classes)

    @F.pandas_udf("double")
    def likelihood(packed: pd.Series) -> pd.Series:
        return pd.Series(log10_likelihood([np.frombuffer(p, "<u2") for p in packed], model) if len(packed) else [], dtype=float)

    rare = (coded.select("row_key", F.explode("rare").alias("code")).join(counts, "code")
            .groupBy("row_key").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log")))
    more = F.coalesce("log", F.lit(0.0))
    return (coded.select("row_key", "doc_id", "held_out", "n_tokens", "n_known", "base", "inner",
                         likelihood("classes").alias("path"))
            .join(rare, "row_key", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))).alias("base_score"),
                    (F.col("path") + F.col("inner") + more).alias("score")))


def _fit(coded: DataFrame, classes: int) -> StateModel:
    """Start from one run each of a small, hashed set of texts, then gather counts over growing shares of the
    texts, the last time over all of them, until their likelihood stops rising."""
    size = STATES + STATES**2 + classes * STATES
    place = F.xxhash64("doc_id", "classes")
    run = F.expr(f"substring(classes, 1 + {2 * RUN} * pmod(xxhash64(doc_id), ceil(length(classes) / {2 * RUN})), {2 * RUN})")
    first = sorted(bytes(r.run) for r in coded.filter(F.pmod(place, F.lit(max(coded.count(), 1))) < START_RUNS)
                   .select(run.alias("run")).limit(2 * START_RUNS).collect())
    noise = np.random.default_rng(3)
    model = StateModel.of(noise.random(size) * 10, classes)
    for _ in range(START_ROUNDS if first else 0):
        model = StateModel.of(_gathered(first, model)[:-1], classes)
    for share in SHARES:
        # The last share is all texts.
        part = coded.filter(F.pmod(place, F.lit(share)) == 0).select("classes").checkpoint() if share > 1 else coded.select("classes")
        before = -np.inf
        while True:
            def gather(frames: Iterator[pd.DataFrame], model: StateModel = model) -> Iterator[pd.DataFrame]:
                total = _gathered(chain.from_iterable(frame["classes"] for frame in frames), model)
                yield pd.DataFrame({"at": np.arange(size + 1), "value": total})

            summed = part.mapInPandas(gather, "at int, value double").groupBy("at").agg(F.sum("value").alias("v")).toPandas()
            counts = summed.sort_values("at")["v"].to_numpy()
            if not len(counts) or not counts[-1]:
                break
            model, reached = StateModel.of(counts[:-1], classes), counts[-1]
            if reached - before <= LEAST_RISE * abs(reached):
                break
            before = reached
    return model


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`score_texts` over every document."""
    return score_texts(documents(spark, folder))
