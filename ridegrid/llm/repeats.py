"""Long passages that repeat across documents, kept only where they occur first.

A passage is any window of ``WINDOW`` consecutive words. Hashes of word runs first
tell which earlier documents a document has to be read against. Each of these is
a reference: its suffix automaton gives, for every position of a later document, the
longest run of words ending there that the reference holds, and runs of a window or
more are removed. Work grows with the repeated text, not with pairs of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.rows import MAX_BROADCAST_IDS, documents, words_of
from ridegrid.operators.joins import sized_broadcast

WINDOW = 50
# Documents read against one copy of a reference's automaton; more of them are split over several tasks.
READERS = 256
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, by its start."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, len(words)), dtype=np.uint64)])
    runs = (sums[width:] - sums[:-width]) * _powers(BASE_INVERSE, len(words) - width + 1)
    return (runs ^ (runs >> np.uint64(31))) * np.uint64(BASE)


def window_marks(words: list[bytes], window: int) -> np.ndarray:
    """For each window, by its start, the smallest hash among its runs of half its length."""
    half = max(1, window // 2)
    marks, width, span = run_hashes(words, half), 1, window - half + 1
    while width < span and len(marks):
        step = min(width, span - width)
        marks = np.minimum(marks[:-step], marks[step:])
        width += step
    return marks


class SuffixAutomaton:
    """All runs of words of one text. Each state stands for runs that end at the same places."""

    def __init__(self, words: list[bytes]):
        self.after: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        after, link, length, last = self.after, self.link, self.length, 0
        for word in words:
            state, at = len(after), last
            after.append({})
            length.append(length[last] + 1)
            while at >= 0 and word not in after[at]:
                after[at][word] = state
                at = link[at]
            known = after[at][word] if at >= 0 else 0
            if at >= 0 and length[known] != length[at] + 1:
                # Only the shorter runs of this state also end here, so they get a state of their own.
                short = len(after)
                after.append(after[known].copy())
                length.append(length[at] + 1)
                link.append(0)
                link.append(link[known])
                link[known] = short
                while at >= 0 and after[at].get(word) == known:
                    after[at][word] = short
                    at = link[at]
                known = short
                link[state] = known
            else:
                link.append(known)
            last = state

    def spans(self, words: list[bytes], window: int) -> list[list[int]]:
        """Ranges of ``words`` covered by runs of at least ``window`` words that this text holds, too."""
        after, link, length = self.after, self.link, self.length
        state = size = 0
        out: list[list[int]] = []
        for end, word in enumerate(words, 1):
            while word not in after[state] and state:
                state = link[state]
                size = length[state]
            if word in after[state]:
                state = after[state][word]
                size += 1
            if size >= window:
                if out and out[-1][1] >= end - size:
                    out[-1] = [min(out[-1][0], end - size), end]
                else:
                    out.append([end - size, end])
        return out


def _first_holders(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and ``reference``: for every window that starts in several documents, each later
    document with the first one."""
    @F.pandas_udf("array<bigint>")
    def marks_of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(window_marks(words_of(t, lower=False), window)).view(np.int64)
                          for t in texts], dtype=object)

    @F.pandas_udf("array<bigint>")
    def windows_of(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        out = []
        for text, marks in zip(texts, wanted):
            words = words_of(text, lower=False)
            out.append(np.unique(run_hashes(words, window).view(np.int64)[
                np.isin(window_marks(words, window).view(np.int64), marks)]))
        return pd.Series(out, dtype=object)

    several = lambda rows, key: rows.groupBy(key).agg(F.min("doc_id").alias("reference"), F.max("doc_id").alias("last")) \
        .filter("reference < last").select(key, "reference")
    # Sampled runs show which windows can repeat at all. Marks and windows are worked out twice rather than
    # stored: they would take more room than the texts.
    marks = docs.select("doc_id", F.explode(marks_of("text")).alias("mark"))
    wanted = marks.join(several(marks, "mark").select("mark"), "mark", "left_semi").groupBy("doc_id").agg(
        F.collect_set("mark").alias("marks")).checkpoint()
    windows = (docs.join(wanted, "doc_id")
               .select("doc_id", F.explode(windows_of("text", "marks")).alias("hash")))
    return windows.join(several(windows, "hash"), "hash").filter("doc_id > reference").select("doc_id", "reference").distinct().checkpoint()


def _repeated_ranges(docs: DataFrame, pairs: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and ``ranges``, flat word bounds, of what each document repeats of its references in ``pairs``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = None
        for frame in frames:
            out = []
            for doc_id, reads, text in frame.itertuples(index=False):
                words = words_of(text, lower=False)
                if not reads:
                    automaton = SuffixAutomaton(words)
                elif spans := automaton.spans(words, window):
                    out.append((doc_id, np.array(spans, np.int32).ravel()))
            yield pd.DataFrame(out, columns=["doc_id", "ranges"])

    shares = pairs.groupBy("reference").agg(F.ceil(F.count("*") / READERS).alias("shares"))
    readers = pairs.join(shares, "reference").select("doc_id", "reference", F.pmod(F.xxhash64("doc_id"), "shares").alias("share"))
    held = shares.select("reference", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    # While the pairs are few, they go to the texts, and only texts that are read move.
    held, readers = (sized_broadcast(x.checkpoint(), MAX_BROADCAST_IDS // 2) for x in (held, readers))
    rows = (held.join(texts, held.reference == texts.id).select("reference", "share", F.col("id").alias("doc_id"), F.lit(False).alias("reads"), "text")
            .unionByName(readers.join(texts, readers.doc_id == texts.id).select("reference", "share", "doc_id", F.lit(True).alias("reads"), "text")))
    # Each reference comes just before the documents that are read against it.
    return (rows.repartition("reference", "share").sortWithinPartitions("reference", "share", "reads")
            .select("doc_id", "reads", "text").mapInPandas(read, "doc_id long, ranges array<int>")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def first_occurrences(docs: DataFrame, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` for every row of ``docs``.

    Words lie between ASCII white space and are compared as written. A word is
    removed when a window over it also starts in a document with a smaller id;
    windows are judged on the given texts, not on what is left of them.
    ``kept_sha256`` is the digest of the kept words joined by spaces; ``keep_text``
    returns these (``kept``) themselves in its place. Null and empty texts have no
    words; repeated rows of one id are treated alike, rows without id stay whole;
    other columns are ignored.
    """
    name = "kept" if keep_text else "kept_sha256"

    @F.pandas_udf("n long, same binary")
    def sequence(texts: pd.Series) -> pd.DataFrame:
        rows = [words_of(t, lower=False) for t in texts]
        return pd.DataFrame({"n": [len(r) for r in rows], "same": [hashlib.sha256(b" ".join(r)).digest() for r in rows]})

    @F.pandas_udf(f"n_words long, n_removed long, {name} string")
    def kept(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, bounds in zip(texts, ranges):
            words = words_of(text, lower=False)
            left, end = [], 0
            for start, stop in sorted(np.asarray([] if bounds is None else bounds).reshape(-1, 2).tolist()):
                left += words[end:start]
                end = max(end, stop)
            left += words[end:]
            line = b" ".join(left)
            rows.append((len(words), len(words) - len(left), line.decode("utf-8", "replace") if keep_text else hashlib.sha256(line).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", name])

    texts = docs.select("doc_id", "text")
    # A later copy of a whole text repeats all of it, so only first copies are read.
    long = (texts.filter("doc_id is not null").select("doc_id", sequence("text").alias("s")).filter(F.col("s.n") >= window)
            .select("doc_id", "s.same").distinct().checkpoint())
    first = long.groupBy("same").agg(F.min("doc_id").alias("first_id"))
    copies = long.join(first, "same").filter("doc_id > first_id").select("doc_id").checkpoint()
    firsts = texts.join(sized_broadcast(first.select(F.col("first_id").alias("doc_id")).checkpoint(), MAX_BROADCAST_IDS), "doc_id", "left_semi")
    ranges = (_repeated_ranges(firsts, _first_holders(firsts, window), window)
              .unionByName(copies.select("doc_id", F.array(F.lit(0), F.lit((1 << 31) - 1)).alias("ranges"))).checkpoint())
    return (texts.join(ranges, "doc_id", "left")
            .select("doc_id", kept("text", "ranges").alias("k")).select("doc_id", "k.*"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`first_occurrences` over every document."""
    return first_occurrences(documents(spark, folder))
