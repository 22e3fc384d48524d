"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece one (B).

Both token lists of a text spell the same bytes. The byte offsets at which tokens
end are looked up from one list in the other; offsets common to both cut the lists
into groups that spell the same span. Inside a group, tokens whose bytes overlap are
linked. How often two ids are linked in the whole corpus tells which A id usually
stands for a B id.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.pieces import SPACE, read_model
from ridegrid.llm.rows import documents, most_frequent

# Both tokenizers part a text before a space between a visible character and any other, so each
# such part is aligned by itself and remembered. The class holds every character that any of them may take for white space.
VISIBLE = "[^\\s\x1c-\x1f\x85\u180e\u200b\u2060\ufeff]"
PARTS = re.compile(f"(?= .)(?<={VISIBLE})", re.DOTALL)
ENDS_VISIBLY = re.compile(f"{VISIBLE}\\Z")
# Parts that a worker remembers, about 400 bytes each.
CACHED = 300_000
TEXTS_AT_ONCE, PARTS_AT_ONCE = 250, 500
# Linked id pairs whose counts travel with each task (16 bytes each); the counts of all others are joined.
HEAD_PAIRS = 1 << 21

# Number of A tokens; the groups as ``a1,a2|b1;a3|b2,b3``; linked pairs, eight bytes each.
Part = tuple[int, str, bytes]


def byte_alphabet() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class TokenAligner:
    """Aligns texts; two ids make one number, ``a * size_b + b``."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.size_b = self.b.get_piece_size()
        code = byte_alphabet()
        self.bytes_a = {i: bytes(code[c] for c in t) if code.keys() >= set(t) else b""
                        for t, i in self.a.get_vocab().items()}
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.size_of_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.size_of_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.size_of_b = np.array(list(map(len, self.bytes_b)))
        # Each id as written inside a group's list, at the end of its A ids and at the end of the group.
        self.written = [f"{i}{mark}" for i in range(max(len(self.size_of_a), self.size_b)) for mark in ",|;"]
        self.parts: dict[str, Part | None] = {}

    def aligned_run(self, parts: list[str], a: np.ndarray, b: np.ndarray) -> dict[str, Part] | None:
        """Align the tokens of joined parts; ``None`` if they spell other bytes."""
        texts = [p.encode() for p in parts]
        if not (b"".join(map(self.bytes_a.__getitem__, a.tolist())) == b"".join(texts)
                == b"".join(map(self.bytes_b.__getitem__, b.tolist()))):
            return None
        ends_a, ends_b, ends = np.cumsum(self.size_of_a[a]), np.cumsum(self.size_of_b[b]), np.cumsum(list(map(len, texts)))
        both = np.sort(np.append(ends_a, ends_b), kind="stable")
        twice = np.append(both[1:] == both[:-1], False)
        common, cuts = both[twice], both[~twice]
        if not np.isin(ends, common).all():
            return None
        # Between two neighbouring ends of any tokens lies one A and one B token: these overlap.
        links = (a[np.searchsorted(ends_a, cuts)] * self.size_b + b[np.searchsorted(ends_b, cuts)]).tobytes()
        # A group's A ids are written before its B ids.
        side = np.append(2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1)
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(side != np.append(side[1:], -1), 1 + side % 2, 0)
        written = list(map(self.written.__getitem__, (3 * np.append(a, b)[order] + mark).tolist()))
        n_a, n_b, n_links = (np.searchsorted(e, ends, "right") for e in (ends_a, ends_b, cuts))
        spans = [pairwise([0, *n.tolist()]) for n in (n_a, n_a + n_b, 8 * n_links)]
        return {part: (a_to - a_from, "".join(written[w:w_to])[:-1], links[x:x_to])
                for part, (a_from, a_to), (w, w_to), (x, x_to) in zip(parts, *spans)}

    def learn(self, parts: list[str]) -> dict[str, Part | None]:
        """Align parts that each start with a space; ``None`` for one whose A or B tokens spell other bytes."""
        # Joined parts are read as each alone, but after white space the next one's space would belong to it.
        joined = [p for p in parts if ENDS_VISIBLY.search(p)]
        runs = [joined[at:at + PARTS_AT_ONCE] for at in range(0, len(joined), PARTS_AT_ONCE)]
        runs += [[p] for p in set(parts).difference(joined)]
        learnt: dict[str, Part | None] = {}
        while runs:
            texts, halves = list(map("".join, runs)), []
            read_a = self.a.encode_batch_fast(texts, add_special_tokens=False)
            read_b = self.b.encode([t[1:] for t in texts], num_threads=1)
            for run, a, b in zip(runs, read_a, read_b):
                found = self.aligned_run(run, np.array(a.ids, np.int64), np.array(b, np.int64))
                if found is None and len(run) > 1:
                    halves += [run[:len(run) // 2], run[len(run) // 2:]]
                else:
                    learnt.update(found or {run[0]: None})
            runs = halves
        return learnt

    def align(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Numbers of A tokens, B tokens and groups, the groups and the linked pairs of whole texts, with a
        space put before each; all zero and empty for one without tokens."""
        known = self.parts
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [PARTS.split(" " + text) if text else [] for text in texts[at:at + TEXTS_AT_ONCE]]
            known.update(self.learn(list(set().union(*split).difference(known))))
            for parts in split:
                found = list(map(known.__getitem__, parts))
                if not found or None in found:
                    yield 0, 0, 0, "", b""
                    continue
                n_a, groups, links = zip(*found)
                n_a, groups, links = sum(n_a), ";".join(groups), b"".join(links)
                n_groups = groups.count(";") + 1
                # A group's tokens overlap in a chain, so it has one link less than tokens.
                yield n_a, len(links) // 8 + n_groups - n_a, n_groups, groups, links
            # Frequent parts come early, so the first ones are kept.
            while len(known) > CACHED:
                known.popitem()


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> TokenAligner:
    """One aligner for each Python worker, which keeps its remembered parts between tasks."""
    return TokenAligner(byte_level, pieces)


def link_counts(linked: DataFrame) -> DataFrame:
    """``pair`` and ``n``: how often each id pair is linked in all rows of ``linked`` (``pairs``, ``times``)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for frame in frames:
            pairs = np.frombuffer(b"".join(frame["pairs"]), np.int64)
            times = np.frombuffer(b"".join(frame["times"]), np.int32).astype(np.int64)
            held = pd.concat([held, pd.Series(times, pairs)]).groupby(level=0).sum()
            if len(held) > 1_000_000:
                yield pd.DataFrame({"pair": held.index, "n": held.to_numpy()}, dtype="int64")
                held = held.iloc[:0]
        yield pd.DataFrame({"pair": held.index, "n": held.to_numpy()}, dtype="int64")

    return (linked.select("pairs", "times").mapInPandas(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: bytes, keep_groups: bool = False,
                   head_pairs: int = HEAD_PAIRS) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and
    ``groups_sha256`` for every row of ``docs``.

    ``byte_level`` is the content of A's tokenizer file, ``pieces`` that of B's model. A reads the
    text with a space before it, which B adds itself; special tokens inside texts are plain text.
    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` and is returned in place of its digest with
    ``keep_groups``. The count of a link is how often its two ids are linked in all rows;
    ``count_sum`` adds them up, and ``n_best`` is the number of links whose count no other link of
    that B id exceeds. Null and empty texts, and those whose tokens spell other bytes than the text,
    have no tokens: zeros and an empty string. Repeated rows count each time and get equal results,
    rows without an id are treated alike, other columns are ignored.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()

    name = "groups" if keep_groups else "groups_sha256"

    @F.pandas_udf(f"n_a long, n_b long, n_groups long, {name} string, pairs binary, times binary")
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_level, pieces)
        for texts in batches:
            rows = []
            for *sizes, groups, links in aligner.align(texts.tolist()):
                if groups and not keep_groups:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
                pairs, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                rows.append((*sizes, groups, pairs.tobytes(), times.astype(np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", name, "pairs", "times"])

    # Written once: the row key must not change between the joins below.
    linked = (docs.select("doc_id", aligned("text").alias("t"))
              .select("doc_id", "t.*")
              .withColumn("row_key", F.monotonically_increasing_id()).checkpoint())
    counts = link_counts(linked).withColumn("b", F.col("pair") % size_b).checkpoint()
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint()
    head = most_frequent(counts, head_pairs).toPandas().sort_values("pair")
    table = docs.sparkSession.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("pair", "n", "best")))

    @F.pandas_udf("n_links long, n_best long, count_sum long, rare array<struct<pair: bigint, times: int>>")
    def looked_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, n, best = table.value
        rows = []
        for pair, time in zip(pairs, times):
            pair, time = np.frombuffer(pair, np.int64), np.frombuffer(time, np.int32).astype(np.int64)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            here, held = at[found], time[found]
            rows.append((time.sum(), held[best[here]].sum() if len(here) else 0, (held * n[here]).sum() if len(here) else 0,
                         [{"pair": p, "times": t} for p, t in zip(pair[~found].tolist(), time[~found].tolist())]))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum", "rare"])

    scored = linked.withColumn("l", looked_up("pairs", "times")).drop("pairs", "times").checkpoint()
    rare = (scored.select("row_key", F.explode("l.rare").alias("r")).select("row_key", "r.pair", "r.times")
            .join(counts, "pair").groupBy("row_key")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    more = lambda name: F.coalesce(name, F.lit(0))
    return (scored.join(rare, "row_key", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "l.n_links", (F.col("l.n_best") + more("more_best")).alias("n_best"),
                    (F.col("l.count_sum") + more("more_sum")).alias("count_sum"), name))


def read_byte_level(path: str | None = None) -> str:
    """The tokenizer file; by default the 50k byte-level BPE in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`aligned_tokens` over every document."""
    return aligned_tokens(documents(spark, folder), read_byte_level(), read_model())
