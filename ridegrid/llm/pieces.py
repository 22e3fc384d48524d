"""SentencePiece BPE encoding by backtracking, and decoding.

Merging pairs one by one is replaced by a search for the one piece sequence in
which all neighbours are stable. From the left, the longest piece is tried
first (found in a trie of all pieces), then shorter ones; a piece may
follow another only if merging their joined text gives back just these two.
Positions from which no ending was reached are marked, so no position is left
twice. Pieces hold spaces only at their start, so each word is encoded by itself
and remembered; all new words of a batch are searched side by side.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ridegrid.llm.rows import documents

SPACE = "▁"
# Words that a worker remembers, about 200 bytes each. Workers keep them from one stage to the next,
# so they share an executor's memory with what other stages do.
CACHED = 100_000
# Slots for neighbour checks that a worker remembers, eight bytes each.
PAIR_SLOTS = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)
TEXTS_AT_ONCE = 250


class PieceEncoder:
    """Encodes as ``SentencePieceProcessor.encode`` does for a BPE model with
    byte fallback, unchanged text and a leading space."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.end = lib.eos_id()
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        self.ids = {p: i for i, p in enumerate(self.pieces)
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.score = {p: lib.get_score(i) for p, i in self.ids.items()}
        # A piece that its own text does not merge into never shows up in an encoding.
        used = {p: i for p, i in self.ids.items() if len(p) == 1 or self.merge(p) == [p]}
        # Nodes of the trie: 0 is its root, a child's number is the place of its parent and letter, plus one.
        nodes = {"": 0}
        for piece in used:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        self.children = pd.Index([nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p])
        self.piece_at = np.array([used.get(p, -1) for p in nodes])
        self.length = np.array(list(map(len, self.pieces)))
        # The longest piece that each one starts with, other than itself; else -1.
        self.shorter = np.array([next((used[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in used), -1)
                                 for p in self.pieces])
        letters = "".join(p for p in self.ids if len(p) == 1 and p != SPACE)
        # Words with the spaces before them, runs of spaces, and runs of characters that are spelled in bytes.
        self.runs = re.compile(f"{SPACE}*[{re.escape(letters)}]+|{SPACE}+|[^{SPACE}{re.escape(letters)}]+")
        self.letters = {SPACE, *letters}
        self.gap = next(c for c in map(chr, count()) if c not in self.letters)
        self.pairs = np.full(PAIR_SLOTS, -1)  # twice the pair's number, plus one if it is stable
        self.words: dict[str, bytes] = {}  # ids of four bytes each

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging the best-scored neighbours, leftmost first."""
        score, parts = self.score, list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(-score[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
        heapq.heapify(queue)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, ""
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and parts[left] + parts[right] in score:
                    heapq.heappush(queue, (-score[parts[left] + parts[right]], left, parts[left] + parts[right]))
        return [p for p in parts if p]

    def stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces stay as they are when their joined text is merged, for pairs of ids."""
        pair = left * len(self.pieces) + right
        slot = (pair.view(np.uint64) * MIX >> np.uint64(32)) % np.uint64(len(self.pairs))
        held = self.pairs[slot]
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            asked, where = np.unique(pair[new], return_inverse=True)
            texts = [[self.pieces[i] for i in divmod(p, len(self.pieces))] for p in asked.tolist()]
            held[new] = (2 * asked + [self.merge("".join(two)) == two for two in texts])[where]
            self.pairs[slot[new]] = held[new]
        return held & 1 == 1

    def longest(self, text: str) -> np.ndarray:
        """For each position the longest piece that starts there; 0 where none does."""
        letters = np.frombuffer(text.encode("utf-32-le"), np.int32).astype(np.int64)
        longest, start, node, depth = np.zeros(len(text), np.int64), np.arange(len(text)), 0, 0
        while len(start):
            node = self.children.get_indexer(node << 21 | letters[start + depth]) + 1
            start, node, depth = start[node > 0], node[node > 0], depth + 1
            piece = self.piece_at[node]
            longest[start[piece >= 0]] = piece[piece >= 0]
        return longest

    def search(self, words: list[str]) -> list[bytes]:
        """Ids of each word; all their characters are in the vocabulary."""
        text, length = self.gap.join([*words, ""]), self.length
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.append(0, ends[:-1] + 1)
        longest = self.longest(text)
        # For each position, the piece that leads to it and whether no ending was reached from it.
        before, failed = np.zeros(len(text), np.int64), np.zeros(len(text), bool)
        at, start, end, piece = starts, starts, ends, longest[starts]
        while len(at):
            to = at + length[piece]
            fits = ~failed[to]
            inner = np.flatnonzero(fits & (at > start))
            fits[inner] = self.stable(before[at[inner]], piece[inner])
            before[to[fits]] = piece[fits]
            at = np.where(fits, to, at)
            piece = np.where(fits, longest[at], self.shorter[piece])
            stuck = np.flatnonzero(piece < 0)
            while len(stuck):
                failed[at[stuck]] = True
                left = before[at[stuck]]
                at[stuck] -= length[left]
                piece[stuck] = self.shorter[left]
                stuck = stuck[piece[stuck] < 0]
            going = at < end
            if not going.all():
                at, start, end, piece = at[going], start[going], end[going], piece[going]
        path, at, start = np.zeros(len(text), bool), ends, starts
        while len(at):
            path[at] = True
            at = at - length[before[at]]
            at, start = at[at > start], start[at > start]
        ids = before[path].astype(np.int32).tobytes()
        return [ids[a:b] for a, b in pairwise([0, *(4 * np.cumsum(path)[ends]).tolist()])]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of runs of a text, four bytes each."""
        learnt, plain = {}, []
        for word in words:
            if word[0] not in self.letters:
                learnt[word] = self.bytes[list(word.encode("utf-8", "replace"))].tobytes()
            elif word[:2] == SPACE * 2:  # runs of spaces merge by position, not by score
                learnt[word] = np.array([self.ids[p] for p in self.merge(word)], np.int32).tobytes()
            else:
                plain.append(word)
        if plain:
            learnt.update(zip(plain, self.search(plain)))
        return learnt

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text and the end id; a null text counts as empty."""
        known, end = self.words, np.int32(self.end).tobytes()
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            runs = [self.runs.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[at:at + TEXTS_AT_ONCE]]
            learnt = self.learn(list(set().union(*runs).difference(known)))
            known.update(learnt)
            encoded = [b"".join(map(known.__getitem__, words)) + end for words in runs]
            # Frequent words come early, so the first ones are kept, but no very long ones.
            for word in [w for w in learnt if len(w) > 40]:
                del known[word]
            while len(known) > CACHED:
                known.popitem()
            for ids in encoded:
                yield np.frombuffer(ids, np.int32)

    def encode(self, text: str | None) -> list[int]:
        return next(self.encode_all([text])).tolist()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the 32k BPE model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, which keeps its remembered words between tasks."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, keep_ids: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for each row of ``docs``.

    Whole texts are encoded, with an end id; the digests are those of the decimal
    ids joined by spaces and of the text decoded from them. ``keep_ids`` returns the
    ids (``ids``) themselves in place of the digests. Null texts count as empty;
    repeated rows are encoded alike; other columns are ignored.
    """
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    columns = ["n_tokens", "ids"] if keep_ids else ["n_tokens", "ids_sha256", "decoded_sha256"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            # Ids take more room than their texts, so they leave in smaller batches.
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for ids in encoder.encode_all(part["text"].to_pylist()):
                    rows.append((len(ids), ids) if keep_ids else
                                (len(ids), digest(" ".join(map(str, ids.tolist()))), digest(encoder.decode(ids.tolist()))))
                kinds = [pa.int64()] + ([pa.list_(pa.int32())] if keep_ids else [pa.string()] * 2)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))], ["doc_id", *columns])

    # Arrow batches hold the texts once; a few at a time become Python strings.
    kinds = "n_tokens long, " + ("ids array<int>" if keep_ids else "ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`encode_pieces` over every document."""
    return encode_pieces(documents(spark, folder), read_model())
