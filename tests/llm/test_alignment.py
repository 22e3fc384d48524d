"""Token alignment against plain overlaps of byte ranges, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest

from ridegrid.llm import alignment, pieces

random.seed(9)
LETTERS = [*"  abtheoinéß梦\n.!\t😀'", "the ", "   ", "'s ", " ", "<|endoftext|>", "</s>", "12", "\r\n"]
TEXTS = [None, "", " ", "\n", "word", "word", "a▁b", "It's <|endoftext|> here </s>", "x" * 3000, "many words " * 3000,
         *("".join(random.choices(LETTERS, k=random.randint(1, 80))) for _ in range(300))]


@pytest.fixture(scope="module")
def aligner():
    return alignment.TokenAligner(alignment.read_byte_level(), pieces.read_model())


def brute_force(aligner):
    """Whole texts by the two libraries, every pair of tokens tested for a common byte."""
    rows, counts = [], Counter()
    for text in TEXTS:
        a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        spelled = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
        if not text or not b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
            rows.append((0, 0, "", []))
            continue
        ends = [list(accumulate(map(len, s))) for s in spelled]
        groups, at = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), at, to)))
            at = to
        ranges = [list(zip([0, *e], e)) for e in ends]
        links, first = [], 0
        for i, (start, end) in enumerate(ranges[0]):
            while ranges[1][first][1] <= start:
                first += 1
            for j in range(first, len(b)):
                if ranges[1][j][0] >= end:
                    break
                links.append((a[i], b[j]))
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(n_a, n_b, len(g.split(";")) if g else 0, len(links), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links), g) for n_a, n_b, g, links in rows]


def test_aligned_tokens(spark, aligner):
    """All counts from the table that travels with the tasks, from the join, and from both."""
    expected = brute_force(aligner)
    assert sum(r[0] == 0 for r in expected) < 120 and any("," in g.split("|")[0] and "," in g.split("|")[1]
                                                          for r in expected for g in r[-1].split(";") if g)
    rows = [(n, t, "x", 1) for n, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row_key int")
    for head in (1 << 21, 0, 50):
        got = alignment.aligned_tokens(docs, alignment.read_byte_level(), pieces.read_model(), True, head)
        assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == dict(enumerate(expected))
    digests = alignment.aligned_tokens(docs, alignment.read_byte_level(), pieces.read_model())
    assert {r.doc_id: r.groups_sha256 for r in digests.collect()} == {
        n: g and hashlib.sha256(g.encode()).hexdigest() for n, (*_, g) in enumerate(expected)}


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "one")], "doc_id long, text string")
    files = alignment.read_byte_level(), pieces.read_model()
    assert [(r.n_links, r.n_best, r.count_sum) for r in alignment.aligned_tokens(docs, *files).collect()] == [(1, 1, 3)] * 3
    assert alignment.aligned_tokens(docs.limit(0), *files).collect() == []


def test_new_parts_of_many_texts_are_read_together(monkeypatch):
    """One part of ``a▁b`` spells other bytes; its neighbours are aligned all the same."""
    aligner, calls = alignment.TokenAligner(alignment.read_byte_level(), pieces.read_model()), []
    monkeypatch.setattr(aligner, "learn", lambda parts, learn=aligner.learn: calls.append(len(parts)) or learn(parts))
    texts = [f"first{n} second{n}" for n in range(100)] + ["a▁b", "white ", "space"]
    got = [row[:3] for row in aligner.align(texts)]
    assert calls == [203] and got[100] == (0, 0, 0)
    assert [row[:2] for row in got[:100] + got[101:]] == [
        (len(aligner.a.encode(" " + t, add_special_tokens=False).ids), len(aligner.b.encode(t))) for t in texts if t != "a▁b"]
