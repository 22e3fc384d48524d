"""Hard negatives and nearest neighbours against plain versions, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import hard_negatives as hard, neighbours

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def made_up_rows() -> list[tuple]:
    """Random vectors with many copies of one, repeated rows, and rows that take no part."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 9)).round(2)
    vectors[100:160] = vectors[100]
    vectors[5] = 0
    rows = [(n, int(rng.integers(4)), v.tolist()) for n, v in enumerate(vectors)]
    rows += rows[:20] + [(900, None, rows[1][2]), (901, 1, None), (None, 1, rows[1][2]), (902, 1, [math.nan] * 9),
                         (903, 1, [math.inf] * 9), (904, 1, [None] * 9), (905, 2, [0.5, 0.25]), (906, 2, [])]
    return [(*r, "x", 1) for r in rows]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


def usable(labelled: bool) -> dict[int, tuple]:
    out = {}
    for n, label, vector, *_ in made_up_rows():
        if n is not None and vector is not None and (label is not None or not labelled) \
                and all(x is not None and math.isfinite(x) for x in vector):
            out[n] = label, np.pad(np.array(vector, np.float32).astype(float), (0, 9 - len(vector)))
    return out


def test_hard_negatives_equal_all_pairs(rows):
    known = {n: (label, np.floor(256 * v).astype(int)) for n, (label, v) in usable(True).items()}
    expected = set()
    for a in (n for n in known if n % 10 == 0):
        score = {n: int(known[a][1] @ v) for n, (_, v) in known.items()}
        best = sorted((n for n in known if n != a), key=lambda n: (-score[n], n))
        for p in [n for n in best if known[n][0] == known[a][0]][:5]:
            inside = [n for n in best if known[n][0] != known[a][0] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            expected |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(inside[:3], 1)}
    got = [tuple(r) for r in hard.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()]
    assert len(expected) > 300 and len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("length, size", [(1, 1 << 26), (64, 300), (900, 1 << 16), (5000, 40)])
def test_products_are_exact(length, size):
    rng = np.random.default_rng(length)
    left, right = rng.integers(-size, size, (2, 30, length))
    right[0] = left[0]
    primes = hard.residue_primes(length, int(max((left**2).sum(axis=1).max(), (right**2).sum(axis=1).max())))
    assert (hard.exact_products(hard.residues(left, primes), hard.residues(right, primes), primes) == left @ right.T).all()


def test_vectors_too_long_for_exact_scores(spark):
    rows = spark.createDataFrame([(1, 1, [1e30])], "vec_id long, label int, embedding array<double>")
    with pytest.raises(ValueError, match="smaller scale"):
        hard.hard_negatives(rows, F.lit(True))


def test_nearest_neighbours_of_small_shards_are_exact(rows, monkeypatch):
    known = {n: v for n, (_, v) in usable(False).items() if v.any()}
    expected = {}
    for q in (n for n in known if n % 20 == 0):
        far = {n: math.dist(known[q], v) for n, v in known.items() if n != q}
        expected[q] = sorted(far.items(), key=lambda x: (round(x[1], 9), x[0]))[:10]
    for shard in (1 << 14, 60):
        monkeypatch.setattr(neighbours, "SHARD", shard)
        got = {}
        for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
            assert r.rank == len(got[r.query_id])
        assert {q: [n for n, _ in x] for q, x in got.items()} == {q: [n for n, _ in x] for q, x in expected.items()}
        assert all(np.allclose([x for _, x in got[q]], [x for _, x in expected[q]], atol=1e-12) for q in got)


def test_most_true_neighbours_are_found(spark, mid_dir):
    """Recall over the given embeddings and over tight clusters made up for the test."""
    rng = np.random.default_rng(8)
    clusters = rng.normal(size=(50, 16))[rng.integers(50, size=5000)] + rng.normal(size=(5000, 16)) / 50
    given = np.array([r.embedding for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()])
    for vectors in (clusters, given):
        order, links = neighbours.build_graphs(vectors.astype(np.float32))
        ids = np.stack([order] + [np.full(len(order), -1)] * 10, axis=1)
        queries = np.arange(0, len(vectors), 10)
        found, _ = neighbours.search_shard(vectors[order], ids, links, vectors[queries], queries, 10)
        true = [np.argsort(((vectors - vectors[q])**2).sum(axis=1))[1:11] for q in queries]
        assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true)]) > 0.95


def test_few_rows_and_empty_tables(spark, rows):
    two = rows.filter("vec_id in (10, 20)")
    assert sorted(tuple(r)[:3] for r in neighbours.nearest_neighbours(two, F.lit(True)).collect()) == [(10, 1, 20), (20, 1, 10)]
    for search in (neighbours.nearest_neighbours, hard.hard_negatives):
        assert search(rows.limit(0), F.lit(True)).collect() == []
        assert search(rows.filter("vec_id = 10"), F.lit(True)).collect() == []
