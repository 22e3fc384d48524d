"""Approximate nearest neighbours from one hierarchical navigable small-world graph per shard.

A shard's vectors are nodes of a stack of graphs, each holding a random sixteenth of
the one below. A search walks from the sparsest graph down, always to the open node
nearest to the query. Neighbours lie in flat arrays, so many queries walk side by side.
Each query asks every shard, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.vectors import grid, query_blocks, usable_vectors
from ridegrid.sources.tables import read_table

SHARD = 1 << 14
LINKS = 32        # of a node, in each graph
CHOICE = 64       # nearest nodes among which a node's links are chosen
THINNING = 16     # of the nodes from one graph to the next
BEAM = 100        # nodes kept in a search; more find more of the true neighbours
STEP = 4          # nodes opened at once in a search
QUERIES = 256     # that walk side by side


def _nearest(distances: np.ndarray, most: int) -> np.ndarray:
    """Columns of the ``most`` smallest values of each row, smallest first."""
    most = min(most, distances.shape[1])
    found = np.argpartition(distances, most - 1, axis=1)[:, :most]
    return np.take_along_axis(found, np.take_along_axis(distances, found, axis=1).argsort(axis=1, kind="stable"), axis=1)


def chosen_links(vectors: np.ndarray, near: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """At most :data:`LINKS` of each node's candidates ``near`` (nearest first, infinitely far ones are none).

    A candidate nearer to a node already chosen than to the node itself is taken only if places are
    left, so that links lead in all directions. Missing links are -1.
    """
    out = np.full((len(near), LINKS), -1, np.int32)
    for at in range(0, len(near), 256):
        part, far = near[at:at + 256], distances[at:at + 256]
        points = vectors[part]
        squares = np.einsum("ncd,ncd->nc", points, points)
        between = squares[:, :, None] + squares[:, None] - 2 * points @ points.transpose(0, 2, 1)
        closest = np.full(part.shape, np.inf, np.float32)
        apart = np.zeros(part.shape, bool)
        for c in range(part.shape[1]):
            apart[:, c] = far[:, c] < closest[:, c]
            np.minimum(closest, between[:, c], out=closest, where=apart[:, c, None])
        order = np.argsort(np.where(np.isinf(far), 2, ~apart), axis=1, kind="stable")[:, :LINKS]
        out[at:at + 256, :order.shape[1]] = np.where(np.isinf(np.take_along_axis(far, order, axis=1)), -1,
                                                     np.take_along_axis(part, order, axis=1))
    return out


def _graph(vectors: np.ndarray) -> np.ndarray:
    """Links of each node. Nodes arrive in order: each is first linked with earlier ones, then all
    choose among the nodes linked with them. A shard is small, so products find the nearest earlier nodes."""
    size = len(vectors)
    squares = np.einsum("nd,nd->n", vectors, vectors)
    first, far = np.zeros((size, min(CHOICE, size)), np.int64), np.full((size, min(CHOICE, size)), np.inf, np.float32)
    for at in range(0, size, 512):
        end = min(at + 512, size)
        distances = np.maximum(squares[at:end, None] + squares[:end] - 2 * vectors[at:end] @ vectors[:end].T, 0)
        distances[np.arange(at, end)[:, None] <= np.arange(end)] = np.inf
        found = _nearest(distances, CHOICE)
        first[at:end, :found.shape[1]], far[at:end, :found.shape[1]] = found, np.take_along_axis(distances, found, axis=1)
    links = chosen_links(vectors, first, far)
    node, place = np.nonzero(links >= 0)
    other = links[node, place].astype(np.int64)
    # Both ways, each once, the nearest CHOICE of each node.
    pairs = np.unique(np.concatenate([node * size + other, other * size + node]))
    node, other = pairs // size, pairs % size
    apart = vectors[node] - vectors[other]
    apart = np.einsum("nd,nd->n", apart, apart)
    order = np.lexsort((apart, node))
    node, other, apart = node[order], other[order], apart[order]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    keep = place < CHOICE
    first, far = np.zeros((size, CHOICE), np.int64), np.full((size, CHOICE), np.inf, np.float32)
    first[node[keep], place[keep]], far[node[keep], place[keep]] = other[keep], apart[keep]
    return chosen_links(vectors, first, far)


def build_graphs(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the vectors, and the links of each graph by place in that order; every graph holds
    the first nodes of the one below it."""
    rng = np.random.default_rng(seed)
    level = np.floor(-np.log(1 - rng.random(len(vectors))) / np.log(THINNING)).astype(int)
    order = np.argsort(-level, kind="stable")
    sizes = [n for n in (np.count_nonzero(level >= at) for at in range(level.max(initial=0) + 1)) if n]
    return order, [_graph(vectors[order[:n]]) for n in sizes]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes that walks from the ``start`` nodes of each query reach, nearest first; -1 for none."""
    size, count = len(links), len(queries)
    squares = np.einsum("nd,nd->n", vectors, vectors)
    seen = np.zeros((count, size), bool)
    held, far = np.full((count, beam), -1, np.int64), np.full((count, beam), np.inf, np.float32)
    opened = np.ones((count, beam), bool)
    keys = np.unique((np.arange(count)[:, None] * size + start)[start >= 0])
    while len(keys):
        row, node = keys // size, keys % size
        seen[row, node] = True
        found = squares[node] - 2 * np.einsum("nd,nd->n", vectors[node], queries[row])
        place = np.arange(len(row)) - np.searchsorted(row, row)
        new, apart = np.full((count, place.max() + 1), -1, np.int64), np.full((count, place.max() + 1), np.inf, np.float32)
        new[row, place], apart[row, place] = node, found
        held, far = np.hstack([held, new]), np.hstack([far, apart])
        opened = np.hstack([opened, new < 0])
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        held, far, opened = (np.take_along_axis(x, best, axis=1) for x in (held, far, opened))
        step = min(STEP, beam)
        pick = np.argpartition(np.where(opened, np.inf, far), step - 1, axis=1)[:, :step]
        row, place = np.nonzero(~np.take_along_axis(opened, pick, axis=1))
        place = pick[row, place]
        opened[row, place] = True
        near = links[held[row, place]]
        keys = (row[:, None] * size + near)[near >= 0]
        keys = np.unique(keys[~seen.ravel()[keys]])
    return np.take_along_axis(held, far.argsort(axis=1, kind="stable"), axis=1)


def _points(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """What to take off vectors and divide them by, so that single precision suffices to compare distances."""
    middle = vectors.mean(axis=0)
    return middle, float(abs(vectors - middle).max()) or 1.0


def build_index(rows: DataFrame, length: int, most: int) -> DataFrame:
    """One row per shard of usable ``rows``: its distinct ``vectors`` in node order, the first ``most`` + 1
    ``ids`` of each (-1 for none), and the ``links`` of each graph, all as flat arrays.

    Rows are dealt to shards of about :data:`SHARD` rows by a hash of their id.
    """
    shards = max(1, -(-rows.count() // SHARD))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        vectors, which = np.unique(grid(shard["embedding"], length), axis=0, return_inverse=True)
        by_vector = np.argsort(which := which.ravel(), kind="stable")
        place = np.arange(len(which)) - np.searchsorted(which[by_vector], which[by_vector])
        ids = np.full((len(vectors), most + 1), -1, np.int64)
        # More copies of one vector than can be among the results are not needed.
        keep = place <= most
        ids[which[by_vector][keep], place[keep]] = shard["vec_id"].to_numpy()[by_vector][keep]
        middle, scale = _points(vectors)
        order, links = build_graphs(((vectors - middle) / scale).astype(np.float32))
        return pd.DataFrame({"vectors": [vectors[order].tobytes()], "ids": [ids[order].tobytes()],
                             "links": [[graph.tobytes() for graph in links]]})

    return (rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInPandas(build, "vectors binary, ids binary, links array<binary>"))


def search_shard(vectors: np.ndarray, ids: np.ndarray, links: list[np.ndarray], queries: np.ndarray,
                 own: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``most`` nearest rows found for each query, without its ``own`` id.
    Missing ones are infinitely far."""
    middle, scale = _points(vectors)
    points = ((vectors - middle) / scale).astype(np.float32)
    out = []
    for at in range(0, len(queries), QUERIES):
        part = queries[at:at + QUERIES]
        moved, nodes = ((part - middle) / scale).astype(np.float32), np.zeros((len(part), 1), np.int64)
        for graph in reversed(links[1:]):
            nodes = walk(points[:len(graph)], graph, moved, nodes, 8)
        nodes = walk(points, links[0], moved, nodes, max(BEAM, most + 1))[:, :2 * most + 1]
        far = np.where(nodes < 0, np.inf, np.sqrt(np.square(part[:, None] - vectors[nodes]).sum(axis=2)))
        found = ids[nodes].reshape(len(part), -1)
        far = np.where((found < 0) | (found == own[at:at + QUERIES, None]), np.inf, far.repeat(ids.shape[1], axis=1))
        order = np.lexsort((found, far), axis=-1)[:, :most]
        out.append((np.take_along_axis(found, order, axis=1), np.take_along_axis(far, order, axis=1)))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def nearest_neighbours(rows: DataFrame, is_query, most: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``most`` nearest rows found for each query.

    ``rows`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on them. ``score`` is the
    Euclidean distance in double precision, equal ones go by the smaller id, and a query is not its own
    neighbour. Fewer are returned where there are fewer. The search is approximate: it may miss a true
    neighbour, but every row is in the index and each distance is exact.

    Rows with a null id or vector, with null or non-finite components or with zeros only take no part.
    Repeated rows count once, shorter vectors as if they ended in zeros, other columns are ignored, and
    an empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = usable_vectors(rows.filter(F.exists("embedding", lambda x: x != 0))).select("vec_id", "embedding").checkpoint()
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    index, result = build_index(rows, length, most).checkpoint(), None
    for block in query_blocks(rows.filter(is_query), length):
        sent = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), grid(block["embedding"], length)))

        def search(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            own, queries = sent.value
            for frame in frames:
                for vectors, ids, links in frame.itertuples(index=False):
                    ids = np.frombuffer(ids, np.int64).reshape(-1, most + 1)
                    found, far = search_shard(np.frombuffer(vectors).reshape(len(ids), length), ids,
                                              [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in links], queries, own, most)
                    row, place = np.nonzero(np.isfinite(far))
                    yield pd.DataFrame({"query_id": own[row], "vec_id": found[row, place], "score": far[row, place]})

        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        near = (index.mapInPandas(search, "query_id long, vec_id long, score double")
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
                .select("query_id", "rank", "vec_id", "score").checkpoint())
        result = near if result is None else result.union(near)
    return result if result is not None else spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`nearest_neighbours` of every hundredth embedding among all of them."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
