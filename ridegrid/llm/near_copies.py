"""Near-copies of documents by a chosen-path set similarity join.

A document is the set of its word shingles, sketched by minwise tokens. A tree
splits the documents by chosen tokens: documents that agree in a node's chosen
token go to the same child, so similar ones stay together and others part. Nodes
that are small are compared exhaustively, others branch again, and independent
trees make it near certain that each similar pair meets in some node. What is
already known to be one group is not compared again, so a group of any size costs
in proportion to its rows. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.llm.components import connected_components
from ridegrid.llm.rows import MAX_BROADCAST_IDS, documents, drop_ids, words_of
from ridegrid.operators.joins import sized_broadcast

TOKENS = 80
# A tree's first levels are taken at once: a pair at 80 % similarity agrees in three chosen tokens
# with probability 0.51, and still meets in a node with 0.32 however many levels follow.
# 26 trees then miss it with probability 8e-9 and 5e-5.
FIRST_LEVELS, TREES = 3, 26
# Open pairs are those not yet known to be of one group. Nodes with at most NODE_PAIRS of them for
# each row are compared pair by pair, fuller ones inside one task if they hold at most NODE_SHINGLES (8 MB).
NODE_PAIRS = 8
NODE_SHINGLES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(1 << 62, (1 << 63) - 1, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles; a shorter
    text is one shingle, a text without words none."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)], np.uint64)
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    mixed = hashes[:len(hashes) - width + 1].copy()
    for k in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[k:len(hashes) - width + 1 + k]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * MIX)


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """:data:`TOKENS` minwise tokens of four bytes, each from its own hash function."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048]
        least = np.minimum(least, (part[None, :] * FACTORS[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    # Arrow holds the texts once; each becomes a Python string only while it is read.
    @F.arrow_udf("n long, same binary, tokens binary")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            s = shingle_set(text.as_py(), width)
            rows.append((len(s), xxhash.xxh128_digest(s.tobytes()), minwise_tokens(s)) if len(s) else (0, None, None))
        return pa.array(rows, pa.struct({"n": pa.int64(), "same": pa.binary(), "tokens": pa.binary()}))

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


@F.pandas_udf(T.DoubleType())
def _estimate(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal minwise tokens."""
    grid = lambda column: np.frombuffer(b"".join(column), "<u4").reshape(-1, TOKENS)
    return pd.Series((grid(left) == grid(right)).mean(axis=1) if len(left) else [], dtype=float)


def _full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``full``, the whole shingle set, of the documents in ``ids``."""
    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).tobytes() for t in texts], dtype=object)

    return (docs.select("doc_id", "text").join(sized_broadcast(ids, MAX_BROADCAST_IDS), "doc_id", "left_semi")
            .select("doc_id", full_set("text").alias("full")).dropDuplicates(["doc_id"]))


def similar_rows(node: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """All similar rows of one node (``component``, ``full``) that are not of one component yet:
    the position of a row and those of its partners."""
    sets = [np.frombuffer(s, np.uint64) for s in node["full"]]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    group, own = pd.factorize(node["component"])[0], np.zeros(len(names), bool)
    # Each pair has a row outside the largest component, so those rows meet all others.
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        mine = flat[starts[i]:ends[i]]
        own[mine] = True
        both = np.add.reduceat(own[flat], starts, dtype=np.int64)
        own[mine] = False
        yield i, np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (group != group[i]))


def links_within(node: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``(a, b)`` that join a node's components wherever :func:`similar_rows` finds partners.

    Each joined component is linked with the smallest of its group, so a node has fewer
    links than rows however many of them are similar.
    """
    components, group = np.unique(node["component"].to_numpy(), return_inverse=True)
    alone = np.arange(len(components))
    joined = alone.copy()
    for i, partners in similar_rows(node, percent):
        met = np.unique(joined[group[np.append(partners, i)]])
        joined[np.isin(joined, met)] = met[0]
        if not joined.any():
            break
    moved = joined != alone
    return pd.DataFrame({"a": components[joined[moved]], "b": components[moved]}, dtype="int64")


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full shingle sets are similar enough."""
    tokens = sketches.select("doc_id", "tokens")
    # 0.25 below the threshold is five standard errors of the estimate.
    likely = (pairs.join(tokens.toDF("a", "ta"), "a").join(tokens.toDF("b", "tb"), "b")
              .filter(_estimate("ta", "tb") >= percent / 100 - 0.25).select("a", "b").checkpoint())
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    # Written once, so that Spark can split the join where very many links share an end.
    sets = _full_sets(docs, wanted, width).checkpoint()
    return (likely.join(sets.toDF("b", "fb"), "b").join(sets.toDF("a", "fa"), "a")
            .filter(similar("fa", "fb")).select("a", "b").checkpoint())


def _children(rows: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Rows of the child nodes (``doc_id``, ``node``) of ``rows``.

    Each node draws one or two minwise hash functions of its own. Tokens shared by the trees
    would part an unlucky pair in all of them.
    """
    draws = F.expr("array_compact(array(xxhash64(node, 1), if(pmod(xxhash64(node, 2), 2) = 0, xxhash64(node, 3), null)))")
    drawn = rows.select("doc_id", F.explode(draws).alias("draw")).groupBy("doc_id").agg(F.collect_list("draw").alias("draws"))

    @F.pandas_udf("array<bigint>")
    def chosen(sets: pd.Series, draws: pd.Series) -> pd.Series:
        out = []
        for full, own in zip(sets, draws):
            shingles, own = np.frombuffer(full, np.uint64), np.array(own, np.int64).view(np.uint64)
            least = np.array([(shingles * factor).min() for factor in own | np.uint64(1)], np.uint64)
            out.append((least * MIX ^ own).view(np.int64))
        return pd.Series(out, dtype=object)

    return (drawn.join(_full_sets(docs, drawn.select("doc_id"), width), "doc_id")
            .select("doc_id", F.explode(chosen("full", "draws")).alias("node")))


def _open_pairs(rows: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of one node's ``rows`` but of two components.

    Each has a row outside the node's ``largest`` component, so only those rows meet all others.
    """
    outside = rows.filter("component != largest").select("node", F.col("doc_id").alias("x"), F.col("component").alias("cx"))
    return (outside.join(rows.select("node", "doc_id", "component"), "node").filter("cx != component")
            .select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct())


def _known_groups(links: DataFrame) -> DataFrame:
    """For each linked document the smallest one within two links, as ``component``: enough to
    leave out nearly all pairs of one group, at the cost of one small join."""
    near = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("a"))
    return (near.join(near.select(F.col("node").alias("a"), F.col("a").alias("further")), "a", "left")
            .select("node", F.coalesce("further", "a").alias("component")))


def near_links(docs: DataFrame, sketches: DataFrame, width: int, percent: int, trees: int = TREES) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents of ``sketches``, one row per distinct set."""
    size = 4 * FIRST_LEVELS
    members = (sketches.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
               .select("doc_id", F.xxhash64("tree", F.expr(f"substring(tokens, tree * {size} + 1, {size})")).alias("node")))
    # First each node's rows against its smallest: this finds most groups with one link a row.
    least = members.groupBy("node").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    members = members.join(least, "node").select("node", "doc_id", "a").checkpoint()
    stars = (members.filter("a != doc_id").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a")))
    links = _confirmed(stars.select("a", "b"), sketches, docs, width, percent)
    members, groups, sizes = members.select("node", "doc_id"), _known_groups(links), sketches.select("doc_id", "n")
    while True:
        placed = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(sizes, "doc_id")
                  .select("node", "doc_id", F.coalesce("component", "doc_id").alias("component"), F.col("n").alias("size")))
        work = (placed.groupBy("node", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
                .groupBy("node").agg(F.sum("n").alias("n"), F.sum("size").alias("shingles"),
                                     F.max(F.struct("n", "component")).alias("most"),
                                     ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"))
                .filter("open > 0")
                .select("node", F.col("most.component").alias("largest"), F.when(F.col("open") <= NODE_PAIRS * F.col("n"), "pairs")
                        .when(F.col("shingles") <= NODE_SHINGLES, "task").otherwise("branch").alias("way")))
        opened = placed.join(work, "node").checkpoint()
        ways = {r.way for r in opened.select("way").distinct().collect()}
        if "pairs" in ways:
            pairs = _open_pairs(opened.filter("way = 'pairs'"))
            links = links.union(_confirmed(pairs, sketches, docs, width, percent))
        if "task" in ways:
            inside = opened.filter("way = 'task'").select("node", "doc_id", "component")
            links = links.union(inside.join(_full_sets(docs, inside.select("doc_id").distinct(), width), "doc_id")
                                .groupBy("node").applyInPandas(lambda node: links_within(node, percent), "a long, b long")
                                .distinct().checkpoint())
        if "branch" not in ways:
            return links
        groups = _known_groups(links)
        large = opened.filter("way = 'branch'").select("node", "doc_id")
        members = _children(large, docs, width).checkpoint()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles (A-Z lower-cased,
    words between ASCII white space) have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id reachable over links, and its row is ``kept``.
    Documents with equal sets are compared as one. Null and empty texts have no
    shingles and are linked with nothing. Ids may repeat only in repeated rows, which
    get equal results; a row with a null id is linked with nothing and kept. Other
    columns are ignored.
    """
    every = _sketches(docs, width).checkpoint()
    linkable = every.filter("n > 0 and doc_id is not null")
    same = linkable.groupBy("same").agg(F.min("doc_id").alias("first_id"))
    firsts = (linkable.join(same, (linkable.same == same.same) & (linkable.doc_id == same.first_id), "left_semi")
              .dropDuplicates(["doc_id"]).select("doc_id", "n", "tokens").checkpoint())
    groups = connected_components(near_links(docs, firsts, width, percent)).withColumnRenamed("node", "first_id")
    found = same.join(groups, "first_id", "left").select("same", F.coalesce("component", "first_id").alias("found"))
    return (every.join(found, "same", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the smallest id."""
    return drop_ids(docs, near_copies(docs, width, percent).filter("not kept"))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`near_copies` over every document, by four-word shingles."""
    return near_copies(documents(spark, folder), width=4)
