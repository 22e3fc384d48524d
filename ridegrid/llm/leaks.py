"""Benchmark passages in training documents, found by winnowing.

A window is ``WINDOW`` consecutive words. From each window, the smallest hash of
its word k-grams is kept as fingerprint; two equal windows keep the same one, so
joining the fingerprints of documents and benchmark items misses no shared
window. Hits are then extended to their whole window and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.rows import MAX_BROADCAST_IDS, ascii_lower, documents, match_rows
from ridegrid.operators.joins import sized_broadcast
from ridegrid.sources.tables import read_table

WINDOW = 10
GRAM = 5
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_WINDOWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: str) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _each(count: Column, step) -> Column:
    """``step(i)`` for each i from 0 up to ``count`` - 1, as an array."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), step))


def _marks(words: Column, window: int) -> Column:
    """For each window of ``window`` words, by its start, its smallest k-gram hash; empty
    for fewer words."""
    gram = min(GRAM, window)
    span = window - gram + 1
    hashes = _each(F.size(words) - gram + 1,
                   lambda i: F.xxhash64(F.lit(window), *[F.get(words, i + k) for k in range(gram)]))
    least = lambda grams: _each(F.size(grams) - span + 1, lambda i: F.least(
        *[F.get(grams, i + k) for k in range(span)]) if span > 1 else F.get(grams, i))
    return F.coalesce(_let(hashes, least), F.array().cast("array<bigint>"))


def _runs(words: Column, window: int) -> Column:
    """The runs of windows that keep one fingerprint: ``mark``, ``at`` (first window), ``n`` (words
    of a window) and ``part``, the words of the run."""
    def runs(marks: Column) -> Column:
        starts = F.filter(_each(F.size(marks), lambda i: i),
                          lambda i: (i == 0) | (F.get(marks, i) != F.get(marks, i - 1)))
        return _let(starts, lambda starts: F.transform(starts, lambda i, k: F.struct(
            F.get(marks, i).alias("mark"), i.alias("at"), F.lit(window).alias("n"),
            F.slice(words, i + 1, F.coalesce(F.get(starts, k + 1), F.size(marks)) - i + window - 1).alias("part"))))
    return F.coalesce(_let(_marks(words, window), runs),
                      F.array().cast("array<struct<mark: bigint, at: int, n: int, part: array<string>>>"))


def _text_digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def benchmark_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``
    for each document.

    A word is hit when it lies in an occurrence of a window of ``window`` words of
    some item; an item of fewer words is one window. ``items_sha256`` is the digest
    of the ids of the items found, sorted as strings and joined by commas. Null and
    empty texts have no words, items without id or words match nothing, repeated
    rows of a document give one row, and other columns are ignored.
    """
    return _leaks(docs, items, window).drop("row_key")


def _leaks(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """:func:`benchmark_leaks` with ``row_key``, the id and the digest of the text."""
    docs = docs.select("doc_id", "text").withColumn("row_key", F.struct(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("-")).alias("id"), _text_digest().alias("digest")))
    # Items with fewer words than the window have windows of their own length.
    worded = (items.filter("item_id is not null").select("item_id", _words("text").alias("words"))
              .filter("size(words) > 0").checkpoint())
    length = F.least(F.size("words"), F.lit(window))
    lengths = sorted(r.n for r in worded.select(length.alias("n")).distinct().collect()) or [window]
    shared = None
    for n in lengths:
        found = (worded.filter(length == n)
                 .select("item_id", "words", F.posexplode(_marks(F.col("words"), n)).alias("at", "mark"))
                 .select("item_id", "mark", F.slice("words", F.col("at") + 1, n).alias("span")))
        shared = found if shared is None else shared.union(found)
    shared = shared.groupBy("mark", "span").agg(F.collect_set("item_id").alias("items")).checkpoint()
    marks = sized_broadcast(shared.select("mark").distinct(), MAX_BROADCAST_WINDOWS)

    # The first value of each document is its number of words, the others are its fingerprints.
    values = _let(_words("text"), lambda words: F.concat(
        F.array(F.size(words).cast("long")), *[F.array_distinct(_marks(words, n)) for n in lengths]))
    seen = (docs.select("doc_id", "row_key", F.posexplode(values).alias("at", "mark"))
            .join(marks.withColumn("hit", F.lit(True)), "mark", "left").filter("at = 0 or hit")
            .groupBy("row_key", "doc_id").agg(
                F.max(F.when(F.col("at") == 0, F.col("mark"))).alias("n_words"),
                F.max(F.col("at") > 0).alias("marked")).checkpoint())

    marked = sized_broadcast(seen.filter("marked").select("row_key"), MAX_BROADCAST_IDS // 20)
    runs = (docs.drop("doc_id").join(marked, "row_key")
            .select("row_key", F.explode(_let(_words("text"), lambda words: F.concat(
                *[_runs(words, n) for n in lengths]))).alias("r"))
            .select("row_key", "r.*").join(marks, "mark"))
    spans = (runs.select("row_key", "mark", "at", F.posexplode(F.expr(
        "transform(sequence(0, size(part) - n), i -> slice(part, i + 1, n))")).alias("k", "span"))
             .select("row_key", "mark", (F.col("at") + F.col("k")).alias("at"), "span"))
    # Words have any length, and a window may belong to any number of items.
    room = shared.agg(F.sum(8 * F.size("items") + F.octet_length(F.concat_ws(" ", "span")))).first()[0] or 0
    known = sized_broadcast(shared, MAX_BROADCAST_WINDOWS // 10) if room <= MAX_BROADCAST_BYTES else shared
    matched = spans.join(known, ["mark", "span"])
    hits = (matched.select("row_key", "items", F.explode(F.expr("sequence(at, at + size(span) - 1)")).alias("at"))
            .groupBy("row_key").agg(F.count_distinct("at").alias("n_hit"),
                                    F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    ids = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda i: i.cast("string")))
    return (seen.join(hits, "row_key", "left")
            .select("row_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of some benchmark item."""
    leaked = _leaks(docs, items, window).filter("contaminated").select("doc_id", "row_key.digest")
    return match_rows(docs, leaked, _text_digest(), "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`benchmark_leaks` over every document and benchmark item."""
    return benchmark_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
