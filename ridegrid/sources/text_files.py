"""Reading raw text files as numbered lines ``(file_name, line_no, line)``.

Spark reads a large plain-text file in many splits at once, so there is no
single reader that could count its lines. Line numbers are rebuilt instead:
every row knows the start offset of the split it came from and its position
within that split (the rows of one split are read in order by one task, so
``monotonically_increasing_id`` rises by one per line). Counting the lines
of each split and summing the counts of the earlier splits of the same file
gives each split's first line number. Only that per-split table (one row per
split, kept in the shared checkpoint folder) is shuffled or broadcast; the
lines themselves never leave their task. A trailing carriage return stays part of the line, as it is on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.operators.joins import sized_broadcast

# About 100 bytes per split row: under 50 MB broadcast; beyond it the join shuffles.
MAX_BROADCAST_SPLITS = 500_000


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of the text files at ``paths`` (files, folders or globs), numbered from 1 per file."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line"))
    splits = raw.groupBy("__path", "__start").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__path").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))) \
        .select("__path", "__start", "__first", "__before")
    # The per-split table is materialized once: the text is read twice in all,
    # once to count each split's lines and once to number them.
    joined = raw.join(sized_broadcast(splits, MAX_BROADCAST_SPLITS, materialize=True), ["__path", "__start"])
    line_no = F.col("__before") + (F.col("__pos") - F.col("__first")) + 1
    return joined.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def first_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The first line of every file at ``paths``: ``file_name``, ``file_path``, ``header``.

    Only the split at offset 0 of each file can hold it, and within that split
    it is the first row read."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__pos"), "value")
    return raw.where(F.col("__start") == 0).groupBy("file_path", "file_name") \
        .agg(F.min_by("value", "__pos").alias("header"))
