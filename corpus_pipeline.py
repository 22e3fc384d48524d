"""Raw documents to training tokens, one written table after the other.

Stages drop toxic documents, exact copies, near-copies and documents that hold
benchmark passages, then encode what is left. Stages that read texts in Python
bound the session's Arrow batches, so that executors need little memory besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.llm import exact_copies, leaks, near_copies, pieces, toxicity
from ridegrid.session import bound_arrow_batches, run_folder
from ridegrid.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_arrow_batches(spark)
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_arrow_batches(spark)
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_arrow_batches(spark)
    return pieces.encode_pieces(docs, pieces.read_model(), keep_ids=True)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("benchmark passages", drop_benchmark_leaks), ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
