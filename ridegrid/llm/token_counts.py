"""Token counts of the documents in flat token files.

A flat file is a bare run of fixed-width token ids in which an end-of-document id
closes each document; nothing says where documents lie. Files are read in blocks,
each searched for the id at once, and a prefix scan over the blocks' last ends
tells where the first document of each block began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 21


def arrow_uri(path: str) -> str:
    """Spark's path of a file as Arrow names it: object stores have one scheme there, not one per connector."""
    return re.sub("^s3[an]://", "s3://", path)


def token_counts(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``ordinal``, ``start``, ``n_tokens`` and ``ended`` for each document in
    the ``*.bin`` and ``*.txt`` files under ``folder``.

    ``start`` is the document's first token in its file, ``n_tokens`` leaves out
    the end id. Tokens after a file's last end id are a document with ``ended``
    false. Ids are little-endian unsigned integers of ``width`` bytes; a file that
    ends within an id raises an error. Empty files have no documents. Memory is
    bounded by the block, whatever the size of a file or document.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{bin,txt}")
             .option("recursiveFileLookup", True).load(folder).select("path", "length").filter("length > 0"))
    blocks = files.select("path", "length", F.explode(F.expr(
        f"sequence(0L, (length - 1) div {block_tokens * width})")).alias("block"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, length, block in frame.itertuples(index=False):
                if length % width:
                    raise ValueError(f"{path} ends within a token of {width} bytes")
                system, local = fs.FileSystem.from_uri(arrow_uri(path))
                with system.open_input_file(local) as f:
                    ids = np.frombuffer(f.read_at(min(block_tokens * width, length - block * block_tokens * width),
                                                  block * block_tokens * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                yield pd.DataFrame({"file": [path], "block": block, "tokens": length // width, "ends": [ends]})

    found = (blocks.repartition(F.col("path"), F.col("block"))
             .mapInPandas(search, "file string, block long, tokens long, ends array<long>").checkpoint())
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy("file")
    # The scan sees one small row for each block, never the ends themselves.
    carried = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_at"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        (F.max("block").over(total) == F.col("block")).alias("final"))
    rows = found.join(carried, ["file", "block"]).select(
        "file", "tokens", "final", "earlier", "ends",
        F.concat(F.array("open_at"), F.transform("ends", lambda e: e + 1)).alias("starts"))
    ended = (rows.select("file", "earlier", F.posexplode(F.arrays_zip(F.slice("starts", 1, F.size("ends")).alias("s"),
                                                                      F.col("ends").alias("e"))).alias("k", "d"))
             .select("file", (F.col("earlier") + F.col("k")).alias("ordinal"), F.col("d.s").alias("start"),
                     (F.col("d.e") - F.col("d.s")).alias("n_tokens"), F.lit(True).alias("ended")))
    tail = (rows.filter("final").withColumn("start", F.element_at("starts", -1)).filter("start < tokens")
            .select("file", (F.col("earlier") + F.size("ends")).alias("ordinal"), "start",
                    (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended")))
    return ended.union(tail)
