"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Queries that are searched together, by the size of their vectors in double precision (32 MB).
QUERY_BYTES = 1 << 25


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` (``vec_id``, ``embedding``, ...) whose id and vector are there and whose components are
    finite, with repeated rows once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).dropDuplicates(["vec_id"])


def grid(column: pd.Series, length: int) -> np.ndarray:
    """Vectors as the rows of a double-precision array; shorter ones end in zeros."""
    out = np.zeros((len(column), length))
    for n, vector in enumerate(column):
        out[n, :len(vector)] = vector
    return out


def query_blocks(queries: DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """``queries`` in blocks of at most about :data:`QUERY_BYTES`, each sorted by ``vec_id``.

    A block is dealt by a hash of the id, and passes through Spark's driver alone.
    """
    blocks = -(-queries.count() * 8 * max(length, 1) // QUERY_BYTES)
    for block in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        yield part.toPandas().sort_values("vec_id", ignore_index=True)
