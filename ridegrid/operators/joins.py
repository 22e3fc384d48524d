"""Joins against small sides, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized_broadcast(df: DataFrame, max_rows: int, materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` as is.

    The count is a metadata read for a plain Parquet table and a small job
    otherwise. Above the bound, the optimizer is left to pick a shuffled join
    (or, with adaptive execution, to broadcast after measuring the real size).

    With ``materialize``, ``df`` is first written to the shared checkpoint
    folder (an eager ``checkpoint``): a small side derived from a large input,
    such as per-file or per-split summaries of raw text, is then computed once
    for both the size check and the join, instead of once for each.
    """
    if materialize:
        df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df
