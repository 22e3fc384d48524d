"""Picking the best group: one winner with a fixed tie-break, or every tied leader.

Both work on already aggregated frames. Ties are kept with an equi-join on
the maximum instead of a window over the whole frame, so no single task has
to hold every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_one(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """The row with the largest ``measure``; null measures rank last, and ties go
    to the smallest key (compared in code-point order), null keys last."""
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]
    return df.orderBy(*order).limit(1)


def top_n(df: DataFrame, measure: str, keys: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ordered as in :func:`top_one`."""
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]
    return df.orderBy(*order).limit(n)


def keep_max_with_ties(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``measure`` equals the highest non-null ``measure`` of their group.

    With no ``by`` columns the group is the whole frame: its maximum is a
    one-row aggregate, broadcast (one row is its size bound) and joined on
    equality with ``measure``. Both sides stem from the same plan, so the
    shuffle that produced ``df`` is computed once and reused, and ``df``'s
    input is read once. With ``by`` columns, the per-group maxima are joined
    back on the (null-safe) group keys.
    """
    by = list(by)
    if not by:
        best = df.agg(F.max(measure).alias("__best"))
        return df.join(F.broadcast(best), df[measure] == best["__best"], "inner").drop("__best")
    best = df.groupBy(*by).agg(F.max(measure).alias("__best"))
    best = best.where(F.col("__best").isNotNull())
    renamed = best.select(*[F.col(k).alias(f"__by_{k}") for k in by], "__best")
    cond = [df[k].eqNullSafe(renamed[f"__by_{k}"]) for k in by] + [df[measure] == renamed["__best"]]
    joined = df.join(renamed, cond, "inner")
    return joined.drop("__best", *[f"__by_{k}" for k in by])
