"""Querying frames with SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str,
                   args: dict | None = None) -> DataFrame:
    """Run SQL text over frames named in it as ``{name}``; ``args`` bind ``:name`` markers.

    Each frame is bound to a view of its own for this query only, so calls
    running side by side in one session never see each other's tables. The
    SQL goes through the same optimizer as DataFrame code, so filters and
    column choices still reach the scans of the underlying tables.
    """
    return spark.sql(query, args=args, **views)
