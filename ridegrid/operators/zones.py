"""Zone lookups.

Reports that name zones first reduce the trips to counts or maxima per
location id, with map-side partial aggregation, and only then join the
zone table. The join therefore sees at most one row per id (and per other
grouping key), whatever the size of the trip table, and the zone table is
broadcast only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.joins import sized_broadcast

# Largest zone table that is shipped to every task; beyond it the join shuffles.
MAX_BROADCAST_ZONES = 100_000


def zone_names(zones: DataFrame, prefix: str = "", max_rows: int = MAX_BROADCAST_ZONES) -> DataFrame:
    """``(location_id, zone, borough)`` of the zone table, columns optionally prefixed."""
    small = zones.select(
        F.col("LocationID").cast("bigint").alias(f"{prefix}location_id"),
        F.col("Zone").alias(f"{prefix}zone"),
        F.col("Borough").alias(f"{prefix}borough"),
    )
    return sized_broadcast(small, max_rows)


def with_zone(df: DataFrame, zones: DataFrame, id_col: str, prefix: str = "") -> DataFrame:
    """Inner-join the zone of ``id_col``; null and unknown ids drop out."""
    z = zone_names(zones, prefix)
    return df.join(z, df[id_col] == z[f"{prefix}location_id"], "inner").drop(f"{prefix}location_id")


def unknown_ids(df: DataFrame, zones: DataFrame, id_col: str) -> DataFrame:
    """Rows whose non-null ``id_col`` has no zone (a left anti join)."""
    z = zone_names(zones)
    return df.where(F.col(id_col).isNotNull()) \
        .join(z, df[id_col] == z["location_id"], "left_anti")
