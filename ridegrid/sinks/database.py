"""Loading a frame into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_database_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                           batch_size: int = 100_000, num_partitions: int | None = None) -> None:
    """Recreate ``table`` from ``df``'s schema and insert its rows in batches.

    Each task inserts its own rows over its own connection, ``batch_size`` rows
    per round trip; ``num_partitions`` caps the number of concurrent
    connections. No row-number column is added.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    props["truncate"] = "false"
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def read_database_table(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back; timestamps without zone stay without zone."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    return spark.read.jdbc(url, table, properties=props)
