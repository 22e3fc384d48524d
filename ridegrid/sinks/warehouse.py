"""Catalog tables: external tables, managed copies, appends and the
date-partitioned, base-clustered trip table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database whose managed tables live under ``location``; return its name.

    The default name is derived from the location, so a job rerun over the same
    folder finds its own tables again.
    """
    name = name or f"ridegrid_{hashlib.sha1(location.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def external_table(spark: SparkSession, name: str, path: str, source: str,
                   schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Declare files under ``path`` as table ``name`` without copying them.

    An existing external table of that name is replaced; dropping it removes
    only the catalog entry, never the files. An existing managed table of that
    name is left alone and the call fails, so no data is ever deleted here.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=source, schema=schema, **options)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        # The catalog tracks partitions of such a table; register the folders found.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace managed table ``name`` with the rows of ``df``."""
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, creating it if absent. Reloading the same
    rows appends them again."""
    df.write.mode("append").format("parquet").saveAsTable(name)


def partitioned_clustered_table(df: DataFrame, name: str, date_from: str, date_col: str,
                                cluster_by: str, tie_break: Sequence[str] = (),
                                max_records_per_file: int = 5_000_000,
                                n_ranges: int | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` plus ``date_col`` (calendar date of
    ``date_from``), stored one partition per date, rows sorted by ``cluster_by``
    inside each partition.

    Rows are range-partitioned on (date, cluster key, tie-break columns): one
    busy date, or one busy key within a date, is spread over several write
    tasks, each writing a sorted run, and the runs of a date cover disjoint,
    ordered key ranges. A task rolls over to a new file every
    ``max_records_per_file`` rows, so files stay a readable size.
    ``n_ranges`` sets the number of write tasks; by default it grows with the
    table, one task for each full file, and is at least the shuffle partition count.
    """
    spark = df.sparkSession
    with_date = df.withColumn(date_col, F.to_date(F.col(date_from)))
    n = n_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // max_records_per_file + 1)
    keys = [date_col, cluster_by, *tie_break]
    laid = with_date.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]) \
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
    laid.write.mode("overwrite").format("parquet").option("maxRecordsPerFile", max_records_per_file) \
        .partitionBy(date_col).saveAsTable(name)
    return spark.table(name)
