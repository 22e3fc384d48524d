"""Read the trip, zone, line and message tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy: a report's filters and column choice reach the Parquet scan, so only
the row groups and columns it needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips")
ZONES = "taxi_zones"
CSV_LINES = "trip_csv_lines"
MESSAGES = "ride_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, asked of the path's own file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fhv_trips")


def yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "yellow_trips")


def green_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "green_trips")


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONES)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_LINES)


def ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)
