"""Reading ride topics, in batch or as a stream.

A topic source is either Kafka (connection options given) or a file-backed
store: Parquet files in the broker's record shape (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). A
stream over a file store remembers which files it has read in its checkpoint,
so a restart neither rereads nor skips messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.schemas import MESSAGE_SCHEMA


def read_messages(spark: SparkSession, path: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Batch read of a file-backed store (a Parquet file or folder)."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def stream_messages(spark: SparkSession, path: str | None = None, topics: Sequence[str] | None = None,
                    kafka: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages of ``topics`` from the earliest one on.

    With ``kafka`` options, subscribe to the topics on that cluster (starting
    at the earliest offsets unless the options say otherwise); otherwise follow
    the file-backed store at ``path``.
    """
    if kafka is not None:
        opts = {"startingOffsets": "earliest", **kafka}
        if topics:
            opts.setdefault("subscribe", ",".join(topics))
        return spark.readStream.format("kafka").options(**opts).load()
    df = follow_parquet(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def follow_parquet(spark: SparkSession, path: str, schema: T.StructType | str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet file or of all files that are in, or reach, a folder."""
    # By default a file stream skips files a week older than the newest one it has read.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A stream follows a folder; keep to the one named file inside it.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def as_text(messages: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text; other columns dropped. A null key stays null."""
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
