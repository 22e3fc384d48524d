"""Publishing ride messages to topics.

Two back ends share one message shape (``key``, ``value`` as bytes, plus the
topic): a Kafka cluster, given by its connection options, and a file-backed
topic store, a folder of Parquet files in the broker's record shape that a
stream can follow. The file store serves development and tests where no
broker is reachable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.sources.tables import path_exists

FILE_TOPIC_PARTITIONS = 6


def as_record(messages: DataFrame, topic_col: str = "topic", keep: Sequence[str] = ()) -> DataFrame:
    """Messages as broker records: binary key and value, partition by key hash, and the columns to ``keep``.

    A null key is spread round-robin over the partitions, as a broker would.
    """
    key = F.col("key").cast("binary")
    part = F.when(key.isNull(), F.floor(F.rand() * FILE_TOPIC_PARTITIONS)) \
        .otherwise(F.pmod(F.xxhash64(key), F.lit(FILE_TOPIC_PARTITIONS)))
    return messages.select(
        key.alias("key"), F.col("value").cast("binary").alias("value"), F.col(topic_col).alias("topic"),
        part.cast("int").alias("partition"), *keep)


def publish_files(messages: DataFrame, store: str) -> None:
    """Append messages (``topic``, ``key``, ``value``) to the file-backed store at ``store``.

    Offsets continue after the largest one in the store, so they are unique over all
    publishes of its single writer, and carry gaps, as broker offsets may.
    Rows are written where they are, without a shuffle, so a hot key's
    partition never lands in a single task.
    """
    rec = as_record(messages)
    rec = rec.withColumn("offset", F.monotonically_increasing_id() + next_offset(messages.sparkSession, store)) \
        .withColumn("timestamp", F.current_timestamp()) \
        .withColumn("timestampType", F.lit(0))
    rec.write.mode("append").partitionBy("topic").parquet(store)


def next_offset(spark: SparkSession, store: str) -> int:
    """The first offset after all those in the store; 0 for a store not yet written."""
    if not path_exists(spark, store):
        return 0
    last = spark.read.schema("offset bigint").parquet(store).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Write messages (``topic``, ``key``, ``value``) to Kafka; ``options`` carry
    ``kafka.bootstrap.servers`` and any security settings."""
    messages.select(F.col("topic"), F.col("key").cast("binary"), F.col("value").cast("binary")) \
        .write.format("kafka").options(**options).save()
