"""Live ride jobs run to catch-up over a folder's message table.

Each function starts its streaming job with an ``availableNow`` trigger
(every message present is processed, in as many micro-batches as needed,
then the job stops), keeps its checkpoint and outputs under a fresh run
folder in the session's shared checkpoint directory, and returns the job's
output as a table. Passing the same ``root`` again resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid import schemas, session
from ridegrid.sources import tables, topics
from ridegrid.streaming import feeds


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or session.run_folder(spark, job)


def _feeds(spark: SparkSession, folder: str, topic_names=schemas.FEED_TOPICS) -> DataFrame:
    return topics.stream_messages(spark, tables.table_path(folder, tables.MESSAGES), topic_names)


def _run(query) -> None:
    query.awaitTermination()


def merge_ride_feeds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The merged ride topic after the merge job has caught up, key and value as text."""
    root = _root(spark, "merge", root)
    _run(feeds.merge_feeds(_feeds(spark, folder), f"{root}/rides_all", f"{root}/checkpoint"))
    return topics.as_text(topics.read_messages(spark, f"{root}/rides_all"))


def live_pickup_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running ride counts per pickup-location key over both feeds."""
    root = _root(spark, "counts", root)
    _run(feeds.live_counts(_feeds(spark, folder), f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/counts")


def count_audit(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Per key, the live and the batch count side by side, with their difference.

    Both inputs hold one row per key (``key``, ``n_trips``); a key missing on
    one side counts as zero there. Keys match null-safely, so messages without
    a key are compared too. Only one row per key is shuffled, whatever the
    number of messages behind it.
    """
    lv = live.select(F.col("key").alias("__live_key"), F.col("n_trips").alias("__live"))
    bt = batch.select(F.col("key").alias("__batch_key"), F.col("n_trips").alias("__batch"))
    both = bt.join(lv, bt["__batch_key"].eqNullSafe(lv["__live_key"]), "full")
    live_n = F.coalesce("__live", F.lit(0)).cast("bigint")
    batch_n = F.coalesce("__batch", F.lit(0)).cast("bigint")
    return both.select(
        F.when(F.col("__batch").isNotNull(), F.col("__batch_key")).otherwise(F.col("__live_key")).alias("key"),
        live_n.alias("live_count"), batch_n.alias("batch_count"),
        (live_n - batch_n).alias("difference"), (live_n == batch_n).alias("matches"))


def stream_vs_batch_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Audit of the live counts: per pickup-location key, the running count the
    live job holds once it has caught up with both feeds, next to a batch count
    of the same topics computed by the same aggregation on a plain read.

    A correct live job shows ``matches`` on every key; a lost or replayed
    micro-batch shows up as a non-zero ``difference``. Passing the ``root`` of
    an existing live job audits that job's checkpointed counts.
    """
    live = live_pickup_counts(spark, folder, root)
    batch = feeds.running_counts(topics.read_messages(
        spark, tables.table_path(folder, tables.MESSAGES), schemas.FEED_TOPICS))
    return count_audit(live, batch)


def busiest_location_live(spark: SparkSession, folder: str, drop_unknown: bool = False,
                          root: str | None = None) -> DataFrame:
    """Every pickup-location key tied for the highest running count over both feeds."""
    root = _root(spark, "leaders", root)
    _run(feeds.live_leaders(_feeds(spark, folder), f"{root}/leaders", f"{root}/checkpoint",
                            history_path=f"{root}/history", drop_unknown=drop_unknown))
    return spark.read.parquet(f"{root}/leaders")


def leaders_per_trigger(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The leading keys after each micro-batch of the live job, with the batch id."""
    root = _root(spark, "leaders", root)
    _run(feeds.live_leaders(_feeds(spark, folder), f"{root}/leaders", f"{root}/checkpoint",
                            history_path=f"{root}/history"))
    return spark.read.parquet(f"{root}/history").select("batch_id", "key", "n_trips")


def _output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A job's output table, which is there, and empty, even if no message has arrived yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def live_zone_demand(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Live ride counts per pickup zone and pickup hour over both feeds; a redelivered ride counts once."""
    root = _root(spark, "zone_demand", root)
    _run(feeds.live_zone_rides(_feeds(spark, folder), tables.taxi_zones(spark, folder), f"{root}/counts", f"{root}/checkpoint"))
    return _output(spark, f"{root}/counts", "pickup_hour timestamp_ntz, zone string, n_trips bigint, n_fhv bigint, n_green bigint")


def ride_files_to_live_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """From raw for-hire and green files to live ride counts per pickup location, in three jobs in a row.

    The first publishes each new line as a keyed message on its service's topic, the second merges both topics, and the
    third keeps the count of every key and marks the leading ones. Each keeps its progress under ``root``: run again
    with the same ``root`` after more files have arrived, or after a stop, they go on where they were, and every line
    counts exactly once.
    """
    root = _root(spark, "files_to_counts", root)
    lines = topics.follow_parquet(spark, tables.table_path(folder, tables.CSV_LINES), "file_name string, line_no bigint, line string")
    _run(feeds.publish_lines(lines, f"{root}/topics", f"{root}/checkpoints/publish"))
    published = topics.stream_messages(spark, f"{root}/topics", schemas.FEED_TOPICS)
    _run(feeds.merge_feeds(published, f"{root}/rides_all", f"{root}/checkpoints/merge"))
    merged = topics.stream_messages(spark, f"{root}/rides_all", (schemas.MERGED_TOPIC,))
    _run(feeds.live_standings(merged, f"{root}/counts", f"{root}/checkpoints/counts"))
    return _output(spark, f"{root}/counts", "key string, n_trips bigint, is_leader boolean")


def busiest_location_per_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """For each feed, the keys tied for the most rides."""
    root = _root(spark, "feed_leaders", root)
    _run(feeds.live_leaders_per_feed(_feeds(spark, folder), f"{root}/leaders", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/leaders")


def json_rides_stream_to_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed yellow rides decoded from the JSON topic by the streaming load."""
    root = _root(spark, "json_rides", root)
    _run(feeds.json_rides_to_table(_feeds(spark, folder, (schemas.JSON_TOPIC,)), f"{root}/rides",
                                   f"{root}/quarantine", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/rides").drop("batch_id")


def topic_archive_to_lake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every message of every topic as archived by the streaming archive job."""
    root = _root(spark, "archive", root)
    all_msgs = topics.stream_messages(spark, tables.table_path(folder, tables.MESSAGES))
    _run(feeds.archive_topics(all_msgs, f"{root}/archive", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/archive").select(
        "topic", "partition", "offset", "timestamp", "publish_date", "key", "value")
