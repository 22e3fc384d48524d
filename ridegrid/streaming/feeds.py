"""Live jobs over the ride feeds.

Every job reads its topics from the earliest message on and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off:
no message is lost or counted twice. Outputs are exactly-once by
construction:

* append-only results go through the Parquet file sink, whose commit log
  lives in the checkpoint;
* running results (counts, leaders) are written from ``foreachBatch`` as a
  whole snapshot that overwrites the last one, or into a folder per batch id
  that a retried batch rewrites, so replaying a batch changes nothing.

Counts are kept in the streaming state store: one row per key, however
many messages arrive. Message timestamps play no part; every message counts
whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid import schemas
from ridegrid.functions import dates, parse
from ridegrid.operators import ranking
from ridegrid.operators.joins import sized_broadcast
from ridegrid.operators.zones import MAX_BROADCAST_ZONES
from ridegrid.plans import ingest, messages as message_plans
from ridegrid.sinks import topics as topic_sink


# State partitions of the running counts. Their keys are pickup-location ids
# (a few hundred), and each micro-batch is combined per key inside its input
# tasks before the shuffle, so a handful of partitions carries any input rate;
# the cluster-wide shuffle width (thousands) would only add empty state-store
# tasks to every trigger. A query keeps the count it started with for as long
# as its checkpoint lives.
STATE_PARTITIONS = 16

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append",
           sink: Callable | None = None, path: str | None = None,
           partition_by: Sequence[str] = (), state_partitions: int | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if partition_by:
        w = w.partitionBy(*partition_by)
    # A streaming query copies the session settings when it starts, so the
    # shuffle width is set only around the start and the session keeps its own.
    conf = df.sparkSession.conf
    saved = conf.get(SHUFFLE_PARTITIONS)
    if state_partitions:
        conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        if sink is not None:
            return w.foreachBatch(sink).start()
        return w.format("parquet").start(path)
    finally:
        conf.set(SHUFFLE_PARTITIONS, saved)


def merge_feeds(feeds: DataFrame, topic_path: str | None, checkpoint: str,
                available_now: bool = True, kafka: dict[str, str] | None = None) -> StreamingQuery:
    """Copy every message of the feeds into the merged topic, one writer, one checkpoint.

    Nothing is deduplicated: redelivered copies are separate messages. With
    ``kafka`` options the merged topic is written to that cluster (a Kafka
    sink delivers at least once); otherwise it is a file-backed topic folder
    at ``topic_path`` in the broker's record shape, written exactly once.
    """
    if kafka is not None:
        out = feeds.select("key", "value", F.lit(schemas.MERGED_TOPIC).alias("topic"))
        w = out.writeStream.format("kafka").options(**kafka).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()
    merged = feeds.select("key", "value", F.lit(schemas.MERGED_TOPIC).alias("topic"),
                          "partition", "offset", "timestamp", "timestampType")
    return _start(merged, checkpoint, available_now, path=topic_path)


def key_text(feeds: DataFrame, drop_unknown: bool = False) -> DataFrame:
    """Messages with their key as UTF-8 text; ``drop_unknown`` skips the key ``None``."""
    keyed = feeds.select("topic", F.col("key").cast("string").alias("key"))
    return keyed.where(F.col("key").isNull() | (F.col("key") != "None")) if drop_unknown else keyed


def running_counts(feeds: DataFrame, by_topic: bool = False, drop_unknown: bool = False) -> DataFrame:
    """Running message count per key (and topic), kept in the state store."""
    keys = ["topic", "key"] if by_topic else ["key"]
    return key_text(feeds, drop_unknown).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_trips"))


def _overwrite(path: str) -> Callable:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def live_counts(feeds: DataFrame, counts_path: str, checkpoint: str,
                available_now: bool = True, state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep a table of running counts per key, rewritten after every trigger."""
    return _start(running_counts(feeds), checkpoint, available_now, mode="complete",
                  sink=_overwrite(counts_path), state_partitions=state_partitions)


def leaders(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keys tied for the highest count (per ``by`` group)."""
    return ranking.keep_max_with_ties(counts, "n_trips", by)


def live_leaders(feeds: DataFrame, leaders_path: str, checkpoint: str, history_path: str | None = None,
                 drop_unknown: bool = False, available_now: bool = True,
                 state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """After every trigger, overwrite the current leaders (every key tied for the
    highest running count); with ``history_path``, also keep each trigger's
    leaders under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The running counts (one row per key) are read twice: for the maximum
        # and for the keys that reach it.
        counts = batch.persist()
        top = leaders(counts).select("key", "n_trips").persist()
        top.write.mode("overwrite").parquet(leaders_path)
        if history_path:
            top.write.mode("overwrite").parquet(f"{history_path}/batch_id={batch_id}")
        top.unpersist()
        counts.unpersist()
    counts = running_counts(feeds, drop_unknown=drop_unknown)
    return _start(counts, checkpoint, available_now, mode="complete", sink=write,
                  state_partitions=state_partitions)


def live_leaders_per_feed(feeds: DataFrame, leaders_path: str, checkpoint: str,
                          available_now: bool = True, state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """After every trigger, overwrite the keys tied for the most messages of each feed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.persist()
        leaders(counts, ["topic"]).select("topic", "key", "n_trips").write.mode("overwrite").parquet(leaders_path)
        counts.unpersist()
    return _start(running_counts(feeds, by_topic=True), checkpoint, available_now, mode="complete", sink=write,
                  state_partitions=state_partitions)


def publish_lines(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish each raw for-hire and green data line of a stream once, as a keyed message on its service's topic.

    An offset holds a checksum of the line's file and the line's number, so it stays the same if the line is read again.
    """
    record = topic_sink.as_record(ingest.ride_messages_of(lines, keep=("file_name", "line_no"))
                                  .withColumn("offset", F.crc32(F.col("file_name").cast("binary")) * (1 << 31) + F.col("line_no")),
                                  keep=("offset",))
    return _start(record.withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0)),
                  checkpoint, available_now, path=store)


def live_standings(feeds: DataFrame, counts_path: str, checkpoint: str, available_now: bool = True,
                   state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """After every trigger, overwrite the running count of every key, with ``is_leader`` for each key that has the highest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.persist()
        best = counts.agg(F.max("n_trips").alias("best"))
        counts.join(F.broadcast(best)).select("key", "n_trips", (F.col("n_trips") == F.col("best")).alias("is_leader")) \
            .write.mode("overwrite").parquet(counts_path)
        counts.unpersist()
    return _start(running_counts(feeds), checkpoint, available_now, mode="complete", sink=write, state_partitions=state_partitions)


def hourly_zone_rides(feeds: DataFrame, zones: DataFrame) -> DataFrame:
    """Running rides per pickup hour and zone name over both feeds (``n_trips``, ``n_fhv``, ``n_green``).

    Messages of one topic with equal key and value are one ride and count once, however far apart they arrive:
    the state holds a 32-byte digest of every ride. Rides whose key is not the id of a zone, or whose pickup time
    (the second field of the value) cannot be read, drop out before that. Zones sharing a name count together.
    """
    value = F.col("value").cast("string")
    picked = parse.timestamp_ntz(F.get(F.split(value, ",", -1), F.lit(1)))
    hour = F.make_timestamp_ntz(F.year(picked), F.month(picked), F.dayofmonth(picked), F.hour(picked), F.lit(0), F.lit(0))
    ride = F.unhex(F.sha2(F.concat(F.col("topic").cast("binary"), F.lit(b"\0"), "key", F.lit(b"\0"), "value"), 256))
    names = sized_broadcast(zones.select(F.col("LocationID").cast("string").alias("id"), F.col("Zone").alias("zone")), MAX_BROADCAST_ZONES)
    rides = (feeds.select("topic", F.col("key").cast("string").alias("id"), hour.alias("pickup_hour"), ride.alias("ride"))
             .where("pickup_hour is not null").join(names, "id").select("topic", "pickup_hour", "zone", "ride").dropDuplicates(["ride"]))
    return rides.groupBy("pickup_hour", "zone").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("topic") == schemas.FHV_TOPIC).alias("n_fhv"),
        F.count_if(F.col("topic") == schemas.GREEN_TOPIC).alias("n_green"))


def live_zone_rides(feeds: DataFrame, zones: DataFrame, counts_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep a table of :func:`hourly_zone_rides`, rewritten after every trigger. The state grows with the rides, so it is
    spread over the session's shuffle partitions."""
    return _start(hourly_zone_rides(feeds, zones), checkpoint, available_now, mode="complete", sink=_overwrite(counts_path))


def json_rides_to_table(json_messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append strictly decoded JSON rides to a table and the rest to a quarantine.

    Each micro-batch is decoded once and written under its batch id in both
    folders; a replayed batch overwrites its own folders, so every accepted
    message appears exactly once however often the job stops and restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("raw_value", F.col("value").cast("string"))
        decoded = message_plans.decode_json_rides(raw, keep=("raw_value",)).persist()
        decoded.where("__complete").drop("__complete", "raw_value").write.mode("overwrite") \
            .parquet(f"{table_path}/batch_id={batch_id}")
        decoded.where(~F.col("__complete")).select("partition", "offset", F.col("raw_value").alias("value")) \
            .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        decoded.unpersist()
    return _start(json_messages.select("partition", "offset", "value"), checkpoint, available_now, sink=write)


def archive_topics(all_messages: DataFrame, lake_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Archive every message to Parquet partitioned by topic and UTC publish date."""
    rows = all_messages.select("topic", "partition", "offset", "timestamp",
                               dates.utc_date("timestamp").alias("publish_date"),
                               F.col("key").cast("string").alias("key"),
                               F.col("value").cast("string").alias("value"))
    return _start(rows, checkpoint, available_now, path=lake_path, partition_by=["topic", "publish_date"])
