"""Batch jobs over ride messages: decoding, redelivery and busiest-key reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid import schemas, session
from ridegrid.functions import parse
from ridegrid.operators import sequences
from ridegrid.sinks import lake
from ridegrid.sources import csv_lines, tables

# Message fields of the for-hire and green feeds (0-based) that hold pickup
# time, dropoff time, pickup location and dropoff location, and the field
# count a well-formed value has.
FEED_FIELDS = {schemas.FHV_TOPIC: ((1, 2, 3, 4), 7), schemas.GREEN_TOPIC: ((1, 2, 5, 6), 20)}

# JSON ride objects: every field read as text; the two datetimes are lists.
_TS_FIELDS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
JSON_RIDE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in schemas.YELLOW_RECORD])


def _first_of_list(raw: Column) -> Column:
    """Element 0 of a JSON list held as text; a plain string is taken as it is."""
    as_list = F.from_json(raw, T.ArrayType(T.StringType()))
    return F.when(F.ltrim(raw).startswith("["), F.get(as_list, 0)).otherwise(raw)


def decode_json_rides(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed yellow ride records from JSON messages, with ``partition``, ``offset``,
    any ``keep`` columns, and ``__complete`` (every field present and readable)."""
    obj = F.from_json(F.col("value").cast("string"), JSON_RIDE_SCHEMA)
    parsed = messages.select("partition", "offset", *keep, obj.alias("__r"))
    cols = []
    for name, kind in schemas.YELLOW_RECORD:
        raw = F.col(f"__r.{name}")
        text = _first_of_list(raw) if name in _TS_FIELDS else raw
        cols.append(csv_lines.typed(text, kind).alias(name))
    typed = parsed.select("partition", "offset", *keep, *cols)
    complete = F.lit(True)
    for name, _ in schemas.YELLOW_RECORD:
        complete = complete & F.col(name).isNotNull()
    return typed.withColumn("__complete", complete)


def decode_rides_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON ride message as a typed record; unusable values become nulls."""
    msgs = tables.ride_messages(spark, folder).where(F.col("topic") == schemas.JSON_TOPIC)
    return decode_json_rides(msgs).drop("__complete")


def decode_feeds(messages: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split for-hire and green messages into typed trip records and a quarantine.

    Values are split at every comma (they carry no quoting); a value with the
    wrong number of fields for its feed is quarantined with its topic,
    partition and offset. Returns ``(records, quarantine)``; with ``path`` both
    are written there in one pass and read back.
    """
    fields = F.split(F.col("value").cast("string"), ",", -1)
    m = messages.where(F.col("topic").isin(list(FEED_FIELDS))).withColumn("__f", fields)

    def pick(i: int) -> Column:
        idx = F.lit(None).cast("int")
        for topic, (positions, _) in FEED_FIELDS.items():
            idx = F.when(F.col("topic") == topic, F.lit(positions[i])).otherwise(idx)
        return F.get(F.col("__f"), idx)
    want = F.lit(None).cast("int")
    for topic, (_, n) in FEED_FIELDS.items():
        want = F.when(F.col("topic") == topic, F.lit(n)).otherwise(want)
    ok = F.coalesce(F.size("__f") == want, F.lit(False))
    checked = m.select(
        "topic", "partition", "offset", "key", "value", ok.alias("__ok"),
        F.when(ok, parse.timestamp_ntz(pick(0))).alias("pickup_ts"),
        F.when(ok, parse.timestamp_ntz(pick(1))).alias("dropoff_ts"),
        F.when(ok, parse.integer(pick(2))).alias("pu_location_id"),
        F.when(ok, parse.integer(pick(3))).alias("do_location_id"))
    if path is None:
        good, bad = checked.where("__ok"), checked.where(~F.col("__ok"))
    else:
        good, bad = lake.write_with_quarantine(checked, path, "__ok")
    return good.select(*FEED_RECORD), bad.select("topic", "partition", "offset", "key", "value")


FEED_RECORD = ["topic", "partition", "offset", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id"]


def decode_feed_messages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Parse for-hire and green ride messages back into typed trip records, storing
    the records and a quarantine of malformed messages; returns the records."""
    path = path or session.run_folder(spark, "feed_records")
    return decode_feeds(tables.ride_messages(spark, folder), path)[0]


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic: messages, distinct (key, value) payloads, extra copies, and
    messages published earlier than the message before them in their partition."""
    payloads = messages.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("__c")) \
        .groupBy("topic").agg(F.sum("__c").alias("n_messages"), F.count(F.lit(1)).alias("n_distinct"))
    seq = sequences.with_previous(messages.select("topic", "partition", "offset", "timestamp"),
                                  ["topic", "partition"], "offset", "timestamp", "__prev_ts")
    late = seq.groupBy("topic").agg(F.count_if(F.col("timestamp") < F.col("__prev_ts")).alias("n_late"))
    return payloads.join(late, "topic", "left").select(
        "topic", "n_messages", "n_distinct", (F.col("n_messages") - F.col("n_distinct")).alias("n_extra"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"))


def redelivered_messages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ride topic, redelivered copies and out-of-order publish times."""
    return redelivery_report(tables.ride_messages(spark, folder))


REDELIVERED_MESSAGES_REPORT_SQL = """
WITH p AS (SELECT topic, count(*) AS c FROM ride_messages GROUP BY topic, key, value),
l AS (SELECT topic, "timestamp" < lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS late
      FROM ride_messages)
SELECT p.topic, sum(c) AS n_messages, count(*) AS n_distinct, sum(c) - count(*) AS n_extra,
       (SELECT count(*) FILTER (WHERE late) FROM l WHERE l.topic = p.topic) AS n_late
FROM p GROUP BY p.topic
"""


def publish_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding the instant ``ts``, whatever the session zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3600))


def late_messages_report(messages: DataFrame) -> DataFrame:
    """Per topic and UTC publish hour: messages, messages published earlier than
    the message before them by offset in their partition, and the largest such
    gap in seconds (null when no message of the hour is late).

    The previous message comes from fixed offset blocks plus a per-block
    carry, so no partition of a topic is sorted in a single task; the hourly
    counts are then partial aggregates.
    """
    seq = sequences.with_previous(messages.select("topic", "partition", "offset", "timestamp"),
                                  ["topic", "partition"], "offset", "timestamp", "__prev_ts")
    gap = (F.unix_micros("__prev_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = F.col("timestamp") < F.col("__prev_ts")
    return seq.groupBy("topic", publish_hour("timestamp").alias("publish_hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(late).alias("n_late"),
        F.max(F.when(late, gap)).alias("max_late_seconds"))


def late_messages_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per ride topic and publish hour, out-of-order messages and how far back they go."""
    return late_messages_report(tables.ride_messages(spark, folder))


LATE_MESSAGES_BY_HOUR_SQL = """
WITH l AS (
  SELECT topic, "timestamp" AS ts,
         lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM ride_messages)
SELECT topic, date_trunc('hour', ts) AS publish_hour, count(*) AS n_messages,
       count(*) FILTER (WHERE ts < prev) AS n_late,
       max(epoch_us(prev) - epoch_us(ts)) FILTER (WHERE ts < prev) / 1000000.0 AS max_late_seconds
FROM l GROUP BY 1, 2
"""


def heavy_keys(messages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Keys carrying at least ``min_share`` of the messages, with their counts and share.

    Counts are combined per key inside each task before the shuffle, so only
    (tasks x distinct keys) partial counts move. The per-key counts are
    checkpointed to the shared checkpoint folder, so the messages are read once
    for both the grand total and the per-key filter. The counts are exact,
    which meets any error bound asked of an estimate.
    """
    per_key = messages.groupBy(F.col("key").cast("string").alias("key")) \
        .agg(F.count(F.lit(1)).alias("est_trips")).checkpoint()
    total = per_key.agg(F.sum("est_trips")).scalar()
    share = F.col("est_trips") / F.lit(total)
    return per_key.where(share >= F.lit(min_share)).select("key", "est_trips", share.alias("share"))


def approx_busiest_locations(spark: SparkSession, folder: str, min_share: float = 0.02) -> DataFrame:
    """Pickup-location keys carrying at least ``min_share`` of both feeds' messages."""
    msgs = tables.ride_messages(spark, folder).where(F.col("topic").isin(list(schemas.FEED_TOPICS)))
    return heavy_keys(msgs, min_share)


APPROX_BUSIEST_LOCATIONS_SQL = """
WITH m AS (SELECT CAST(key AS VARCHAR) AS key FROM ride_messages WHERE topic IN ('rides_fhv', 'rides_green')),
c AS (SELECT key, count(*) AS est_trips FROM m GROUP BY key)
SELECT key, est_trips, est_trips / (SELECT count(*) FROM m) AS share FROM c
WHERE est_trips >= 0.02 * (SELECT count(*) FROM m)
"""
