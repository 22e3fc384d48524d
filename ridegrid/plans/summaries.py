"""Daily summaries of for-hire trips that answer any date range without reading the trips again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid import session
from ridegrid.functions import dates
from ridegrid.sinks import lake
from ridegrid.sources import tables

# Size of the sketches (2^17 registers, at most 128 KB a date): the standard error is 0.3 %, and a date
# with fewer than about 12,000 bases is kept as the short list of their hashes.
SKETCH_SIZE = 17
SUMMARY = "n_trips bigint, content decimal(38,0), bases binary, pickup_date date"


def update_base_summaries(trips: DataFrame, path: str) -> DataFrame:
    """Bring the summaries under ``path`` up to date with ``trips``; return the dates that were rewritten.

    A summary holds a date's number of trips, a mergeable sketch of its affiliated bases, and a checksum of
    what both are made from. Only dates whose checksum differs are built again; a date that has lost all of
    its trips keeps an empty summary.
    """
    spark = trips.sparkSession
    dated = trips.where(F.col("pickup_datetime").isNotNull()).select(
        dates.calendar_date("pickup_datetime").alias("pickup_date"), F.col("Affiliated_base_number").alias("base"))
    content = F.sum(F.xxhash64("base").cast("decimal(38,0)")).alias("content")
    now = dated.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"), content)
    stored = read_base_summaries(spark, path).select("pickup_date", F.col("n_trips").alias("old_n"), F.col("content").alias("old_content"))
    changed = (now.join(stored, "pickup_date", "full")
               .where(~(F.coalesce("n", F.lit(0)).eqNullSafe(F.col("old_n")) & F.col("content").eqNullSafe(F.col("old_content"))))
               .select("pickup_date").checkpoint())
    # One row for each date, so the trips of other dates are left out before any shuffle.
    built = (dated.join(F.broadcast(changed), "pickup_date").groupBy("pickup_date")
             .agg(F.count(F.lit(1)).alias("n_trips"), content, F.hll_sketch_agg("base", SKETCH_SIZE).alias("bases")))
    rows = changed.join(built, "pickup_date", "left").select(
        F.coalesce("n_trips", F.lit(0)).alias("n_trips"), "content", "bases", "pickup_date")
    lake.write_partitioned(rows, path, ["pickup_date"], compression="snappy")
    return changed


def read_base_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per date; none if nothing is stored yet."""
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(path)


def bases_in_ranges(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per range of dates, both ends included, the exact number of trips and the estimated number of bases."""
    wanted = summaries.sparkSession.createDataFrame(list(dict.fromkeys(ranges)), "first_date date, last_date date")
    days = wanted.select("*", F.explode(F.sequence("first_date", "last_date")).alias("pickup_date"))
    return (days.join(summaries, "pickup_date", "left").groupBy("first_date", "last_date")
            .agg(F.coalesce(F.sum("n_trips"), F.lit(0)).alias("n_trips"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("bases")), F.lit(0)).alias("est_bases")))


def month_ranges(year: int = 2019) -> list[tuple[dt.date, dt.date]]:
    """From the first day of each month to the last day of the same and of every later month of the year."""
    starts = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(starts[a], starts[b] - dt.timedelta(days=1)) for a in range(12) for b in range(a + 1, 13)]


def active_bases_any_range(spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
                           path: str | None = None) -> DataFrame:
    """Update the daily summaries under ``path`` and tell from them how many trips there were, and about how many
    affiliated bases were active, in each range of dates."""
    path = path or session.run_folder(spark, "summaries") + "/bases"
    update_base_summaries(tables.fhv_trips(spark, folder), path)
    return bases_in_ranges(read_base_summaries(spark, path), month_ranges() if ranges is None else ranges)
