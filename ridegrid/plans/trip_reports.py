"""Reports on trip counts, distances, durations, passengers and bases.

Each report comes with the SQL that states its answer over the same tables
(DuckDB dialect, tables as views under their own names); the tests run both
and compare.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import dates
from ridegrid.operators import filters, ranking
from ridegrid.sources import tables

GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"
FHV_PICKUP = "pickup_datetime"
FHV_DROPOFF = "dropOff_datetime"


# --- generic steps over any trip table -------------------------------------

def count_same_day(trips: DataFrame, pickup: str, dropoff: str, day: str | dt.date) -> DataFrame:
    """Trips that start and end on ``day``."""
    return trips.where(filters.on_day(pickup, day) & filters.on_day(dropoff, day)) \
        .agg(F.count(F.lit(1)).alias("n_trips"))


def longest_by_day(trips: DataFrame, ts: str, measure: F.Column, name: str) -> DataFrame:
    """Largest ``measure`` per calendar date of ``ts`` (null dates form one group),
    largest first, then earliest date."""
    per_day = trips.groupBy(dates.calendar_date(ts).alias("pickup_date")) \
        .agg(F.max(measure).alias(name))
    return per_day.orderBy(F.desc_nulls_last(name), F.asc_nulls_last("pickup_date"))


def count_sizes_on_day(trips: DataFrame, ts: str, day: str | dt.date,
                       sizes: Sequence[int]) -> DataFrame:
    """One pass over a day's trips counting each passenger count in ``sizes``."""
    return trips.where(filters.on_day(ts, day)).agg(
        *[F.count_if(F.col("passenger_count") == s).alias(f"cnt_{s}") for s in sizes])


# --- green trips -----------------------------------------------------------

def same_day_trips(spark: SparkSession, folder: str, day: str = "2019-01-15") -> DataFrame:
    """Green trips that both start and end on ``day``."""
    return count_same_day(tables.green_trips(spark, folder), GREEN_PICKUP, GREEN_DROPOFF, day)


SAME_DAY_TRIPS_SQL = """
SELECT count(*) AS n_trips FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-01-15'
  AND CAST(lpep_dropoff_datetime AS DATE) = DATE '2019-01-15'
"""


def same_day_trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every day, the green trips that start and end on it."""
    g = tables.green_trips(spark, folder)
    pu, do = dates.calendar_date(GREEN_PICKUP), dates.calendar_date(GREEN_DROPOFF)
    return g.where(pu == do).groupBy(pu.alias("day")).agg(F.count(F.lit(1)).alias("n_trips"))


SAME_DAY_TRIPS_BY_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS day, count(*) AS n_trips FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = CAST(lpep_dropoff_datetime AS DATE)
GROUP BY 1
"""


def longest_distance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Longest green trip distance per pickup day, longest first."""
    return longest_by_day(tables.green_trips(spark, folder), GREEN_PICKUP,
                          F.col("trip_distance"), "max_distance")


LONGEST_DISTANCE_BY_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_distance
FROM green_trips GROUP BY 1
ORDER BY max_distance DESC NULLS LAST, pickup_date ASC NULLS LAST
"""


def longest_distance_day(spark: SparkSession, folder: str) -> DataFrame:
    """The green pickup day holding the single longest trip distance."""
    per_day = longest_distance_by_day(spark, folder)
    return ranking.top_one(per_day, "max_distance", ["pickup_date"])


LONGEST_DISTANCE_DAY_SQL = LONGEST_DISTANCE_BY_DAY_SQL + " LIMIT 1"


def passenger_counts(spark: SparkSession, folder: str, day: str = "2019-01-01",
                     sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """A day's green trips with each passenger count in ``sizes``, in one pass."""
    return count_sizes_on_day(tables.green_trips(spark, folder), GREEN_PICKUP, day, sizes)


PASSENGER_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE passenger_count = 2) AS cnt_2,
       count(*) FILTER (WHERE passenger_count = 3) AS cnt_3
FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-01-01'
"""


def passenger_count_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips per pickup day and stored passenger count (null is its own count)."""
    g = tables.green_trips(spark, folder)
    return g.groupBy(dates.calendar_date(GREEN_PICKUP).alias("pickup_date"), "passenger_count") \
        .agg(F.count(F.lit(1)).alias("n_trips"))


PASSENGER_COUNT_BY_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, passenger_count, count(*) AS n_trips
FROM green_trips GROUP BY 1, 2
"""


# --- for-hire trips --------------------------------------------------------

def recorded_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips with a recorded pickup time."""
    return tables.fhv_trips(spark, folder).agg(F.count(FHV_PICKUP).alias("n_trips"))


RECORDED_PICKUPS_SQL = "SELECT count(pickup_datetime) AS n_trips FROM fhv_trips"


def unlocated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips with neither a pickup nor a dropoff location."""
    return tables.fhv_trips(spark, folder).where(filters.all_null("PUlocationID", "DOlocationID")) \
        .agg(F.count(F.lit(1)).alias("n_trips"))


UNLOCATED_TRIPS_SQL = """
SELECT count(*) AS n_trips FROM fhv_trips WHERE PUlocationID IS NULL AND DOlocationID IS NULL
"""


def distinct_bases(trips: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Distinct affiliated bases of trips picked up between ``lo`` and ``hi``."""
    return trips.where(filters.between_days(FHV_PICKUP, lo, hi)) \
        .select(F.col("Affiliated_base_number").alias("affiliated_base_number")).distinct()


def active_bases(spark: SparkSession, folder: str, lo: str = "2019-03-01",
                 hi: str = "2019-03-31") -> DataFrame:
    """Distinct affiliated bases of for-hire trips picked up between ``lo`` and ``hi``."""
    return distinct_bases(tables.fhv_trips(spark, folder), lo, hi)


ACTIVE_BASES_SQL = """
SELECT DISTINCT Affiliated_base_number AS affiliated_base_number FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
"""


def pickups_on_day(spark: SparkSession, folder: str, day: str = "2019-06-15") -> DataFrame:
    """For-hire trips starting on ``day``, fractions of its last second included."""
    return tables.fhv_trips(spark, folder).where(filters.on_day(FHV_PICKUP, day)) \
        .agg(F.count(F.lit(1)).alias("n_trips"))


PICKUPS_ON_DAY_SQL = """
SELECT count(*) AS n_trips FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-06-15 00:00:00'
  AND pickup_datetime < TIMESTAMP '2019-06-16 00:00:00'
"""


def pickups_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per pickup date; trips without a pickup are left out."""
    f = tables.fhv_trips(spark, folder).where(F.col(FHV_PICKUP).isNotNull())
    return f.groupBy(dates.calendar_date(FHV_PICKUP).alias("pickup_date")) \
        .agg(F.count(F.lit(1)).alias("n_trips"))


PICKUPS_BY_DAY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips FROM fhv_trips
WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""


def longest_duration_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Longest for-hire trip in hours per pickup day, longest first.

    Each timestamp is cut to its whole second before subtracting."""
    hours = dates.duration_hours(FHV_PICKUP, FHV_DROPOFF)
    return longest_by_day(tables.fhv_trips(spark, folder), FHV_PICKUP, hours, "max_hours")


LONGEST_DURATION_BY_DAY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       max(CAST(epoch(date_trunc('second', dropOff_datetime))
              - epoch(date_trunc('second', pickup_datetime)) AS DOUBLE) / 3600) AS max_hours
FROM fhv_trips GROUP BY 1
ORDER BY max_hours DESC NULLS LAST, pickup_date ASC NULLS LAST
"""
