"""Trip counts that can be published without singling out a rider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.operators.joins import sized_broadcast
from ridegrid.operators.zones import MAX_BROADCAST_ZONES
from ridegrid.sources import tables

def _numbered(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``LocationID`` with the numbers ``zone`` and ``borough`` that stand for its names, and ``area`` and ``name``, the name of each number.

    Boroughs have negative numbers, so one list names both; a null name has no number.
    """
    number = lambda name: F.when(F.col(name).isNotNull(), F.dense_rank().over(Window.orderBy(name)))
    numbers = zones.select("LocationID", F.col("Zone").alias("zone_name"), F.col("Borough").alias("borough_name"),
                           number("Zone").alias("zone"), (-number("Borough")).alias("borough"))
    names = numbers.select(F.col("zone").alias("area"), F.col("zone_name").alias("name")).union(numbers.select("borough", "borough_name"))
    return numbers.select("LocationID", "zone", "borough"), names.distinct()


def counts_of_at_least(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """``level``, ``period_start``, ``pickup_area``, ``dropoff_area`` and ``n_trips`` of groups of ``k`` trips or more.

    Level 1 groups trips by hour and zones, 2 by day and zones, 3 by day and boroughs, 4 by month and boroughs.
    Each level groups only the trips that no finer one published; what is left after the last stays unpublished.
    Repeated rows are one trip. Missing times and unknown areas are null, a value of its own.

    Trips are counted per hour, zones and boroughs first, so a group never holds more rows than it has hours and
    pairs of boroughs. Levels 1 and 2 share one shuffle of these counts by day and zones. Areas are numbers until
    the end, since their names would be most of what is shuffled.
    """
    numbers, names = _numbered(zones)
    numbers, names = sized_broadcast(numbers, MAX_BROADCAST_ZONES), sized_broadcast(names, MAX_BROADCAST_ZONES)
    area = lambda end: numbers.select(*[F.col(c).alias(f"{end}_{c}") for c in numbers.columns])
    day = F.to_date("pickup_datetime").cast("timestamp_ntz")
    by_day = ["day", "pickup_zone", "dropoff_zone"]
    counts = (trips.distinct()
              .join(area("pickup"), F.col("PUlocationID") == F.col("pickup_LocationID"), "left")
              .join(area("dropoff"), F.col("DOlocationID") == F.col("dropoff_LocationID"), "left")
              .groupBy(day.alias("day"), F.hour("pickup_datetime").alias("hour"), "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")
              .agg(F.count(F.lit(1)).alias("n")))
    in_hour = F.sum("n").over(Window.partitionBy(*by_day, "hour"))
    left_in_day = F.sum(F.when(F.col("in_hour") < k, F.col("n"))).over(Window.partitionBy(*by_day))
    leveled = (counts.repartition(*by_day).withColumn("in_hour", in_hour).withColumn("left_in_day", left_in_day)
               .withColumn("level", F.when(F.col("in_hour") >= k, 1).when(F.col("left_in_day") >= k, 2).otherwise(3)))
    start = F.when(F.col("level") == 1, F.col("day") + F.make_dt_interval(hours="hour")).otherwise(F.col("day"))
    place = lambda end: F.when(F.col("level") <= 2, F.col(f"{end}_zone")).otherwise(F.col(f"{end}_borough")).alias(f"{end}_area")
    groups = leveled.groupBy("level", start.alias("period_start"), place("pickup"), place("dropoff")).agg(F.sum("n").alias("n"))
    # Only groups of level 3 can be too small here; their trips move on to whole months.
    small = F.col("n") < k
    month = F.trunc(F.to_date("period_start"), "month").cast("timestamp_ntz")
    published = (groups.groupBy(F.when(small, 4).otherwise(F.col("level")).alias("level"),
                                F.when(small, month).otherwise(F.col("period_start")).alias("period_start"), "pickup_area", "dropoff_area")
                 .agg(F.sum("n").alias("n_trips")).where(F.col("n_trips") >= k))
    name = lambda end: names.select(F.col("area").alias(f"{end}_area"), F.col("name").alias(f"{end}_name"))
    return (published.join(name("pickup"), "pickup_area", "left").join(name("dropoff"), "dropoff_area", "left")
            .select("level", "period_start", F.col("pickup_name").alias("pickup_area"), F.col("dropoff_name").alias("dropoff_area"), "n_trips"))


def publishable_trip_counts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For-hire trip counts in the finest detail at which every group has at least ``k`` trips."""
    return counts_of_at_least(tables.fhv_trips(spark, folder), tables.taxi_zones(spark, folder), k)


PUBLISHABLE_TRIP_COUNTS_SQL = """
WITH t AS (SELECT date_trunc('hour', pickup_datetime) AS h, CAST(date_trunc('day', pickup_datetime) AS TIMESTAMP) AS d,
                  CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS m, p.Zone AS pz, p.Borough AS pb, q.Zone AS dz, q.Borough AS db
           FROM (SELECT DISTINCT * FROM fhv_trips) LEFT JOIN taxi_zones p ON p.LocationID = PUlocationID
           LEFT JOIN taxi_zones q ON q.LocationID = DOlocationID),
     a AS (SELECT *, count(*) OVER (PARTITION BY h, pz, dz) AS n1 FROM t),
     b AS (SELECT *, count(*) OVER (PARTITION BY d, pz, dz) AS n2 FROM a WHERE n1 < 10),
     c AS (SELECT *, count(*) OVER (PARTITION BY d, pb, db) AS n3 FROM b WHERE n2 < 10),
     e AS (SELECT *, count(*) OVER (PARTITION BY m, pb, db) AS n4 FROM c WHERE n3 < 10)
SELECT DISTINCT 1, h, pz, dz, n1 FROM a WHERE n1 >= 10 UNION ALL SELECT DISTINCT 2, d, pz, dz, n2 FROM b WHERE n2 >= 10
UNION ALL SELECT DISTINCT 3, d, pb, db, n3 FROM c WHERE n3 >= 10 UNION ALL SELECT DISTINCT 4, m, pb, db, n4 FROM e WHERE n4 >= 10
"""
