"""Demand and fare reports: when trips start, how riders tip, what a mile costs.

Refund rows (negative totals) are left out of the fare figures, since they
mirror a ride already counted; they stay in the demand counts, which count
rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import dates
from ridegrid.operators import filters, zones as zone_ops
from ridegrid.operators.joins import sized_broadcast
from ridegrid.plans.quality import file_month_keys, money_sum, per_service
from ridegrid.sources import tables


def hourly_pickups_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service, ISO weekday (1 Monday .. 7 Sunday) and pickup hour."""
    def build(s, t, pu_ts, do_ts, pu, do):
        return t.where(F.col(pu_ts).isNotNull()).groupBy(
            F.lit(s).alias("service"), (F.weekday(pu_ts) + 1).alias("weekday"), F.hour(pu_ts).alias("hour")) \
            .agg(F.count(F.lit(1)).alias("n_trips"))
    return per_service(spark, folder, ("yellow", "green", "fhv"), build)


HOURLY_PICKUPS_BY_SERVICE_SQL = """
SELECT service, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_trips
FROM (SELECT 'yellow' AS service, tpep_pickup_datetime AS ts FROM yellow_trips
      UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
      UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def _fares(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow and green rides with a positive fare, refunds left out."""
    def build(s, t, pu_ts, do_ts, pu, do):
        return t.where((F.col("fare_amount") > 0) & (F.col("total_amount") >= 0)).select(
            F.lit(s).alias("service"), F.col(pu_ts).alias("pickup_ts"), F.col(pu).alias("pu_location_id"),
            "payment_type", "fare_amount", "tip_amount", "trip_distance")
    return per_service(spark, folder, ("yellow", "green"), build)


def tip_rate_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and payment type: rides, rides with a tip, and tips as a share of fares."""
    f = _fares(spark, folder)
    return f.groupBy("service", "payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("tip_amount") > 0).alias("n_tipped"),
        (money_sum(F.col("tip_amount")) / money_sum(F.col("fare_amount"))).alias("tip_to_fare"))


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT service, payment_type, count(*) AS n_trips, count(*) FILTER (WHERE tip_amount > 0) AS n_tipped,
       CAST(sum(CAST(tip_amount AS DECIMAL(12,2))) AS DOUBLE)
         / CAST(sum(CAST(fare_amount AS DECIMAL(12,2))) AS DOUBLE) AS tip_to_fare
FROM (SELECT 'yellow' AS service, payment_type, fare_amount, tip_amount, total_amount FROM yellow_trips
      UNION ALL SELECT 'green', payment_type, fare_amount, tip_amount, total_amount FROM green_trips)
WHERE fare_amount > 0 AND total_amount >= 0 GROUP BY 1, 2
"""


def fare_per_mile_by_zone(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Per pickup zone name and pickup month: rides over a positive distance and
    their median fare per mile, from a mergeable quantile sketch (rank error
    1/accuracy). Ids sharing a zone name are merged; unknown ids drop out."""
    f = _fares(spark, folder).where((F.col("trip_distance") > 0) & F.col("pickup_ts").isNotNull())
    named = zone_ops.with_zone(f, tables.taxi_zones(spark, folder), "pu_location_id")
    per_mile = F.col("fare_amount") / F.col("trip_distance")
    return named.groupBy("zone", F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.percentile_approx(per_mile, 0.5, accuracy).alias("median_fare_per_mile"))




def implausible_speed_trips(spark: SparkSession, folder: str, max_mph: float = 100.0) -> DataFrame:
    """Per service and file month: rides with a positive distance and both times,
    those covering it in no time or less, and those faster than ``max_mph``."""
    def build(s, t, pu_ts, do_ts, pu, do):
        secs = dates.duration_seconds(pu_ts, do_ts)
        moving = (F.col("trip_distance") > 0) & F.col(pu_ts).isNotNull() & F.col(do_ts).isNotNull()
        mph = F.col("trip_distance") / (secs / F.lit(3600.0))
        return t.where(moving).groupBy(F.lit(s).alias("service"), *file_month_keys()).agg(
            F.count(F.lit(1)).alias("n_moving"), F.count_if(secs <= 0).alias("n_no_time"),
            F.count_if((secs > 0) & (mph > max_mph)).alias("n_too_fast"))
    return per_service(spark, folder, ("yellow", "green"), build)


IMPLAUSIBLE_SPEED_TRIPS_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, source_file, trip_distance AS d,
         date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) AS s
  FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  UNION ALL
  SELECT 'green', source_file, trip_distance,
         date_diff('second', date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime))
  FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL)
SELECT service, CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month,
       count(*) AS n_moving, count(*) FILTER (WHERE s <= 0) AS n_no_time,
       count(*) FILTER (WHERE s > 0 AND d / (s / 3600.0) > 100.0) AS n_too_fast
FROM t WHERE d > 0 GROUP BY 1, 2, 3
"""


def revenue_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup borough and pickup month: yellow and green rows and the net sum of
    their totals (refund rows subtract). Rides are reduced per location id and
    month before the zone table is joined."""
    def build(s, t, pu_ts, do_ts, pu, do):
        return t.where(F.col(pu_ts).isNotNull()).groupBy(
            F.col(pu).alias("__id"), F.year(pu_ts).alias("year"), F.month(pu_ts).alias("month")) \
            .agg(F.count(F.lit(1)).alias("__n"), F.sum(F.col("total_amount").cast("decimal(12,2)")).alias("__sum"))
    per_id = per_service(spark, folder, ("yellow", "green"), build)
    named = zone_ops.with_zone(per_id, tables.taxi_zones(spark, folder), "__id")
    return named.groupBy("borough", "year", "month").agg(
        F.sum("__n").alias("n_trips"), F.sum("__sum").cast("double").alias("net_total"))


REVENUE_BY_BOROUGH_MONTH_SQL = """
SELECT z.Borough AS borough, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS n_trips, CAST(sum(CAST(total_amount AS DECIMAL(12,2))) AS DOUBLE) AS net_total
FROM (SELECT tpep_pickup_datetime AS ts, PULocationID AS id, total_amount FROM yellow_trips
      UNION ALL SELECT lpep_pickup_datetime, PULocationID, total_amount FROM green_trips) t
JOIN taxi_zones z ON t.id = z.LocationID
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


# Distances are put into bands, each about 5 % longer than the one before; the last starts beyond 400 million miles.
BANDS_PER_E = 20
LAST_BAND = 400


def usual_fares(rides: DataFrame, min_rides: int = 20) -> DataFrame:
    """Median fare per distance band and rate code (``fares`` by code) and per band alone (``fare``), for every band.

    A code's median counts if it rests on at least ``min_rides`` rides. A band without rides takes the fare of the
    nearest shorter one that has some, else of the nearest longer one, in proportion to the distance. Medians are exact, so
    they do not depend on how the rides are stored. No rides give no rows.
    """
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount)")
    # The medians of both groupings come from one reading of the rides.
    found = (rides.groupingSets([["band", "RatecodeID"], ["band"]], "band", "RatecodeID")
             .agg(middle.alias("fare"), F.count(F.lit(1)).alias("n"), F.grouping("RatecodeID").alias("all_codes")))
    code = F.struct(F.col("RatecodeID").alias("code"), "fare")
    seen = found.groupBy("band").agg(
        F.max(F.when(F.col("all_codes") == 1, F.col("fare"))).alias("fare"),
        F.collect_list(F.when((F.col("all_codes") == 0) & (F.col("n") >= min_rides), code)).alias("fares"))
    every = rides.sparkSession.range(LAST_BAND + 1).select(F.col("id").cast("int").alias("band")).join(seen, "band", "left")
    known = F.when(F.col("fare").isNotNull(), F.struct("band", "fare"))
    by_band = Window.partitionBy().orderBy("band")  # one row for each band
    near = F.coalesce(F.last(known, True).over(by_band), F.first(known, True).over(by_band.rowsBetween(0, Window.unboundedFollowing)))
    return (every.withColumn("near", near).where("near is not null")
            .select("band", "fares", (F.col("near.fare") * F.exp((F.col("band") - F.col("near.band")) / BANDS_PER_E)).alias("fare")))


def expected_fares(spark: SparkSession, folder: str, first_day: str = "2020-07-01") -> DataFrame:
    """What each yellow ride from ``first_day`` on should have cost, beside the fare charged, to find wrong charges.

    The expected fare is the usual one of earlier rides over about the same distance, with the same rate code where
    there are enough of them. Later rides have no part in it. Rows without a positive fare are left out.
    """
    distance = F.greatest(F.coalesce("trip_distance", F.lit(0.0)), F.lit(0.0))
    rides = tables.yellow_trips(spark, folder).where("fare_amount > 0").withColumn(
        "band", F.least(F.floor(BANDS_PER_E * F.log1p(distance)), F.lit(LAST_BAND)).cast("int"))
    earlier = F.coalesce(filters.before_day("tpep_pickup_datetime", first_day), F.lit(False))
    usual = sized_broadcast(usual_fares(rides.where(earlier)), LAST_BAND + 1, materialize=True)
    same_code = F.filter("fares", lambda f: f["code"].eqNullSafe(F.col("RatecodeID")))
    return rides.where(~earlier).join(usual, "band", "left").select(
        F.col("tpep_pickup_datetime").alias("pickup_ts"), F.col("tpep_dropoff_datetime").alias("dropoff_ts"), "PULocationID",
        "DOLocationID", "trip_distance", "RatecodeID", "fare_amount", "source_file",
        F.round(F.coalesce(F.get(same_code, F.lit(0))["fare"], "fare"), 2).alias("expected_fare"))
