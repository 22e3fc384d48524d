"""Reports by zone name: busiest zones, tips by dropoff zone, zone pairs, boroughs.

Trips are first reduced per location id (and day or month where needed) with
map-side partial aggregation. Only those small aggregates meet the zone
table, and they are re-aggregated by zone name, so ids sharing a name count
together and a null name forms one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import dates
from ridegrid.operators import ranking, zones as zone_ops
from ridegrid.operators.joins import sized_broadcast
from ridegrid.sources import tables, views

FHV_PU = "PUlocationID"


def count_by_zone(trips: DataFrame, zones: DataFrame, id_col: str,
                  extra_keys: list = (), zone_col: str = "zone") -> DataFrame:
    """Rows per zone name of ``id_col`` (plus ``extra_keys``, aliased columns);
    unknown and null ids drop out. ``zone_col="borough"`` groups by borough."""
    per_id = trips.groupBy(*extra_keys, F.col(id_col).alias("__id")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    keys = [c for c in per_id.columns if c not in ("__id", "__n")]
    named = zone_ops.with_zone(per_id, zones, "__id")
    name = F.col("borough") if zone_col == "borough" else F.col("zone").alias(zone_col)
    return named.groupBy(*keys, name).agg(F.sum("__n").alias("n_trips"))


def busiest_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The pickup zone name with the most for-hire trips; ties go to the lowest name."""
    per_zone = count_by_zone(tables.fhv_trips(spark, folder), tables.taxi_zones(spark, folder), FHV_PU)
    return ranking.top_one(per_zone, "n_trips", ["zone"]).select("zone", "n_trips")


BUSIEST_PICKUP_ZONE_SQL = """
SELECT z.Zone AS zone, count(*) AS n_trips
FROM fhv_trips t JOIN taxi_zones z ON t.PUlocationID = z.LocationID
GROUP BY z.Zone ORDER BY n_trips DESC, zone ASC NULLS LAST LIMIT 1
"""


def daily_pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire pickups per pickup date and pickup zone name."""
    f = tables.fhv_trips(spark, folder).where(F.col("pickup_datetime").isNotNull())
    return count_by_zone(f, tables.taxi_zones(spark, folder), FHV_PU,
                         [dates.calendar_date("pickup_datetime").alias("pickup_date")]) \
        .select("pickup_date", "zone", "n_trips")


DAILY_PICKUPS_BY_ZONE_SQL = """
SELECT CAST(t.pickup_datetime AS DATE) AS pickup_date, z.Zone AS zone, count(*) AS n_trips
FROM fhv_trips t JOIN taxi_zones z ON t.PUlocationID = z.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def busiest_zone_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every pickup date, the zone names with the most for-hire pickups, ties kept."""
    daily = daily_pickups_by_zone(spark, folder)
    return ranking.keep_max_with_ties(daily, "n_trips", ["pickup_date"]) \
        .select("pickup_date", "zone", "n_trips")


BUSIEST_ZONE_PER_DAY_SQL = f"""
WITH d AS ({DAILY_PICKUPS_BY_ZONE_SQL})
SELECT d.* FROM d JOIN (SELECT pickup_date, max(n_trips) AS best FROM d GROUP BY 1) b
  ON d.pickup_date = b.pickup_date AND d.n_trips = b.best
"""


def pickups_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire pickups per borough and pickup year and month."""
    f = tables.fhv_trips(spark, folder).where(F.col("pickup_datetime").isNotNull())
    return count_by_zone(f, tables.taxi_zones(spark, folder), FHV_PU,
                         [F.year("pickup_datetime").alias("year"),
                          F.month("pickup_datetime").alias("month")], zone_col="borough") \
        .select("borough", "year", "month", "n_trips")


PICKUPS_BY_BOROUGH_MONTH_SQL = """
SELECT z.Borough AS borough, CAST(year(t.pickup_datetime) AS INTEGER) AS year,
       CAST(month(t.pickup_datetime) AS INTEGER) AS month, count(*) AS n_trips
FROM fhv_trips t JOIN taxi_zones z ON t.PUlocationID = z.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""


def base_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone name and pickup month, each dispatching base's for-hire
    trips and its share of the zone's trips that month.

    Trips are counted per (location id, month, base) with map-side partial
    aggregation before the zone table is joined, so a busy base or zone is
    reduced inside each task. The zone-month total is a window over those
    counts: one row per base serving the zone that month, however many trips
    they carry.
    """
    f = tables.fhv_trips(spark, folder).where(F.col("pickup_datetime").isNotNull())
    per_base = count_by_zone(f, tables.taxi_zones(spark, folder), FHV_PU,
                             [F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
                              F.col("dispatching_base_num")])
    total = F.sum("n_trips").over(Window.partitionBy("zone", "year", "month"))
    return per_base.select("zone", "year", "month", "dispatching_base_num", "n_trips",
                           (F.col("n_trips") / total).alias("share"))


BASE_SHARE_BY_ZONE_SQL = """
WITH c AS (
  SELECT z.Zone AS zone, CAST(year(t.pickup_datetime) AS INTEGER) AS year,
         CAST(month(t.pickup_datetime) AS INTEGER) AS month, t.dispatching_base_num, count(*) AS n_trips
  FROM fhv_trips t JOIN taxi_zones z ON t.PUlocationID = z.LocationID
  WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY zone, year, month) AS share FROM c
"""


def _pair_aggregate(trips: DataFrame, zones: DataFrame, agg) -> DataFrame:
    """Aggregate per (pickup id, dropoff id), then name both ends; unknown ids drop out."""
    per_pair = trips.groupBy(F.col("PULocationID").alias("__pu"), F.col("DOLocationID").alias("__do")) \
        .agg(agg.alias("__m"))
    named = zone_ops.with_zone(per_pair, zones, "__pu", prefix="pu_")
    return zone_ops.with_zone(named, zones, "__do", prefix="do_")


def zone_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips per pickup zone name and dropoff zone name."""
    named = _pair_aggregate(tables.yellow_trips(spark, folder), tables.taxi_zones(spark, folder),
                            F.count(F.lit(1)))
    return named.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone")) \
        .agg(F.sum("__m").alias("n_trips"))


ZONE_PAIR_COUNTS_SQL = """
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS n_trips
FROM yellow_trips t JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID GROUP BY 1, 2
"""


def zone_pair_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Per pickup zone name and dropoff zone name, yellow trips with both times
    and a dropoff not before the pickup, and their median and 90th-percentile
    duration in whole seconds (rank error 1/accuracy).

    Quantile sketches cannot be combined once finished, and several location
    ids can share one zone name, so each trip is named first: the zone table is
    joined to the trips in every task after its size check, without moving a
    trip. The sketches are then built per task and merged per zone pair, so a
    busy pair is reduced before the shuffle and memory per pair stays fixed.
    """
    t = tables.yellow_trips(spark, folder)
    secs = dates.duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    timed = t.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()) \
        .select(F.col("PULocationID").alias("__pu"), F.col("DOLocationID").alias("__do"), secs.alias("__secs")) \
        .where(F.col("__secs") >= 0)
    z = tables.taxi_zones(spark, folder)
    named = zone_ops.with_zone(zone_ops.with_zone(timed, z, "__pu", prefix="pu_"), z, "__do", prefix="do_")
    q = named.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.percentile_approx("__secs", [0.5, 0.9], accuracy).alias("__q"))
    return q.select("pickup_zone", "dropoff_zone", "n_trips",
                    F.col("__q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("__q")[1].cast("bigint").alias("p90_seconds"))


def tip_by_zone_pair(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Largest green tip per (pickup zone name, dropoff zone name)."""
    named = _pair_aggregate(green, zones, F.max("tip_amount"))
    return named.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone")) \
        .agg(F.max("__m").alias("max_tip"))


def top_tip_dropoff_zone(spark: SparkSession, folder: str,
                         pickup_zone: str = "Union Market  East") -> DataFrame:
    """For trips picked up in ``pickup_zone``, the dropoff zone name with the largest tip.

    The pickup zone's ids are looked up first and the trips are reduced to
    those ids with a broadcast semi join before any aggregation.
    """
    zones = tables.taxi_zones(spark, folder)
    green = tables.green_trips(spark, folder)
    ids = sized_broadcast(
        zones.where(F.col("Zone") == F.lit(pickup_zone)).select(F.col("LocationID").cast("bigint").alias("__id")),
        zone_ops.MAX_BROADCAST_ZONES)
    picked = green.join(ids, green["PULocationID"] == ids["__id"], "left_semi")
    per_zone = tip_by_zone_pair(picked, zones).where(F.col("pickup_zone") == F.lit(pickup_zone))
    return ranking.top_one(per_zone.select(F.col("dropoff_zone").alias("zone"), "max_tip"),
                           "max_tip", ["zone"])


TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.Zone AS zone, max(g.tip_amount) AS max_tip
FROM green_trips g JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE pz.Zone = 'Union Market  East'
GROUP BY dz.Zone ORDER BY max_tip DESC NULLS LAST, zone ASC NULLS LAST LIMIT 1
"""


def top_tip_dropoff_zone_all(spark: SparkSession, folder: str) -> DataFrame:
    """For every pickup zone name, the dropoff zone names holding its largest tip, ties kept."""
    pairs = tip_by_zone_pair(tables.green_trips(spark, folder), tables.taxi_zones(spark, folder))
    return ranking.keep_max_with_ties(pairs, "max_tip", ["pickup_zone"]) \
        .select("pickup_zone", "dropoff_zone", "max_tip")


TOP_TIP_DROPOFF_ZONE_ALL_SQL = """
WITH p AS (
  SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, max(g.tip_amount) AS max_tip
  FROM green_trips g JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID GROUP BY 1, 2)
SELECT p.* FROM p JOIN (SELECT pickup_zone, max(max_tip) AS best FROM p GROUP BY 1) b
  ON p.pickup_zone IS NOT DISTINCT FROM b.pickup_zone AND p.max_tip = b.best
"""


def busiest_pickup_zone_all_services(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names with the most pickups over yellow, green and for-hire trips, ties kept."""
    parts = []
    for service, name, col in (("yellow", "yellow_trips", "PULocationID"),
                               ("green", "green_trips", "PULocationID"),
                               ("fhv", "fhv_trips", "PUlocationID")):
        t = tables.read_table(spark, folder, name)
        parts.append(t.groupBy(F.col(col).alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
                     .withColumn("service", F.lit(service)))
    per_id = parts[0].unionByName(parts[1]).unionByName(parts[2])
    named = zone_ops.with_zone(per_id, tables.taxi_zones(spark, folder), "__id")
    per_zone = named.groupBy("zone").agg(
        F.sum("__n").alias("n_trips"),
        *[F.coalesce(F.sum(F.when(F.col("service") == s, F.col("__n"))), F.lit(0)).alias(f"n_{s}")
          for s in ("yellow", "green", "fhv")])
    return ranking.keep_max_with_ties(per_zone, "n_trips")


BUSIEST_PICKUP_ZONE_ALL_SERVICES_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, PULocationID AS id FROM yellow_trips
  UNION ALL SELECT 'green', PULocationID FROM green_trips
  UNION ALL SELECT 'fhv', PUlocationID FROM fhv_trips),
z AS (
  SELECT z.Zone AS zone, count(*) AS n_trips,
         count(*) FILTER (WHERE service = 'yellow') AS n_yellow,
         count(*) FILTER (WHERE service = 'green') AS n_green,
         count(*) FILTER (WHERE service = 'fhv') AS n_fhv
  FROM t JOIN taxi_zones z ON t.id = z.LocationID GROUP BY 1)
SELECT * FROM z WHERE n_trips = (SELECT max(n_trips) FROM z)
"""


# The busiest pickup zone as Spark SQL over the two tables (``{fhv_trips}``,
# ``{taxi_zones}``); ``:pickup_from`` bounds the pickup dates counted.
BUSIEST_PICKUP_ZONE_SPARK_SQL = """
WITH per_id AS (
  SELECT PUlocationID AS id, count(*) AS n FROM {fhv_trips}
  WHERE pickup_datetime IS NULL OR :pickup_from IS NULL
     OR pickup_datetime >= CAST(:pickup_from AS TIMESTAMP_NTZ)
  GROUP BY PUlocationID)
SELECT z.Zone AS zone, sum(p.n) AS n_trips
FROM per_id p JOIN {taxi_zones} z ON p.id = z.LocationID
GROUP BY z.Zone ORDER BY n_trips DESC, zone ASC NULLS LAST LIMIT 1
"""


def busiest_pickup_zone_sql(spark: SparkSession, folder: str, pickup_from=None) -> DataFrame:
    """The busiest pickup zone written as SQL over the tables named as session views.

    With ``pickup_from`` (text, ``yyyy-MM-dd HH:mm:ss``, no zone) only trips
    picked up from that time on are counted; trips without a pickup time always
    count, as in the table-wide report."""
    named = {"fhv_trips": tables.fhv_trips(spark, folder), "taxi_zones": tables.taxi_zones(spark, folder)}
    return views.sql_over_views(spark, named, BUSIEST_PICKUP_ZONE_SPARK_SQL, {"pickup_from": pickup_from})
