"""Rides that were really billed: repeated rows once, refunded rides and their refunds gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid import session
from ridegrid.operators import zones as zone_ops
from ridegrid.sinks import warehouse
from ridegrid.sources import tables


def money_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if c.endswith(("_amount", "_fee", "surcharge")) or c in ("extra", "mta_tax")]


def without_refunds(trips: DataFrame) -> DataFrame:
    """Distinct rows of ``trips`` without refunds and the rides they refund.

    A refund has a ``total_amount`` below 0 and opposes another row in every money column, null to null,
    while all other columns are equal. Turning the signs of such rows makes both alike, so one grouping,
    combined in each task before the shuffle, removes repeats and finds the pairs.
    """
    money = money_columns(trips.columns)
    refund = F.col("total_amount") < 0
    total = F.coalesce(F.col("total_amount"), F.lit(0.0))
    turned = trips.select(*[F.when(refund, 0 - F.col(c)).otherwise(F.col(c)).alias(c) if c in money else c for c in trips.columns],
                          (total < 0).alias("__below"), (total == 0).alias("__zero"))
    # A total of 0 has no sign to turn; such rows are grouped apart.
    sides = turned.groupBy(*trips.columns, "__zero").agg(F.bool_or("__below").alias("__below"), F.bool_or(~F.col("__below")).alias("__above"))
    # Subtracting from 0 leaves no negative zeros.
    return sides.where("not (__below and __above)").select(*[
        F.when(F.col("__below"), 0 - F.col(c)).otherwise(F.col(c)).alias(c) if c in money else F.col(c) for c in trips.columns])


def billed_rides_of(trips: DataFrame, service: str, pickup: str, dropoff: str, zones: DataFrame) -> DataFrame:
    """The billed rides of one service under common names, with the borough and zone of both ends."""
    rides = without_refunds(trips)
    for end, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zone_ops.zone_names(zones, f"{end}_")
        rides = rides.join(names, F.col(column) == F.col(f"{end}_location_id"), "left")
    return rides.select(
        F.lit(service).alias("service"), F.col(pickup).alias("pickup_ts"), F.col(dropoff).alias("dropoff_ts"),
        F.col("PULocationID").alias("pu_location_id"), "pickup_borough", "pickup_zone",
        F.col("DOLocationID").alias("do_location_id"), "dropoff_borough", "dropoff_zone", "passenger_count", "trip_distance",
        "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount", "source_file")


def billed_rides(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store the billed yellow and green rides as ``table`` (replaced if it exists) and return it."""
    if table is None:
        table = f"{warehouse.create_database(spark, session.run_folder(spark, 'warehouse'))}.billed_rides"
    zones = tables.taxi_zones(spark, folder)
    yellow = billed_rides_of(tables.yellow_trips(spark, folder), "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", zones)
    green = billed_rides_of(tables.green_trips(spark, folder), "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", zones)
    return warehouse.replace_table(yellow.unionByName(green), table)


def _billed_sql(service: str, prefix: str, money: list[str], other: list[str]) -> str:
    same = " AND ".join([f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in other] + [f"a.{c} IS NOT DISTINCT FROM -b.{c}" for c in money])
    rows = f"(SELECT DISTINCT * FROM {service}_trips)"
    return f"""
SELECT '{service}', {prefix}_pickup_datetime, {prefix}_dropoff_datetime, PULocationID, p.Borough, p.Zone, DOLocationID, d.Borough,
       d.Zone, passenger_count, trip_distance, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, source_file
FROM {rows} a LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID
WHERE a.total_amount = 0 OR NOT EXISTS (SELECT 1 FROM {rows} b WHERE {same})"""


YELLOW_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"]
BILLED_RIDES_SQL = " UNION ALL ".join([
    _billed_sql("yellow", "tpep", YELLOW_MONEY,
                ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
                 "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "source_file"]),
    _billed_sql("green", "lpep", [*YELLOW_MONEY, "ehail_fee"],
                ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
                 "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "trip_type", "source_file"])])
