"""Reports on the raw high-volume for-hire file of a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import dates, parse
from ridegrid.operators import ranking
from ridegrid.plans.zone_reports import count_by_zone
from ridegrid.sources import csv_lines, tables


def high_volume_trips(lines: DataFrame, year: int, month: int) -> DataFrame:
    """Pickup and dropoff times and pickup location of every data line of the month's
    files; a value that does not parse is null."""
    field = lambda at: parse.field(F.col("fields"), at)
    return csv_lines.data_lines(csv_lines.of_layout(lines, "fhvhv", year, [month])).select(
        parse.timestamp_ntz(field(1)).alias("pickup"), parse.timestamp_ntz(field(2)).alias("dropoff"),
        parse.integer(field(3)).alias("location"))


def fhvhv_trips_by_day(spark: SparkSession, folder: str, year: int = 2021, month: int = 6) -> DataFrame:
    """Trips and the longest one in hours for every pickup date, longest first; trips
    without a pickup time are one group with a null date."""
    trips = high_volume_trips(tables.csv_lines(spark, folder), year, month)
    return (trips.groupBy(dates.calendar_date("pickup").alias("pickup_date"))
            .agg(F.count("*").alias("n_trips"), F.max(dates.duration_hours("pickup", "dropoff")).alias("max_hours"))
            .orderBy(F.desc_nulls_last("max_hours"), F.asc_nulls_last("pickup_date")))


def fhvhv_busiest_pickup_zone(spark: SparkSession, folder: str, year: int = 2021, month: int = 6) -> DataFrame:
    """The pickup zone name with the most trips of the month; ties go to the lowest name."""
    trips = high_volume_trips(tables.csv_lines(spark, folder), year, month)
    per_zone = count_by_zone(trips, tables.taxi_zones(spark, folder), "location")
    return ranking.top_one(per_zone, "n_trips", ["zone"]).select("zone", "n_trips")
