"""Ranking with ties and null measures, zone lookups, and strict header checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridegrid import schemas
from ridegrid.operators import ranking, zones
from ridegrid.sources import csv_files


def test_top_one_breaks_ties_by_lowest_key_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", None), ("d", 1)], "k string, m int")
    assert tuple(ranking.top_one(df, "m", ["k"]).collect()[0]) == ("a", 5)
    only_null = spark.createDataFrame([("x", None), (None, None)], "k string, m int")
    assert tuple(ranking.top_one(only_null, "m", ["k"]).collect()[0]) == ("x", None)
    assert [tuple(r) for r in ranking.top_n(df, "m", ["k"], 3).collect()] == [("a", 5), ("b", 5), (None, 5)]


def test_keep_max_with_ties(spark):
    df = spark.createDataFrame([("d1", "a", 3), ("d1", "b", 3), ("d1", "c", 1), (None, "x", 2), (None, "y", 2),
                                ("d2", "z", None)], "g string, k string, m int")
    got = {tuple(r) for r in ranking.keep_max_with_ties(df, "m", ["g"]).collect()}
    assert got == {("d1", "a", 3), ("d1", "b", 3), (None, "x", 2), (None, "y", 2)}
    overall = {tuple(r) for r in ranking.keep_max_with_ties(df, "m").collect()}
    assert overall == {("d1", "a", 3), ("d1", "b", 3)}
    # Only null measures: nothing reaches a maximum; repeated rows are all kept.
    assert ranking.keep_max_with_ties(df.where("m IS NULL"), "m").count() == 0
    assert ranking.keep_max_with_ties(df.union(df), "m").count() == 4
    assert ranking.keep_max_with_ties(df.limit(0), "m").count() == 0


def test_zone_join_drops_null_and_unknown_ids(spark):
    z = spark.createDataFrame([(1, "B", "Z1", "s"), (2, "B", "Z1", "s"), (3, "U", None, None)],
                              "LocationID int, Borough string, Zone string, service_zone string")
    t = spark.createDataFrame([(1,), (2,), (3,), (None,), (99,)], "id bigint")
    assert sorted((r.id, r.zone) for r in zones.with_zone(t, z, "id").collect() if r.zone) == [(1, "Z1"), (2, "Z1")]
    assert zones.with_zone(t, z, "id").count() == 3
    assert [r.id for r in zones.unknown_ids(t, z, "id").collect()] == [99]


def test_declared_read_rejects_reordered_header(spark, scratch_dir):
    # Made-up file whose header swaps two columns of the declared layout.
    path = os.path.join(scratch_dir, "fhvhv_tripdata_2021-06.csv")
    names = schemas.names(schemas.FHVHV_COLUMNS)
    names[3], names[4] = names[4], names[3]
    with open(path, "w") as fh:
        fh.write(",".join(names) + "\nB1,2021-06-01 00:00:00,2021-06-01 00:10:00,1,2,N,B1\n")
    df = csv_files.read_csv_declared(spark, path, csv_files.declared_schema(schemas.FHVHV_COLUMNS))
    with pytest.raises(Exception):
        df.collect()


def test_external_table_never_drops_a_managed_table(spark, scratch_dir):
    from ridegrid.sinks import warehouse
    db = f"guard_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.range(3).write.mode("overwrite").saveAsTable(f"{db}.kept")
    path = os.path.join(scratch_dir, "ext")
    spark.range(2).write.parquet(path)
    with pytest.raises(ValueError):
        warehouse.external_table(spark, f"{db}.kept", path, "parquet")
    assert spark.table(f"{db}.kept").count() == 3
    assert warehouse.external_table(spark, f"{db}.ext", path, "parquet").count() == 2
    assert warehouse.external_table(spark, f"{db}.ext", path, "parquet").count() == 2


def test_fill_report_counts_nulls_in_the_write(spark, small_dir, scratch_dir):
    from ridegrid.plans import quality
    from ridegrid.sources import tables
    yellow = tables.yellow_trips(spark, small_dir)
    report = quality.write_filled_passengers(yellow, os.path.join(scratch_dir, "filled"))
    assert report == {"null_before": yellow.where(F.col("passenger_count").isNull()).count(), "null_after": 0}
    assert report["null_before"] > 0
    assert tuple(quality.passenger_fill_report(yellow).collect()[0]) == (report["null_before"], 0)
    back = spark.read.parquet(os.path.join(scratch_dir, "filled"))
    assert back.count() == yellow.count() and back.where(F.col("passenger_count").isNull()).count() == 0


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_results_do_not_depend_on_session_zone(spark, small_dir, zone):
    from ridegrid.plans import fares, quality, trip_reports
    jobs = [trip_reports.pickups_on_day, trip_reports.longest_duration_by_day, trip_reports.same_day_trips_by_day,
            quality.rows_outside_file_month, quality.invalid_duration_trips, fares.hourly_pickups_by_service,
            quality.approx_duration_quantiles_by_day]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = [sorted(map(tuple, job(spark, small_dir).collect()), key=str) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", zone)
        other = [sorted(map(tuple, job(spark, small_dir).collect()), key=str) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == other


def test_sql_report_takes_a_start_time(spark, small_dir):
    from ridegrid.plans import zone_reports
    everything = zone_reports.busiest_pickup_zone_sql(spark, small_dir).collect()
    assert everything == zone_reports.busiest_pickup_zone(spark, small_dir).collect()
    later = zone_reports.busiest_pickup_zone_sql(spark, small_dir, pickup_from="2019-07-01 00:00:00").collect()
    assert len(later) == 1 and later[0].n_trips < everything[0].n_trips


def test_partitioned_table_gets_write_tasks_by_its_rows(spark, scratch_dir):
    """Trips of one base without a pickup time are split over more tasks as they grow."""
    from ridegrid.sinks import warehouse
    db = warehouse.create_database(spark, os.path.join(scratch_dir, "by_rows"))
    trips = spark.range(2000).selectExpr("cast(null as timestamp_ntz) AS at", "'B1' AS base", "id")
    got = warehouse.partitioned_clustered_table(trips, f"{db}.trips", "at", "day", "base", ["id"], max_records_per_file=100)
    tasks = {os.path.basename(path).split("-")[1] for path in got.inputFiles()}
    assert got.count() == 2000 and len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
