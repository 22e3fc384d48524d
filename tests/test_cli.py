"""The command line runs a job to Parquet and a live job once over a topic store."""

from __future__ import annotations

import os

from ridegrid import cli
from ridegrid.plans import trip_reports


def test_run_job_with_params(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert cli.main(["run", "pickups_on_day", "--tables", small_dir, "--out", out,
                     "--param", "day=2019-03-02"]) == 0
    want = trip_reports.pickups_on_day(spark, small_dir, day="2019-03-02").collect()
    assert spark.read.parquet(out).collect() == want


def test_stream_once_over_file_store(spark, small_dir, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    spark.read.parquet(os.path.join(small_dir, "ride_messages.parquet")).write.parquet(store)
    root = os.path.join(scratch_dir, "live")
    assert cli.main(["stream", "counts", "--root", root, "--store", store, "--once"]) == 0
    feeds = spark.read.parquet(store).where("topic in ('rides_fhv', 'rides_green')")
    assert spark.read.parquet(f"{root}/counts").selectExpr("sum(n_trips)").collect()[0][0] == feeds.count()


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"busiest_pickup_zone", "months_to_lake", "busiest_location_live", "fare_per_mile_by_zone"} <= names
