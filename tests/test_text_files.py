"""Numbered lines from real text files, including files read in many splits."""

from __future__ import annotations

import datetime as dt
import os

from ridegrid.plans import ingest
from ridegrid.sources import text_files


def test_line_numbers_across_splits(spark, scratch_dir):
    # Made-up files: one long file read in many small splits, one short, one with CR endings.
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    want = []
    contents = {
        "fhv_tripdata_2019-01_000.csv": [f"B{i:05d},2019-01-01 00:00:{i % 60:02d},,{i},,," for i in range(400)],
        "fhv_tripdata_2019-02_000.csv": ["h1,h2", "a,b"],
        "green_tripdata_2020-11_000.csv": ["x,y\r", "1,2\r", "", "3,4\r"],
    }
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = text_files.read_text_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 3
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)
        heads = {r.file_name: r.header for r in text_files.first_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert heads == {name: lines[0].rstrip("\r") for name, lines in contents.items()}


def test_external_csv_copy_rejects_bad_headers(spark, scratch_dir):
    # Made-up CSV files: one with the standard header, one with two columns swapped.
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    good = ["dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number",
            'B00001,2019-01-01 00:00:00,2019-01-01 00:10:00, 007 ,+5,,"B00001, B00002"',
            "B00001,2019-01-01 00:00:00,,12.0,abc,1,",
            "b00002 ,2019-01-02 00:00:00,2019-01-02 00:10:00,1"]
    swapped = [good[0].replace("PUlocationID,DOlocationID", "DOlocationID,PUlocationID"), good[1]]
    for name, lines in (("fhv_tripdata_2019-01_000.csv", good), ("fhv_tripdata_2019-07_000.csv", swapped)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    db = f"ext_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    f1 = "fhv_tripdata_2019-01_000.csv"
    t0, t1 = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1, 0, 10)
    want = {("B00001", t0, t1, 7, 5, None, "B00001, B00002", f1),
            ("B00001", t0, None, None, None, 1, None, f1),
            ("b00002 ", dt.datetime(2019, 1, 2), dt.datetime(2019, 1, 2, 0, 10), 1, None, None, None, f1)}
    for _ in range(2):
        managed, rejected = ingest.fhv_csv_to_managed(spark, f"{folder}/fhv_tripdata_2019-*", db)
        assert [r.file_name for r in rejected.collect()] == ["fhv_tripdata_2019-07_000.csv"]
        assert {tuple(r) for r in managed.collect()} == want


def test_csv_file_readers(spark, scratch_dir):
    from ridegrid import schemas
    from ridegrid.plans import quality
    from ridegrid.sources import csv_files
    # Made-up monthly files: January has location ids, February has none.
    folder = os.path.join(scratch_dir, "months")
    os.makedirs(folder)
    hdr = schemas.header_text("fhv")
    months = {1: ["B1,2019-01-01 10:00:00,2019-01-01 10:05:00,007,12,,B1"],
              2: ["B2,2019-02-01 10:00:00,2019-02-01 10:05:00,,,,B2"]}
    for m, rows in months.items():
        with open(os.path.join(folder, f"fhv_tripdata_2019-{m:02d}.csv"), "w") as fh:
            fh.write("\n".join([hdr] + rows) + "\n")
    paths = csv_files.monthly_paths(folder, "fhv", 2019, [1, 2])
    kinds = dict(schemas.FHV_COLUMNS)
    typed = csv_files.read_csv_overrides(spark, paths, {c: k for c, k in kinds.items() if k != "text"})
    assert dict(typed.dtypes)["PUlocationID"] == "bigint"
    assert {(r.PUlocationID, r.source_file) for r in typed.collect()} == \
        {(7, "fhv_tripdata_2019-01.csv"), (None, "fhv_tripdata_2019-02.csv")}
    declared = csv_files.read_csv_declared(spark, paths, csv_files.declared_schema(schemas.FHV_COLUMNS))
    assert declared.count() == 2
    canon = quality.clean_trips(declared, "fhv")
    assert {"pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id"} <= set(canon.columns)
    assert dict(canon.dtypes)["pickup_ts"] == "timestamp_ntz"
    from ridegrid.sources.views import sql_over_views
    views = sql_over_views(spark, {"trips": canon},
                                     "SELECT count(*) AS n FROM {trips} WHERE pickup_ts >= :lo", {"lo": dt.datetime(2019, 2, 1)})
    assert views.collect()[0].n == 1
    inferred = csv_files.read_csv_inferred(spark, paths[0])
    assert inferred.count() == 1


def test_database_load_typing_from_files(spark, scratch_dir):
    from ridegrid import schemas
    # Made-up green file with CR line endings, a refund line and a short line.
    folder = os.path.join(scratch_dir, "green")
    os.makedirs(folder)
    rows = [schemas.header_text("green"),
            "2,2020-11-01 10:00:00,2020-11-01 10:20:00,N,1,74,75,1,1.50,7.5,0.5,0.5,1.0,0,,0.3,9.8,1,1,.5",
            "2,2020-11-01 10:00:00,2020-11-01 10:20:00,N,1,74,75,1,1.50,-7.5,-0.5,-0.5,-1.0,0,,-0.3,-9.8,3,1,-.5",
            "1,2020-11-02 08:00:00"]
    with open(os.path.join(folder, "green_tripdata_2020-11_000.csv"), "w", newline="") as fh:
        fh.write("".join(r + "\r\n" for r in rows))
    typed = ingest.typed_rows_by_header(text_files.read_text_lines(spark, folder), "green")
    assert typed.columns == schemas.names(schemas.GREEN_COLUMNS)
    got = sorted(typed.collect(), key=lambda r: (r.fare_amount is None, r.fare_amount or 0))
    assert [r.congestion_surcharge for r in got] == [-0.5, 0.5, None]
    assert got[0].total_amount == -9.8 and got[1].PULocationID == 74 and got[2].lpep_dropoff_datetime is None


def test_typing_comparison_of_three_readings(spark, scratch_dir):
    from ridegrid import schemas
    from ridegrid.sources import csv_files
    # Made-up month: a location id written as 12.0, an empty id, an unreadable
    # dropoff time and an empty affiliated base.
    folder = os.path.join(scratch_dir, "typings")
    os.makedirs(folder)
    rows = ["B1,2019-01-01 10:00:00,2019-01-01 10:05:00,7,12,,B1",
            "B2,2019-01-02 10:00:00,2019-01-02 10:05:00,12.0,,1,",
            "B3,2019-01-03 10:00:00,not a time,,5,,B3"]
    with open(os.path.join(folder, "fhv_tripdata_2019-01.csv"), "w") as fh:
        fh.write("\n".join([schemas.header_text("fhv")] + rows) + "\n")
    got = {r.column_name: r for r in csv_files.typing_comparison(
        spark, csv_files.monthly_paths(folder, "fhv", 2019, [1]), schemas.FHV_COLUMNS).collect()}
    assert [got[c].position for c, _ in schemas.FHV_COLUMNS] == list(range(7))
    assert all((r.inferred_rows, r.declared_rows, r.header_rows) == (3, 3, 3) for r in got.values())

    def view(name):
        r = got[name]
        return (r.inferred_type, r.declared_type, r.header_type,
                r.inferred_values, r.declared_values, r.header_values, r.same_type, r.same_values)

    assert view("dispatching_base_num") == ("string", "string", "string", 3, 3, 3, True, True)
    # Inference widens 7 and 12.0 to double; the declared long parser rejects
    # 12.0, while the header-named typing reads it as the whole number 12.
    assert view("PUlocationID") == ("double", "bigint", "bigint", 2, 1, 2, False, False)
    assert view("DOlocationID") == ("int", "bigint", "bigint", 2, 2, 2, False, True)
    assert view("dropOff_datetime") == ("string", "timestamp_ntz", "timestamp_ntz", 3, 2, 2, False, False)
    assert view("Affiliated_base_number") == ("string", "string", "string", 2, 2, 2, True, True)
