"""Faults that only reruns, restarts and odd lines show: made-up rows for each."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from ridegrid import schemas
from ridegrid.functions import parse
from ridegrid.plans import ingest
from ridegrid.sinks import topics as topic_sink, warehouse
from ridegrid.sources import csv_files, csv_lines, topics as topic_source


def _messages(spark, *keys):
    return spark.createDataFrame([(k, "value", "rides") for k in keys], "key string, value string, topic string")


def test_offsets_continue_over_publishes(spark, scratch_dir):
    store = f"{scratch_dir}/topics"
    for keys in ("ab", "cd", "ef"):
        topic_sink.publish_files(_messages(spark, *keys), store)
    assert spark.read.parquet(store).select("offset").distinct().count() == 6


def test_stream_takes_files_much_older_than_those_it_has_read(spark, scratch_dir):
    store, out, marks = (f"{scratch_dir}/{x}" for x in ("topics", "out", "marks"))

    def catch_up():
        (topic_source.stream_messages(spark, store, ["rides"]).writeStream.format("parquet")
         .option("checkpointLocation", marks).trigger(availableNow=True).start(out).awaitTermination())
        return {bytes(r.key).decode() for r in spark.read.parquet(out).collect()}

    topic_sink.publish_files(_messages(spark, "a"), store)
    before = {os.path.join(d, f) for d, _, names in os.walk(store) for f in names}
    assert catch_up() == {"a"}
    topic_sink.publish_files(_messages(spark, "b"), store)
    old = time.time() - 30 * 86400
    for path in {os.path.join(d, f) for d, _, names in os.walk(store) for f in names} - before:
        os.utime(path, (old, old))
    assert catch_up() == {"a", "b"}


def test_lines_with_thousands_of_quotes_are_split(spark):
    line = ",".join(['"a,b"'] * 20_000)
    row = spark.createDataFrame([(line,), ('x"y,z",w',), ('a,"b,c',)], "line string").select(
        parse.csv_fields("line").alias("f")).collect()
    assert row[0].f == ["a,b"] * 20_000
    assert [len(r.f) for r in row[1:]] == [2, 2]


def _month(color, month, rows):
    name = f"{color}_tripdata_2020-{month:02d}_000.csv.gz"
    names = schemas.names(schemas.LAYOUTS[color])
    return [(name, 1, ",".join(names))] + [(name, n + 2, ",".join(["1"] * len(names))) for n in range(rows)]


def test_lake_months_of_two_colors_and_a_month_that_became_empty(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    frame = lambda rows: spark.createDataFrame(rows, "file_name string, line_no long, line string")
    report = lambda *a: {r.month: r.n_rows for r in ingest.load_months_to_lake(*a).collect()}
    assert report(frame(_month("green", 1, 2) + _month("green", 2, 3)), lake, "green", 2020) == {1: 2, 2: 3}
    assert report(frame(_month("yellow", 1, 4)), lake, "yellow", 2020) == {1: 4}
    assert report(frame(_month("green", 1, 0)), lake, "green", 2020, [1]) == {}
    green = ingest.read_lake(spark, lake, "green")
    assert green.groupBy("month").count().collect() == [(2, 3)]
    assert ingest.read_lake(spark, lake, "yellow").count() == 4

    table = f"{warehouse.create_database(spark, f'{scratch_dir}/warehouse')}.green_trips"
    loaded = ingest.append_months(green, table, [(2020, 2)]).collect()
    assert {(r.year, r.month, r.n_rows) for r in loaded} == {(2020, 2, 3), (None, None, 3)}
    assert [tuple(r) for r in ingest.append_months(green, table, [(2020, 7)]).collect()] == [(None, None, 0)]


def test_a_color_without_files_gives_an_empty_lake(spark, scratch_dir):
    lines = spark.createDataFrame(_month("green", 1, 2), "file_name string, line_no long, line string")
    assert ingest.load_months_to_lake(lines, f"{scratch_dir}/lake", "yellow", 2020).collect() == []
    assert ingest.read_lake(spark, f"{scratch_dir}/lake", "yellow").columns == [*schemas.names(schemas.YELLOW_COLUMNS), "color", "year", "month"]


def _landed_lines(spark, folder, rows):
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.mode("overwrite").parquet(f"{folder}/trip_csv_lines.parquet")


def test_a_for_hire_month_that_became_empty_has_no_rows_after_a_rerun(spark, scratch_dir):
    header = schemas.header_text("fhv")
    line = "B1,2019-01-02 03:04:05,2019-01-02 04:00:00,7,8,,B2"
    files = {m: f"fhv_tripdata_2019-{m:02d}_000.csv.gz" for m in (1, 2)}
    for january in (3, 0):
        _landed_lines(spark, scratch_dir, [(f, 1, header) for f in files.values()] + [(files[2], n, line) for n in (2, 3)]
                      + [(files[1], n + 2, line) for n in range(january)])
        rows = ingest.fhv_year_to_typed_lake(spark, scratch_dir, root=f"{scratch_dir}/job").collect()
        assert len(rows) == january + 2
        assert {(r.PUlocationID, r.DOlocationID, r.dispatching_base_num, r.Affiliated_base_number, str(r.dropOff_datetime)) for r in rows} == {
            (7, 8, "B1", "B2", "2019-01-02 04:00:00")}


def test_files_in_a_folder_with_a_space(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/my files+1")
    with open(f"{scratch_dir}/my files+1/a b.csv", "w") as f:
        f.write("up,base\n1,x\n")
    rows = csv_files.read_csv_overrides(spark, f"{scratch_dir}/my files+1", {"up": "whole"}).collect()
    assert [(r.up, r.base) for r in rows] == [(1, "x")]


def test_blank_lines_of_external_csv_files_are_rows_of_nulls(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/fhv_tripdata_2019-01.csv", "w") as f:
        f.write(schemas.header_text("fhv") + "\nB1,,,7,8,,B2\n\nB3,,,,,,\n")
    db = warehouse.create_database(spark, f"{scratch_dir}/warehouse")
    managed, rejected = ingest.fhv_csv_to_managed(spark, f"{scratch_dir}/csv", db)
    assert rejected.count() == 0
    assert sorted((r.dispatching_base_num or "", r.PUlocationID, r.DOlocationID) for r in managed.collect()) == [
        ("", None, None), ("B1", 7, 8), ("B3", None, None)]


def test_months_of_two_colors_reach_one_warehouse_table(spark, small_dir, scratch_dir):
    """Every line of both colors once after the first run, twice after the second; the lake stays the same."""
    lines = spark.read.parquet(f"{small_dir}/trip_csv_lines.parquet").where("line_no > 1")
    want = {c: lines.where(F.col("file_name").startswith(f"{c}_tripdata_2020-")).count() for c in ("yellow", "green")}
    for run in (1, 2):
        table = ingest.csv_months_to_warehouse(spark, small_dir, root=f"{scratch_dir}/job")
        assert table.dtypes == ingest.WAREHOUSE_TRIPS
        assert {r.color: r["count"] for r in table.groupBy("color").count().collect()} == {c: n * run for c, n in want.items()}
        assert ingest.read_lake(spark, f"{scratch_dir}/job/lake", "green").count() == want["green"]
    one = _month("green", 3, 0)[0][2].split(",")
    values = {name: {"timestamp": "2020-03-01 10:00:00", "text": "N"}.get(kind, str(n)) for n, (name, kind) in enumerate(schemas.GREEN_COLUMNS)}
    _landed_lines(spark, scratch_dir, [("green_tripdata_2020-03.csv", 1, ",".join(one)), ("green_tripdata_2020-03.csv", 2, ",".join(values[c] for c in one))])
    row = ingest.csv_months_to_warehouse(spark, scratch_dir, root=f"{scratch_dir}/other").first().asDict()
    assert {c: row[c] for c in ("PULocationID", "DOLocationID", "fare_amount", "trip_type", "month")} == {
        "PULocationID": 5, "DOLocationID": 6, "fare_amount": 9.0, "trip_type": 18, "month": 3}


def test_ids_too_large_for_their_type_are_null(spark):
    fields = F.array(F.lit("3000000000"), F.lit("7"))
    columns = csv_lines.by_position(fields, [("a", "whole"), ("b", "whole")], types={"a": "int", "b": "int"})
    assert spark.range(1).select(*columns).first() == (None, 7)


def test_columns_follow_each_file_own_header(spark, scratch_dir):
    for name, text in (("a.csv", "up,down,base\n1,2,x\n"), ("b.csv", "down,up,base\n2,1,x\n")):
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(text)
    rows = csv_files.read_csv_overrides(spark, scratch_dir, {"up": "whole", "down": "whole"}).collect()
    assert sorted((r.up, r.down, r.base, r.source_file) for r in rows) == [(1, 2, "x", "a.csv"), (1, 2, "x", "b.csv")]
