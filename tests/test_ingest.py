"""Raw-file ingest against plain-Python versions of the same rules, and the
layout guarantees of the lake and table writers."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridegrid import schemas
from ridegrid.plans import ingest, trip_reports
from ridegrid.sources import tables
from tests.test_parse import split_in_python

TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def py_ts(v):
    m = TS.match(v or "")
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def py_int(v):
    return int(v.strip(" ")) if v is not None and re.match(r"^ *[+-]?[0-9]+ *$", v) else None


def lines_of(folder, prefix=None):
    t = pq.read_table(tables.table_path(folder, "trip_csv_lines")).to_pylist()
    return [r for r in t if prefix is None or r["file_name"].startswith(prefix)]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_header_check_matches_python(spark, folder):
    rows = lines_of(folder)
    files = defaultdict(list)
    for r in rows:
        files[r["file_name"]].append(r)
    want = set()
    for name, ls in files.items():
        layout = name.split("_tripdata")[0]
        header = next((r["line"].rstrip("\r") for r in ls if r["line_no"] == 1), None)
        exp = schemas.header_text(layout) if layout in schemas.LAYOUTS else None
        if exp is None or header is None:
            status = "mismatch"
        elif header == exp:
            status = "ok"
        elif sorted(header.split(",")) == sorted(exp.split(",")):
            status = "reordered"
        else:
            status = "mismatch"
        want.add((name, layout, status, sum(1 for r in ls if r["line_no"] > 1)))
    got = {tuple(r) for r in ingest.header_check(spark, folder).collect()}
    assert got == want
    assert any(s == "reordered" for _, _, s, _ in want)


def test_header_check_odd_headers(spark):
    # Made-up file names and headers for the test.
    lines = spark.createDataFrame([
        ("fhv_tripdata_2019-01_000.csv", 1, schemas.header_text("fhv") + "\r"),
        ("fhv_tripdata_2019-01_000.csv", 2, ""),
        ("green_tripdata_2020-01_000.csv", 1, "a,b"),
        ("misc_tripdata_2020-01_000.csv", 1, "a,b"),
        ("fhv_tripdata_2019-02_000.csv", 2, "B1,,,,,,"),
    ], "file_name string, line_no bigint, line string")
    got = {r.file_name: (r.status, r.n_data_lines) for r in ingest.check_headers(lines).collect()}
    assert got == {"fhv_tripdata_2019-01_000.csv": ("ok", 1), "green_tripdata_2020-01_000.csv": ("mismatch", 0),
                   "misc_tripdata_2020-01_000.csv": ("mismatch", 0), "fhv_tripdata_2019-02_000.csv": ("mismatch", 1)}


def py_infer(values):
    vals = [v for v in values if v != ""]
    if not vals:
        return "empty"
    for kind, pat in (("bigint", ingest.INFER_INTEGER), ("double", ingest.INFER_DOUBLE),
                      ("timestamp", ingest.INFER_TIMESTAMP)):
        if all(re.match(pat, v) for v in vals):
            return kind
    return "string"


def test_schema_drift_matches_python(spark, folder):
    rows = lines_of(folder, "fhv_tripdata_")
    headers = {r["file_name"]: r["line"].rstrip("\r").split(",") for r in rows if r["line_no"] == 1}
    cells = defaultdict(list)
    for r in rows:
        if r["line_no"] > 1:
            f = split_in_python(r["line"].rstrip("\r"))
            for i, name in enumerate(headers.get(r["file_name"], [])):
                if i < len(f):
                    cells[(r["file_name"], name)].append(f[i])
    per = {}
    for name, hdr in headers.items():
        for c in hdr:
            vals = cells.get((name, c), [])
            per[(name, c)] = (py_infer(vals), sum(1 for v in vals if v != ""))
    kinds = defaultdict(set)
    for (name, c), (k, _) in per.items():
        kinds[c].add(k)
    want = {(n, c, k, cnt, len(kinds[c]) > 1) for (n, c), (k, cnt) in per.items()}
    got = {tuple(r) for r in ingest.schema_drift_audit(spark, folder).collect()}
    assert got == want
    assert any(d for *_, d in want)


def test_quarantine_matches_python(spark, folder):
    rows = lines_of(folder, "fhv")
    headers = {r["file_name"]: r["line"].rstrip("\r").split(",") for r in rows if r["line_no"] == 1}
    want = set()
    for r in rows:
        if r["line_no"] == 1:
            continue
        h = [x.lower() for x in headers[r["file_name"]]]
        f = split_in_python(r["line"].rstrip("\r"))
        reason = None
        if len(f) != len(h):
            reason = "field_count"
        else:
            v = dict(zip(h, f))
            if any(v[c] != "" and py_ts(v[c]) is None for c in ("pickup_datetime", "dropoff_datetime")):
                reason = "bad_timestamp"
            elif any(v[c] != "" and py_int(v[c]) is None for c in ("pulocationid", "dolocationid")):
                reason = "bad_integer"
        if reason:
            want.add((r["file_name"], r["line_no"], reason, r["line"]))
    got = {tuple(r) for r in ingest.quarantine_bad_rows(spark, folder).collect()}
    assert got == want and len(want) > 0
    fhv = spark.read.parquet(tables.table_path(folder, "trip_csv_lines"))
    loaded, bad = ingest.split_for_hire(fhv.where(F.col("file_name").startswith("fhv")))
    assert loaded.count() + bad.count() == sum(1 for r in rows if r["line_no"] > 1)


def test_decode_yellow_lines_matches_python(spark, folder):
    rows = lines_of(folder, "yellow_tripdata_")
    ok_lines = set()
    for r in rows:
        if r["line_no"] == 1:
            continue
        f = split_in_python(r["line"].rstrip("\r"))
        good = len(f) == 18
        if good:
            for (name, kind), v in zip(schemas.YELLOW_RECORD, f):
                if kind == "timestamp":
                    good &= py_ts(v) is not None
                elif kind == "int":
                    good &= py_int(v) is not None and -2**31 <= py_int(v) < 2**31
                elif kind == "money":
                    good &= bool(re.match(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", v))
        if good:
            ok_lines.add((r["file_name"], r["line_no"]))
    lines = spark.read.parquet(tables.table_path(folder, "trip_csv_lines")) \
        .where(F.col("file_name").startswith("yellow_tripdata_"))
    rec, bad = ingest.decode_yellow_lines(lines)
    assert {(r.file_name, r.line_no) for r in rec.select("file_name", "line_no").collect()} == ok_lines
    assert rec.count() + bad.count() == sum(1 for r in rows if r["line_no"] > 1)
    assert bad.count() > 0


def test_rides_to_topics_matches_python(spark, folder):
    want = Counter()
    for layout, topic in (("fhv", "rides_fhv"), ("green", "rides_green")):
        for r in lines_of(folder, f"{layout}_tripdata_"):
            if r["line_no"] == 1:
                continue
            f = split_in_python(r["line"].rstrip("\r"))
            i = schemas.KEY_FIELD[layout]
            k = py_int(f[i]) if i < len(f) else None
            key = str(k) if k is not None else "None"
            value = ",".join('"' + x.replace('"', '""') + '"' if ("," in x or '"' in x) else x for x in f)
            want[(topic, key, value)] += 1
    got = Counter(tuple(r) for r in ingest.rides_to_topics(spark, folder).collect())
    assert got == want


def test_months_to_lake_rerun_replaces_only_its_month(spark, small_dir, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    lines = tables.csv_lines(spark, small_dir)
    first = {(r.year, r.month): r.n_rows for r in ingest.load_months_to_lake(lines, lake, "green", 2020).collect()}
    assert len(first) == 12
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{lake}/color=green/year=2020/month=*/*.parquet")}
    again = {(r.year, r.month): r.n_rows for r in ingest.load_months_to_lake(lines, lake, "green", 2020, [3]).collect()}
    assert again == {(2020, 3): first[(2020, 3)]}
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{lake}/color=green/year=2020/month=*/*.parquet")}
    untouched = [p for p in before if "/month=3/" not in p]
    assert all(after.get(p) == before[p] for p in untouched)
    assert all(p.endswith(".gz.parquet") for p in after)
    back = spark.read.parquet(lake)
    assert back.count() == sum(first.values())
    # Rows stay in their file's month whatever their pickup time.
    outside = 0
    for r in lines_of(small_dir, "green_tripdata_2020-"):
        if r["line_no"] > 1:
            hdr = schemas.names(schemas.GREEN_COLUMNS)
            f = split_in_python(r["line"].rstrip("\r"))
            ts = py_ts(f[hdr.index("lpep_pickup_datetime")]) if len(f) > 1 else None
            outside += ts is not None and ts.month != int(r["file_name"][20:22])
    assert back.where(F.month("lpep_pickup_datetime") != F.col("month")).count() == outside


def test_fhvhv_files_and_header_failure(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "fhvhv")
    df = ingest.fhvhv_month_to_parquet(spark, small_dir, out)
    assert len(glob.glob(f"{out}/*.parquet")) == 12
    n_lines = tables.csv_lines(spark, small_dir).where(
        F.col("file_name").startswith("fhvhv_tripdata_") & (F.col("line_no") > 1)).count()
    assert df.count() == n_lines
    # Made-up header that does not match the declared layout.
    bad = spark.createDataFrame([("fhvhv_tripdata_2021-06_000.csv", 1, "a,b,c"), ("fhvhv_tripdata_2021-06_000.csv", 2, "x")],
                                "file_name string, line_no bigint, line string")
    bad_dir = os.path.join(scratch_dir, "bad")
    bad.write.parquet(tables.table_path(bad_dir, "trip_csv_lines"))
    with pytest.raises(ValueError):
        ingest.fhvhv_month_to_parquet(spark, bad_dir, os.path.join(scratch_dir, "never"))


def test_partitioned_table_prunes_and_matches(spark, small_dir):
    got = ingest.active_bases_partitioned(spark, small_dir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    want = trip_reports.active_bases(spark, small_dir)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_partitioned_table_layout(spark, small_dir, scratch_dir):
    t = ingest.fhv_partitioned_table(spark, small_dir)
    assert t.count() == tables.fhv_trips(spark, small_dir).count()
    files = t.select(F.input_file_name().alias("f")).distinct().collect()
    for r in files[:20]:
        path = r.f.replace("file://", "")
        bases = pq.read_table(path, columns=["Affiliated_base_number"]).column(0).to_pylist()
        keyed = [(b is not None, b or "") for b in bases]
        assert keyed == sorted(keyed)
    assert any("pickup_date=__HIVE_DEFAULT_PARTITION__" in r.f for r in files) == \
        (tables.fhv_trips(spark, small_dir).where(F.col("pickup_datetime").isNull()).count() > 0)


def test_lake_to_warehouse_appends_twice(spark, small_dir):
    db = f"wh_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    table = f"{db}.green_trips"
    first = {(r.year, r.month): r.n_rows for r in ingest.lake_to_warehouse(spark, small_dir, table=table).collect()}
    second = {(r.year, r.month): r.n_rows for r in ingest.lake_to_warehouse(spark, small_dir, table=table).collect()}
    assert first == second
    n = tables.green_trips(spark, small_dir).count()
    assert first[(None, None)] == n
    assert spark.table(table).count() == 2 * n
    some = sorted(k for k in first if k[0] is not None)[:2]
    only = ingest.lake_to_warehouse(spark, small_dir, months=some, table=f"{db}.some")
    assert {(r.year, r.month) for r in only.collect()} == set(some) | {(None, None)}


def test_one_pass_loads_write_both_sides(spark, small_dir, scratch_dir):
    from ridegrid.plans import messages
    lines = tables.csv_lines(spark, small_dir)
    fhv = lines.where(F.col("file_name").startswith("fhv"))
    loaded, bad = ingest.load_for_hire(fhv, os.path.join(scratch_dir, "fhv"))
    n_data = fhv.where(F.col("line_no") > 1).count()
    assert loaded.count() + bad.count() == n_data and bad.count() > 0
    assert glob.glob(os.path.join(scratch_dir, "fhv", "outcome=rejected", "*.parquet"))
    yellow = lines.where(F.col("file_name").startswith("yellow"))
    rec, rej = ingest.decode_yellow_lines(yellow, os.path.join(scratch_dir, "yellow"))
    want_rec, want_rej = ingest.decode_yellow_lines(yellow)
    assert sorted(map(tuple, rec.collect()), key=str) == sorted(map(tuple, want_rec.collect()), key=str)
    assert rej.count() == want_rej.count()
    msgs = tables.ride_messages(spark, small_dir)
    good, quarantined = messages.decode_feeds(msgs, os.path.join(scratch_dir, "feeds"))
    want_good, want_bad = messages.decode_feeds(msgs)
    assert good.count() == want_good.count() and quarantined.count() == want_bad.count()


def test_typed_year_rerun_replaces_its_months(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "fhv_year")
    first = ingest.fhv_year_to_typed_lake(spark, small_dir, root=root).collect()
    second = ingest.fhv_year_to_typed_lake(spark, small_dir, root=root).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    n_lines = tables.csv_lines(spark, small_dir).where(
        F.col("file_name").startswith("fhv_tripdata_2019-") & (F.col("line_no") > 1)).count()
    assert len(second) == n_lines
    types = dict(spark.read.parquet(os.path.join(root, "lake", "fhv")).dtypes)
    assert types["PUlocationID"] == types["DOlocationID"] == types["SR_Flag"] == "bigint"


def test_layouts_match_the_trip_tables(small_dir):
    for layout, table in (("green", "green_trips"), ("yellow", "yellow_trips"), ("fhv", "fhv_trips")):
        cols = pq.read_schema(tables.table_path(small_dir, table)).names
        assert schemas.header_text(layout) == ",".join(c for c in cols if c != "source_file")
