"""Live jobs from raw files and over redelivered rides, across restarts."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from ridegrid.plans import live


def _zone_demand(folder):
    """Hourly counts of distinct rides in plain Python."""
    zones = {str(r["LocationID"]): r["Zone"] for r in pq.read_table(f"{folder}/taxi_zones.parquet").to_pylist()}
    rides = {(r["topic"], r["key"], r["value"]) for r in pq.read_table(f"{folder}/ride_messages.parquet").to_pylist()}
    counts = {}
    for topic, key, value in rides:
        fields = value.decode().split(",")
        if topic not in ("rides_fhv", "rides_green") or key is None or key.decode() not in zones or len(fields) < 2:
            continue
        try:
            hour = dt.datetime.strptime(fields[1], "%Y-%m-%d %H:%M:%S").replace(minute=0, second=0)
        except ValueError:
            continue
        counts.setdefault((hour, zones[key.decode()]), Counter())[topic] += 1
    return {k: (sum(c.values()), c["rides_fhv"], c["rides_green"]) for k, c in counts.items()}


def _split(folder, name, out, parts, repeat=0):
    """The rows of a table as several files; the first ``repeat`` rows come again, with new offsets, in the last."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    rows = table.to_pylist()
    again = [r | {"offset": r["offset"] + 10**12} for r in rows[:repeat]]
    for n in range(parts):
        yield lambda n=n: pq.write_table(pa.Table.from_pylist(rows[n::parts] + (again if n == parts - 1 else []), schema=table.schema),
                                         f"{out}/{name}.parquet/part-{n}.parquet")


def test_redelivered_rides_count_once_across_restarts(spark, small_dir, scratch_dir):
    os.mkdir(f"{scratch_dir}/ride_messages.parquet")
    shutil.copy(f"{small_dir}/taxi_zones.parquet", scratch_dir)
    for arrive in _split(small_dir, "ride_messages", scratch_dir, 3, repeat=200):
        arrive()
        got = live.live_zone_demand(spark, scratch_dir, root=f"{scratch_dir}/job").collect()
    expected = _zone_demand(small_dir)
    assert len(got) == len(expected) and {(r.pickup_hour, r.zone): tuple(r)[2:] for r in got} == expected


def test_files_published_in_rounds_count_once(spark, small_dir, scratch_dir):
    os.mkdir(f"{scratch_dir}/trip_csv_lines.parquet")
    counts = Counter()
    for r in pq.read_table(f"{small_dir}/trip_csv_lines.parquet").to_pylist():
        at = {"fhv": 3, "green": 5}.get(r["file_name"].split("_tripdata_")[0])
        if at and r["line_no"] > 1:
            fields = next(csv.reader([r["line"].removesuffix("\r")]), [])
            text = fields[at].strip(" ") if at < len(fields) else ""
            counts[str(int(text)) if re.fullmatch("[+-]?[0-9]+", text) else "None"] += 1
    most = max(counts.values())
    expected = {(k, n, n == most) for k, n in counts.items()}
    for arrive in _split(small_dir, "trip_csv_lines", scratch_dir, 2):
        arrive()
        got = live.ride_files_to_live_counts(spark, scratch_dir, root=f"{scratch_dir}/job").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {tuple(r) for r in live.ride_files_to_live_counts(spark, small_dir).collect()} == expected
