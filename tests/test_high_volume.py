"""High-volume for-hire reports against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from ridegrid.plans import high_volume


def _time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_reports_equal_plain_python(spark, where, request):
    folder = request.getfixturevalue(where)
    lines = [r for r in spark.read.parquet(f"{folder}/trip_csv_lines.parquet").collect()
             if r.file_name.startswith("fhvhv_tripdata_2021-06") and r.line_no > 1]
    zones = {r.LocationID: r.Zone for r in spark.read.parquet(f"{folder}/taxi_zones.parquet").collect()}
    days, per_zone = defaultdict(list), Counter()
    for r in lines:
        f = next(csv.reader([r.line]), []) + [""] * 7
        start, end = _time(f[1]), _time(f[2])
        days[start and start.date()].append((end - start).total_seconds() / 3600 if start and end else None)
        if re.fullmatch(" *[+-]?[0-9]+ *", f[3]) and int(f[3]) in zones:
            per_zone[zones[int(f[3])]] += 1
    got = high_volume.fhvhv_trips_by_day(spark, folder).collect()
    assert {r.pickup_date: (r.n_trips, r.max_hours) for r in got} == {
        d: (len(h), max((x for x in h if x is not None), default=None)) for d, h in days.items()}
    best = min(per_zone, key=lambda z: (-per_zone[z], z is None, z or ""))
    assert [tuple(r) for r in high_volume.fhvhv_busiest_pickup_zone(spark, folder).collect()] == [(best, per_zone[best])]
