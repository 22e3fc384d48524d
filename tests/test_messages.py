"""Message decoding and message reports against plain-Python versions."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridegrid import schemas
from ridegrid.operators import sequences
from ridegrid.plans import messages, quality
from ridegrid.sources import tables
from tests.compare import assert_same, sql_rows
from tests.test_ingest import py_int, py_ts

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def msgs_of(folder, topics=None):
    rows = pq.read_table(tables.table_path(folder, "ride_messages")).to_pylist()
    return [r for r in rows if topics is None or r["topic"] in topics]


def py_json_record(value: bytes):
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    out = {}
    for name, kind in schemas.YELLOW_RECORD:
        v = obj.get(name)
        if name.endswith("_datetime"):
            v = (v[0] if v else None) if isinstance(v, list) else v
        if v is not None and not isinstance(v, str):
            v = json.dumps(v)
        if v in (None, ""):
            out[name] = None
        elif kind == "text":
            out[name] = v
        elif kind == "timestamp":
            out[name] = py_ts(v)
        elif kind == "int":
            i = py_int(v)
            out[name] = i if i is not None and -2**31 <= i < 2**31 else None
        else:
            out[name] = round(float(v), 2) if DEC.match(v) else None
    return out


def test_decode_rides_json_matches_python(spark, folder):
    want = {}
    for m in msgs_of(folder, {"rides_json"}):
        want[(m["partition"], m["offset"])] = py_json_record(m["value"])
    got = messages.decode_rides_json(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        d = r.asDict()
        exp = want[(d.pop("partition"), d.pop("offset"))]
        for k, v in d.items():
            v = float(v) if v is not None and k not in ("vendor_id", "store_and_fwd_flag", "payment_type") \
                and not isinstance(v, (int,)) and not hasattr(v, "year") else v
            assert v == exp[k], (k, v, exp[k])
    assert any(None in rec.values() for rec in want.values())


def test_decode_feed_messages_matches_python(spark, folder):
    want, rejected = set(), set()
    for m in msgs_of(folder, set(messages.FEED_FIELDS)):
        f = m["value"].decode("utf-8").split(",")
        pos, n = messages.FEED_FIELDS[m["topic"]]
        ident = (m["topic"], m["partition"], m["offset"])
        if len(f) != n:
            rejected.add(ident)
            continue
        want.add(ident + (py_ts(f[pos[0]]), py_ts(f[pos[1]]), py_int(f[pos[2]]), py_int(f[pos[3]])))
    records, quarantine = messages.decode_feeds(tables.ride_messages(spark, folder))
    assert {tuple(r) for r in records.collect()} == want
    assert {(r.topic, r.partition, r.offset) for r in quarantine.collect()} == rejected


def test_redelivery_report_matches_sql(spark, folder):
    assert_same(messages.redelivered_messages_report(spark, folder), folder,
                messages.REDELIVERED_MESSAGES_REPORT_SQL)


def test_heavy_keys_matches_sql(spark, folder):
    assert_same(messages.approx_busiest_locations(spark, folder), folder, messages.APPROX_BUSIEST_LOCATIONS_SQL)


def test_previous_row_across_blocks(spark):
    rnd = random.Random(3)
    rows, by_key = [], {}
    for key in ("a", "b"):
        offsets = sorted(rnd.sample(range(0, 400), 120))
        for o in offsets:
            v = rnd.choice([None, rnd.randint(0, 50)])
            rows.append((key, o, v))
        by_key[key] = [(o, v) for k, o, v in rows if k == key]
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = {(r.k, r.o): r.p for r in sequences.with_previous(df, ["k"], "o", "v", "p", block_size=16).collect()}
    for key, seq in by_key.items():
        for i, (o, _) in enumerate(seq):
            assert got[(key, o)] == (seq[i - 1][1] if i else None)


def test_approx_base_counts_within_bound(spark, folder):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in sql_rows(folder, quality.ACTIVE_BASE_COUNTS_BY_MONTH_SQL)}
    got = quality.approx_active_base_counts(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n_bases, n_trips = exact[(r.year, r.month)]
        assert r.n_trips == n_trips
        assert abs(r.est_bases - n_bases) <= 0.05 * n_bases


def test_duration_quantiles_within_rank_error(spark, folder):
    fhv = pq.read_table(tables.table_path(folder, "fhv_trips"),
                        columns=["pickup_datetime", "dropOff_datetime"]).to_pylist()
    per_day = {}
    for r in fhv:
        a, b = r["pickup_datetime"], r["dropOff_datetime"]
        if a is None or b is None:
            continue
        secs = int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds())
        per_day.setdefault(a.date(), []).append(secs)
    got = quality.approx_duration_quantiles_by_day(spark, folder).collect()
    assert len(got) == len(per_day)
    for r in got:
        vals = sorted(per_day[r.pickup_date])
        n = len(vals)
        assert r.n_trips == n
        for q, v in ((0.5, r.p50_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, q)


def test_key_counts_equal_batch(spark, small_dir):
    feeds = tables.ride_messages(spark, small_dir).where(F.col("topic").isin(list(schemas.FEED_TOPICS)))
    want = Counter(m["key"].decode() if m["key"] is not None else None
                   for m in msgs_of(small_dir, set(schemas.FEED_TOPICS)))
    got = {r.key: r.est_trips for r in messages.heavy_keys(feeds, 0.0).collect()}
    assert got == dict(want)


def test_late_messages_match_sql(spark, folder, mid_dir):
    for f in (folder, mid_dir):
        assert_same(messages.late_messages_by_hour(spark, f), f, messages.LATE_MESSAGES_BY_HOUR_SQL)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_late_messages_by_utc_hour(spark, zone):
    import datetime as dt
    utc = dt.timezone.utc
    # Made-up publish times: offsets 3 and 4 of partition 0 arrive out of order,
    # one across an hour boundary; partition 1 is in order; offset 7 is a copy.
    rows = [("t", 0, 1, dt.datetime(2024, 1, 1, 9, 59, 50, tzinfo=utc)),
            ("t", 0, 2, dt.datetime(2024, 1, 1, 10, 0, 5, tzinfo=utc)),
            ("t", 0, 3, dt.datetime(2024, 1, 1, 9, 59, 55, tzinfo=utc)),
            ("t", 0, 4, dt.datetime(2024, 1, 1, 9, 59, 54, 500000, tzinfo=utc)),
            ("t", 1, 1, dt.datetime(2024, 1, 1, 9, 0, 0, tzinfo=utc)),
            ("t", 1, 7, dt.datetime(2024, 1, 1, 10, 30, 0, tzinfo=utc)),
            ("t", 1, 7, dt.datetime(2024, 1, 1, 10, 30, 0, tzinfo=utc))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.publish_hour.timestamp(): (r.n_messages, r.n_late, r.max_late_seconds)
               for r in messages.late_messages_report(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    h9, h10 = (dt.datetime(2024, 1, 1, h, tzinfo=utc).timestamp() for h in (9, 10))
    assert got == {h9: (4, 2, 10.0), h10: (3, 0, None)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_late_messages_match_python_on_random_feeds(spark, seed):
    import datetime as dt
    rng = random.Random(seed)
    utc = dt.timezone.utc
    start = dt.datetime(2024, 3, 1, tzinfo=utc)
    # Made-up feeds: random offset gaps, publish times that wander back and
    # forth across hours, and some messages delivered twice.
    rows = []
    for topic in ("a", "b"):
        for part in range(3):
            offset, t = rng.randrange(5), start
            for _ in range(rng.randrange(20, 60)):
                offset += rng.randrange(1, 4)
                t += dt.timedelta(seconds=rng.randrange(-900, 1800), microseconds=rng.randrange(1000) * 1000)
                rows.append((topic, part, offset, t))
                if rng.random() < 0.1:
                    rows.append((topic, part, offset, t))
    want = {}
    seqs = {}
    for r in rows:
        seqs.setdefault(r[:2], []).append(r)
    for seq in seqs.values():
        seq.sort(key=lambda r: r[2])
        for i, (topic, _, _, ts) in enumerate(seq):
            hour = ts.replace(minute=0, second=0, microsecond=0).timestamp()
            n, late, gap = want.get((topic, hour), (0, 0, None))
            if i and ts < seq[i - 1][3]:
                g = (seq[i - 1][3] - ts).total_seconds()
                late, gap = late + 1, g if gap is None else max(gap, g)
            want[(topic, hour)] = (n + 1, late, gap)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    got = {(r.topic, r.publish_hour.timestamp()): (r.n_messages, r.n_late, r.max_late_seconds)
           for r in messages.late_messages_report(df).collect()}
    assert got.keys() == want.keys()
    for k, (n, late, gap) in want.items():
        assert got[k][:2] == (n, late)
        assert (got[k][2] is None) == (gap is None)
        if gap is not None:
            assert abs(got[k][2] - gap) < 1e-6
