"""Travel times, expected fares and totals from arriving files against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median, median_low

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridegrid.plans import fares, travel
from tests.compare import sql_rows

RIDES = """
WITH t AS (SELECT PULocationID a, DOLocationID b, tpep_pickup_datetime s, tpep_dropoff_datetime e FROM yellow_trips
           UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
           UNION ALL SELECT PUlocationID, DOlocationID, pickup_datetime, dropOff_datetime FROM fhv_trips),
     z AS (SELECT DISTINCT LocationID id FROM taxi_zones WHERE Borough IS DISTINCT FROM 'Unknown')
SELECT a, b, date_diff('second', date_trunc('second', s), date_trunc('second', e)) FROM t
WHERE e > s AND a <> b AND a IN (FROM z) AND b IN (FROM z)
"""


@pytest.mark.parametrize("folder,min_trips", [("small_dir", 2), ("odd_dir", 2), ("mid_dir", 5)])
def test_travel_times_equal_a_search_over_all_chains(spark, request, folder, min_trips):
    folder, rides = request.getfixturevalue(folder), defaultdict(list)
    for a, b, seconds in sql_rows(folder, RIDES):
        rides[a, b].append(seconds)
    best = defaultdict(lambda: math.inf, {pair: median_low(s) for pair, s in rides.items() if len(s) >= min_trips})
    places = {p for pair in list(best) for p in pair}
    for via in places:
        into, out = ([p for p in places if best.get(pair(p), math.inf) < math.inf] for pair in (lambda p: (p, via), lambda p: (via, p)))
        for a in into:
            for b in out:
                if a != b:
                    best[a, b] = min(best[a, b], best[a, via] + best[via, b])
    want = {(a, b, s, len(rides.get((a, b), []))) for (a, b), s in best.items() if s < math.inf}
    got = [tuple(r) for r in travel.travel_times_between_zones(spark, folder, min_trips).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_chains_of_many_legs_and_one_way_streets(spark):
    """Made-up legs: a line of nine, a shortcut that is slower, a ring, and a pair apart from the rest."""
    legs = [(i, i + 1, 10) for i in range(1, 10)] + [(1, 5, 99), (20, 21, 0), (21, 20, 7), (30, 31, 5)]
    rows = travel.shortest_times(spark.createDataFrame(legs, "from_location_id int, to_location_id int, seconds long")).collect()
    assert {tuple(r) for r in rows} == {(a, b, 10 * (b - a)) for a in range(1, 11) for b in range(a + 1, 11)} | {
        (20, 21, 0), (21, 20, 7), (30, 31, 5)}
    assert len(rows) == 48


def test_expected_fares_rest_on_earlier_rides_and_meet_their_bound(spark, mid_dir, scratch_dir):
    rows = fares.expected_fares(spark, mid_dir).collect()
    trips = spark.read.parquet(f"{mid_dir}/yellow_trips.parquet")
    first = dt.datetime(2020, 7, 1)
    charged = [(r.tpep_pickup_datetime, r.fare_amount) for r in trips.where("fare_amount > 0").collect()]
    plain = median(f for t, f in charged if t < first)
    assert Counter((r.pickup_ts, r.fare_amount) for r in rows) == Counter(c for c in charged if c[0] >= first)
    assert all(r.expected_fare >= 0 for r in rows)
    assert median(abs(r.expected_fare - r.fare_amount) for r in rows) <= median(abs(plain - r.fare_amount) for r in rows) / 2
    # Later rides change their money and every other one goes: the rest are expected to cost the same.
    later = F.col("tpep_pickup_datetime") >= "2020-07-01"
    changed = trips.where(~later | (F.second("tpep_pickup_datetime") % 2 == 0)).withColumn(
        "fare_amount", F.when(later & (F.col("fare_amount") > 0), F.col("fare_amount") * 3 + 1).otherwise(F.col("fare_amount")))
    changed.repartition(5).write.parquet(f"{scratch_dir}/yellow_trips.parquet")
    key = lambda r: (r.pickup_ts, r.dropoff_ts, r.PULocationID, r.DOLocationID, r.trip_distance, r.RatecodeID or 0, r.expected_fare)
    assert sorted(map(key, fares.expected_fares(spark, scratch_dir).collect())) == sorted(key(r) for r in rows if r.pickup_ts.second % 2 == 0)


def test_fares_of_distances_and_codes_not_seen_before(spark, scratch_dir):
    """Made-up rides: earlier ones over 2 miles only, with a rate code that costs more."""
    day = lambda month: dt.datetime(2020, month, 1)
    ride = lambda month, miles, code, fare: (day(month), day(month), 1, 2, miles, code, fare, "f")
    rows = [ride(1, 2.0, 1, 10.0)] * 60 + [ride(1, 2.0, None, 30.0)] * 20 + [ride(8, 2.0, 1, 1.0), ride(8, 2.0, None, 1.0), ride(8, 2.0, 9, 1.0),
                                                                         ride(8, 0.0, 1, 1.0), ride(8, 1e12, 1, 1.0), ride(8, None, 1, 1.0)]
    schema = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, "
              "trip_distance double, RatecodeID long, fare_amount double, source_file string")
    path = f"{scratch_dir}/yellow_trips.parquet"
    spark.createDataFrame(rows, schema).write.parquet(path)
    got = {(r.trip_distance, r.RatecodeID): r.expected_fare for r in fares.expected_fares(spark, scratch_dir).collect()}
    assert (got[2.0, 1], got[2.0, None], got[2.0, 9]) == (10.0, 30.0, 10.0)
    assert 3 < got[0.0, 1] == got[None, 1] < 4 and got[1e12, 1] > 1e6
    assert {r.expected_fare for r in fares.expected_fares(spark, scratch_dir, "2019-01-01").collect()} == {None}
