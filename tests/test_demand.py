"""Fleet size, demand forecast and billed rides against SQL and plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from ridegrid.plans import billing, summaries


def test_refunds_leave_with_their_rides(spark):
    """Made-up rides: a repeated refund, null money, a total of 0, and a refund without a ride."""
    rows = [(1, 5.0, None, 5.0), (1, -5.0, None, -5.0), (1, -5.0, None, -5.0), (2, 5.0, 1.0, 6.0), (2, -5.0, None, -6.0),
            (3, 2.0, -2.0, 0.0), (3, -2.0, 2.0, 0.0), (None, 7.0, 0.0, 7.0), (None, -7.0, 0.0, -7.0), (4, -1.0, 0.0, -1.0),
            (5, 3.0, 0.0, 3.0), (5, 3.0, 0.0, 3.0)]
    trips = spark.createDataFrame(rows, "passenger_count int, fare_amount double, extra double, total_amount double")
    got = billing.without_refunds(trips).collect()
    assert sorted(map(tuple, got)) == [(2, -5.0, None, -6.0), (2, 5.0, 1.0, 6.0), (3, -2.0, 2.0, 0.0), (3, 2.0, -2.0, 0.0),
                                       (4, -1.0, 0.0, -1.0), (5, 3.0, 0.0, 3.0)]
    assert all(str(x) != "-0.0" for r in got for x in r)


def test_base_summaries_follow_changed_trips(spark, small_dir, scratch_dir):
    """Estimates within 5 % of exact counts; an update rewrites changed dates only and equals a new build."""
    trips = spark.read.parquet(f"{small_dir}/fhv_trips.parquet").where("pickup_datetime is not null")
    rows = [(r.pickup_datetime.date(), r.Affiliated_base_number) for r in trips.collect()]
    path, ranges = f"{scratch_dir}/kept", summaries.month_ranges()
    assert len(ranges) == 78 and ranges[0] == (dt.date(2019, 1, 1), dt.date(2019, 1, 31)) and ranges[-1][1] == dt.date(2019, 12, 31)
    days = {d for d, _ in rows}
    assert {r.pickup_date for r in summaries.update_base_summaries(trips, path).collect()} == days
    for r in summaries.bases_in_ranges(summaries.read_base_summaries(spark, path), ranges).collect():
        inside = [b for d, b in rows if r.first_date <= d <= r.last_date]
        exact = len(set(inside) - {None})
        assert r.n_trips == len(inside) and abs(r.est_bases - exact) <= 0.05 * exact
    assert summaries.update_base_summaries(trips, path).collect() == []
    # One date loses its trips, another gets a base of its own.
    gone, more = sorted(days)[5], sorted(days)[9]
    other = trips.where(f"date(pickup_datetime) != '{gone}'").replace({rows[[d for d, _ in rows].index(more)][1] or "": "NEW"}, subset=["Affiliated_base_number"]) \
        .where(f"date(pickup_datetime) = '{more}'").unionByName(trips.where(f"date(pickup_datetime) not in ('{gone}', '{more}')"))
    assert {r.pickup_date for r in summaries.update_base_summaries(other, path).collect()} <= {gone, more}
    summaries.update_base_summaries(other, f"{scratch_dir}/new")
    answers = [sorted(summaries.bases_in_ranges(summaries.read_base_summaries(spark, p), [*ranges, (gone, gone)]).collect())
               for p in (path, f"{scratch_dir}/new")]
    assert answers[0] == answers[1] and (gone, gone, 0, 0) in [tuple(r) for r in answers[0]]
