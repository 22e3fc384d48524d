"""Publishable trip counts against SQL and a made-up case for every level."""

from __future__ import annotations

import datetime as dt

import pytest

from ridegrid.plans import publishing
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_counts_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(publishing.publishable_trip_counts(spark, folder), folder, publishing.PUBLISHABLE_TRIP_COUNTS_SQL)


def test_each_trip_is_published_at_the_finest_level_that_hides_it(spark):
    """Made-up trips in groups of two; one is delivered twice, one is left over."""
    zones = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "Y")], "LocationID int, Zone string, Borough string")
    moment = lambda t: t and dt.datetime.strptime(f"2019-05-{t}", "%Y-%m-%d %H:%M")
    rows = [("01 08:00", 1, 1), ("01 08:59", 1, 1), ("01 09:00", 1, 1), ("01 10:00", 1, 1), ("01 11:00", 1, 2), ("01 11:00", 2, 1),
            ("02 08:00", 1, 3), ("02 08:00", 1, 3), ("03 08:00", 2, 3), ("04 08:00", 3, 3), (None, 9, None), (None, None, None)]
    trips = spark.createDataFrame([(moment(t), p, d) for t, p, d in rows], "pickup_datetime timestamp_ntz, PUlocationID int, DOlocationID int")
    day = lambda n, hour=0: dt.datetime(2019, 5, n, hour)
    assert {tuple(r) for r in publishing.counts_of_at_least(trips, zones, 2).collect()} == {
        (1, day(1, 8), "A", "A", 2), (2, day(1), "A", "A", 2), (3, day(1), "X", "X", 2), (4, day(1), "X", "Y", 2), (1, None, None, None, 2)}


def test_names_decide_which_trips_belong_together(spark):
    """Made-up zones: ids 1 and 2 share a name in two boroughs, 3 has no names, 4 is listed twice with two names; 9 is unknown."""
    zones = spark.createDataFrame([(1, "A", "X"), (2, "A", "Y"), (3, None, None), (4, "B", "X"), (4, "X", "Y")],
                                  "LocationID int, Zone string, Borough string")
    moment = lambda t: dt.datetime.strptime(f"2019-05-{t}", "%Y-%m-%d %H:%M")
    rows = [("01 08:00", 1, 1), ("01 08:01", 2, 2), ("02 08:00", 3, 9), ("02 09:00", None, 3), ("03 08:00", 1, 1), ("04 08:00", 2, 2),
            ("05 08:00", 1, 1), ("06 08:00", 4, 1), ("06 08:01", 4, 1)]
    trips = spark.createDataFrame([(moment(t), p, d) for t, p, d in rows], "pickup_datetime timestamp_ntz, PUlocationID long, DOlocationID long")
    day = lambda n, hour=0: dt.datetime(2019, 5, n, hour)
    assert sorted(map(str, map(tuple, publishing.counts_of_at_least(trips, zones, 2).collect()))) == sorted(map(str, [
        (1, day(1, 8), "A", "A", 2), (2, day(2), None, None, 2), (4, day(1), "X", "X", 2), (1, day(6, 8), "B", "A", 2), (1, day(6, 8), "X", "A", 2)]))
