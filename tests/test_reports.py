"""Every report against the SQL that states its answer, on small and odd tables."""

from __future__ import annotations

import pytest

from ridegrid.plans import fares, quality, trip_reports, zone_reports
from tests.compare import assert_same

CASES = [
    (trip_reports.same_day_trips, trip_reports.SAME_DAY_TRIPS_SQL, False),
    (trip_reports.same_day_trips_by_day, trip_reports.SAME_DAY_TRIPS_BY_DAY_SQL, False),
    (trip_reports.longest_distance_by_day, trip_reports.LONGEST_DISTANCE_BY_DAY_SQL, True),
    (trip_reports.longest_distance_day, trip_reports.LONGEST_DISTANCE_DAY_SQL, True),
    (trip_reports.passenger_counts, trip_reports.PASSENGER_COUNTS_SQL, False),
    (trip_reports.passenger_count_by_day, trip_reports.PASSENGER_COUNT_BY_DAY_SQL, False),
    (trip_reports.recorded_pickups, trip_reports.RECORDED_PICKUPS_SQL, False),
    (trip_reports.unlocated_trips, trip_reports.UNLOCATED_TRIPS_SQL, False),
    (trip_reports.active_bases, trip_reports.ACTIVE_BASES_SQL, False),
    (trip_reports.pickups_on_day, trip_reports.PICKUPS_ON_DAY_SQL, False),
    (trip_reports.pickups_by_day, trip_reports.PICKUPS_BY_DAY_SQL, False),
    (trip_reports.longest_duration_by_day, trip_reports.LONGEST_DURATION_BY_DAY_SQL, True),
    (zone_reports.busiest_pickup_zone, zone_reports.BUSIEST_PICKUP_ZONE_SQL, True),
    (zone_reports.daily_pickups_by_zone, zone_reports.DAILY_PICKUPS_BY_ZONE_SQL, False),
    (zone_reports.busiest_zone_per_day, zone_reports.BUSIEST_ZONE_PER_DAY_SQL, False),
    (zone_reports.pickups_by_borough_month, zone_reports.PICKUPS_BY_BOROUGH_MONTH_SQL, False),
    (zone_reports.base_share_by_zone, zone_reports.BASE_SHARE_BY_ZONE_SQL, False),
    (zone_reports.zone_pair_counts, zone_reports.ZONE_PAIR_COUNTS_SQL, False),
    (zone_reports.top_tip_dropoff_zone, zone_reports.TOP_TIP_DROPOFF_ZONE_SQL, True),
    (zone_reports.top_tip_dropoff_zone_all, zone_reports.TOP_TIP_DROPOFF_ZONE_ALL_SQL, False),
    (zone_reports.busiest_pickup_zone_all_services, zone_reports.BUSIEST_PICKUP_ZONE_ALL_SERVICES_SQL, False),
    (quality.shared_rides_by_month, quality.SHARED_RIDES_BY_MONTH_SQL, False),
    (quality.unlocated_trips_by_month, quality.UNLOCATED_TRIPS_BY_MONTH_SQL, False),
    (quality.null_profile_by_month, quality.NULL_PROFILE_BY_MONTH_SQL, False),
    (quality.base_affiliation_summary, quality.BASE_AFFILIATION_SUMMARY_SQL, False),
    (quality.base_trips_by_day, quality.BASE_TRIPS_BY_DAY_SQL, False),
    (quality.base_active_day_runs, quality.BASE_ACTIVE_DAY_RUNS_SQL, False),
    (quality.base_code_variants, quality.BASE_CODE_VARIANTS_SQL, False),
    (quality.active_base_counts_by_month, quality.ACTIVE_BASE_COUNTS_BY_MONTH_SQL, False),
    (quality.trips_by_service_month, quality.TRIPS_BY_SERVICE_MONTH_SQL, False),
    (quality.negative_amount_rows, quality.NEGATIVE_AMOUNT_ROWS_SQL, False),
    (quality.rows_outside_file_month, quality.ROWS_OUTSIDE_FILE_MONTH_SQL, False),
    (quality.invalid_duration_trips, quality.INVALID_DURATION_TRIPS_SQL, False),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL, False),
    (quality.unmatched_location_ids, quality.UNMATCHED_LOCATION_IDS_SQL, False),
    (quality.canonical_trips, quality.CANONICAL_TRIPS_SQL, False),
    (quality.fill_missing_passengers, quality.FILL_MISSING_PASSENGERS_SQL, False),
    (fares.hourly_pickups_by_service, fares.HOURLY_PICKUPS_BY_SERVICE_SQL, False),
    (fares.tip_rate_by_payment_type, fares.TIP_RATE_BY_PAYMENT_TYPE_SQL, False),
    (fares.implausible_speed_trips, fares.IMPLAUSIBLE_SPEED_TRIPS_SQL, False),
    (fares.revenue_by_borough_month, fares.REVENUE_BY_BOROUGH_MONTH_SQL, False),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_fare_per_mile_within_rank_error(spark, small_dir):
    import math
    from tests.compare import sql_rows
    rows = sql_rows(small_dir, """
        SELECT z.Zone, year(ts), month(ts), fare_amount / trip_distance FROM (
          SELECT tpep_pickup_datetime AS ts, PULocationID AS id, fare_amount, total_amount, trip_distance FROM yellow_trips
          UNION ALL SELECT lpep_pickup_datetime, PULocationID, fare_amount, total_amount, trip_distance FROM green_trips) t
        JOIN taxi_zones z ON t.id = z.LocationID
        WHERE fare_amount > 0 AND total_amount >= 0 AND trip_distance > 0 AND ts IS NOT NULL""")
    groups = {}
    for zone, y, m, v in rows:
        groups.setdefault((zone, y, m), []).append(v)
    got = fares.fare_per_mile_by_zone(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.zone, r.year, r.month)])
        assert r.n_trips == len(vals)
        target = math.ceil(0.5 * len(vals))
        ranks = [i + 1 for i, x in enumerate(vals) if abs(x - r.median_fare_per_mile) < 1e-9]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


@pytest.fixture(params=["small_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_zone_pair_duration_quantiles_within_rank_error(spark, any_dir):
    import math
    import pyarrow.parquet as pq
    from ridegrid.sources import tables
    names = {r["LocationID"]: r["Zone"]
             for r in pq.read_table(tables.table_path(any_dir, "taxi_zones"), columns=["LocationID", "Zone"]).to_pylist()}
    cols = ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    per_pair = {}
    for r in pq.read_table(tables.table_path(any_dir, "yellow_trips"), columns=cols).to_pylist():
        a, b = r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]
        if a is None or b is None or r["PULocationID"] not in names or r["DOLocationID"] not in names:
            continue
        secs = int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds())
        if secs >= 0:
            per_pair.setdefault((names[r["PULocationID"]], names[r["DOLocationID"]]), []).append(secs)
    got = zone_reports.zone_pair_duration_quantiles(spark, any_dir).collect()
    assert {(r.pickup_zone, r.dropoff_zone) for r in got} == set(per_pair)
    assert len(got) == len(per_pair)
    for r in got:
        vals = sorted(per_pair[(r.pickup_zone, r.dropoff_zone)])
        n = len(vals)
        assert r.n_trips == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1, (r, q)


def test_active_day_runs_split_at_gaps(spark):
    import datetime as dt
    from ridegrid.plans import quality
    # Made-up trips: B1 active on the 1st-3rd and 5th-6th (two trips on the
    # 2nd), a trip without a pickup time, and a lower-case spelling of B1 that
    # stays its own base.
    def t(day, hour=9):
        return dt.datetime(2019, 3, day, hour)
    rows = [("B1", t(1)), ("B1", t(2)), ("B1", t(2, 23)), ("B1", t(3)), ("B1", t(5)), ("B1", t(6)),
            ("B1", None), ("b1", t(4)), ("B2", t(31))]
    df = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime timestamp_ntz")
    got = {tuple(r) for r in quality.active_day_runs(df).collect()}
    d = dt.date
    assert got == {("B1", d(2019, 3, 1), d(2019, 3, 3), 3, 4), ("B1", d(2019, 3, 5), d(2019, 3, 6), 2, 2),
                   ("b1", d(2019, 3, 4), d(2019, 3, 4), 1, 1), ("B2", d(2019, 3, 31), d(2019, 3, 31), 1, 1)}


def test_repeated_rows_with_nulls_and_moved_values(spark):
    """Made-up rows: nulls count as equal, and values that moved to another column as different."""
    rows = [(1, None), (1, None), (None, 1), (None, None), (None, None), (None, None), (2, 3)]
    got = quality.repeated_rows(spark.createDataFrame(rows, "a int, b int")).collect()
    assert {tuple(r) for r in got} == {(1, None, 2), (None, None, 3)} and len(got) == 2
