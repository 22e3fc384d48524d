"""Physical plan shapes: filters reach the scan, columns are pruned, trips are
reduced before the zone join, and the zone table is broadcast."""

from __future__ import annotations

from ridegrid.plans import publishing, quality, trip_reports, zone_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(trip_reports.pickups_on_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan


def test_zone_report_aggregates_before_broadcast_join(spark, small_dir):
    plan = plan_of(zone_reports.busiest_pickup_zone(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count(1)" in plan[join_at:], "trips are counted per id below the join"
    assert "ReadSchema: struct<PUlocationID:bigint>" in plan


def test_two_zone_joins_are_broadcast(spark, small_dir):
    plan = plan_of(zone_reports.top_tip_dropoff_zone_all(spark, small_dir))
    assert "BroadcastHashJoin [__pu" in plan and "BroadcastHashJoin [__do" in plan
    # The only other join pairs per-zone maxima with their groups: both sides are aggregates.
    for part in plan.split("SortMergeJoin")[1:]:
        assert "HashAggregate" in part


def test_partial_aggregation_before_every_shuffle(spark, small_dir):
    for job in (quality.base_affiliation_summary, quality.active_base_counts_by_month,
                trip_reports.longest_duration_by_day):
        plan = plan_of(job(spark, small_dir))
        for part in plan.split("Exchange hashpartitioning")[1:]:
            assert "HashAggregate" in part.split("\n")[1] or "partial_" in part.split("Exchange")[0]


def test_publishing_shuffles_whole_trips_once(spark, small_dir):
    """Whole rows move to drop repeats, then counts by hour, by day, by group and by month."""
    shuffles = [x for x in plan_of(publishing.publishable_trip_counts(spark, small_dir)).split("\n") if "Exchange hashpartitioning" in x]
    assert len(shuffles) == 5 and sum("dispatching_base_num" in x for x in shuffles) == 1
