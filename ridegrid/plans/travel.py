"""How long rides take between zones, also where few or none went directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import dates
from ridegrid.operators.joins import sized_broadcast
from ridegrid.operators.zones import MAX_BROADCAST_ZONES
from ridegrid.plans.quality import per_service
from ridegrid.sources import tables

PAIR = ["from_location_id", "to_location_id"]


def pair_times(rides: DataFrame) -> DataFrame:
    """Per pair of locations, its ``n_trips`` and their middle duration, ``seconds`` (the lower of two).

    Rides are counted per pair and duration before they are shuffled, so a busy pair moves at most one
    row per task for each different duration.
    """
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)")
    return rides.groupBy(*PAIR).agg(middle.cast("bigint").alias("seconds"), F.count(F.lit(1)).alias("n_trips"))


def shortest_times(legs: DataFrame) -> DataFrame:
    """The smallest total ``seconds`` over all chains of ``legs``, for each pair of different locations that
    they connect.

    Every turn joins chains end to start, which doubles the number of legs that chains may have, and keeps
    the fastest of each pair; it ends when no pair has become faster. Only chains with a part that changed
    in the turn before are tried. The tables grow with the zones, not with the rides.
    """
    known = legs.select(*PAIR, "seconds", F.lit(True).alias("changed")).checkpoint()
    while known.where("changed").limit(1).count():
        first = known.select("from_location_id", F.col("to_location_id").alias("via"), F.col("seconds").alias("s1"), F.col("changed").alias("c1"))
        second = known.select(F.col("from_location_id").alias("via"), "to_location_id", F.col("seconds").alias("s2"), F.col("changed").alias("c2"))
        chained = (first.join(second, "via").where("(c1 or c2) and from_location_id != to_location_id")
                   .select(*PAIR, (F.col("s1") + F.col("s2")).alias("seconds"), F.lit(None).cast("bigint").alias("before")))
        known = (known.select(*PAIR, "seconds", F.col("seconds").alias("before")).union(chained)
                 .groupBy(*PAIR).agg(F.min("seconds").alias("seconds"), F.max("before").alias("before"))
                 .select(*PAIR, "seconds", (~F.col("seconds").eqNullSafe(F.col("before"))).alias("changed")).checkpoint())
    return known.drop("changed")


def travel_times_between_zones(spark: SparkSession, folder: str, min_trips: int = 5) -> DataFrame:
    """Expected travel time between any two zones, over yellow, green and for-hire rides.

    Pairs with at least ``min_trips`` rides are legs; other pairs, and those where a detour was faster, take the
    time of the fastest chain of legs. ``n_trips`` tells how many rides went directly. Rides within one location, from or
    to an unknown one, or that do not end after they start are left out.
    """
    zones = tables.taxi_zones(spark, folder).where("Borough is distinct from 'Unknown'").select(F.col("LocationID").cast("int").alias("id"))
    zones = sized_broadcast(zones, MAX_BROADCAST_ZONES)

    def build(s, t, pu_ts, do_ts, pu, do):
        return t.where((F.col(do_ts) > F.col(pu_ts)) & (F.col(pu) != F.col(do))).select(
            F.col(pu).alias("from_location_id"), F.col(do).alias("to_location_id"), dates.duration_seconds(pu_ts, do_ts).alias("seconds"))
    rides = per_service(spark, folder, ("yellow", "green", "fhv"), build)
    for end in PAIR:
        rides = rides.join(zones, F.col(end) == F.col("id"), "left_semi").withColumn(end, F.col(end).cast("int"))
    pairs = pair_times(rides).checkpoint()
    return (shortest_times(pairs.where(F.col("n_trips") >= min_trips)).join(pairs.drop("seconds"), PAIR, "left")
            .select(*PAIR, "seconds", F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips")))
