"""Source-quality audits over the trip tables.

Most audits group by the month a row's file was exported for (read from
``source_file``), because that is the unit a reload or a fix replaces. Every
audit is a single aggregation pass with conditional counts; where several
tables feed one audit, each table is reduced on its own and only the small
results are unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import dates
from ridegrid.operators import zones as zone_ops
from ridegrid.operators.joins import sized_broadcast
from ridegrid.session import run_folder
from ridegrid.sources import tables

# Per service: table, pickup column, dropoff column, pickup id, dropoff id.
SERVICES = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "green": ("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "fhv": ("fhv_trips", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID"),
}
FHV_TRIP_COLUMNS = ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
                    "DOlocationID", "SR_Flag", "Affiliated_base_number"]


def money_sum(c: Column) -> Column:
    """Exact sum of amounts that carry at most two decimals, returned as a double.

    Summing doubles depends on the order rows arrive in; cents summed as
    decimals do not, so every run and every engine gets the same total.
    """
    return F.sum(c.cast("decimal(12,2)")).cast("double")


def file_month_keys() -> list[Column]:
    return [dates.file_year("source_file").alias("year"), dates.file_month("source_file").alias("month")]


def per_service(spark: SparkSession, folder: str, services, build) -> DataFrame:
    """Union of ``build(service, table, pickup, dropoff, pu, do)`` over ``services``."""
    out = None
    for s in services:
        name, pu_ts, do_ts, pu, do = SERVICES[s]
        part = build(s, tables.read_table(spark, folder, name), pu_ts, do_ts, pu, do)
        out = part if out is None else out.unionByName(part)
    return out


# --- for-hire file months --------------------------------------------------

def shared_rides_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per for-hire file month, trips and trips flagged as shared rides."""
    return tables.fhv_trips(spark, folder).groupBy(*file_month_keys()).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("SR_Flag") == 1).alias("n_shared"))


FILE_YEAR_SQL = "CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER)"
FILE_MONTH_SQL = "CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER)"

SHARED_RIDES_BY_MONTH_SQL = f"""
SELECT {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, count(*) AS n_trips,
       count(*) FILTER (WHERE SR_Flag = 1) AS n_shared
FROM fhv_trips GROUP BY 1, 2
"""


def unlocated_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per for-hire file month, rows and rows with neither pickup nor dropoff location."""
    return tables.fhv_trips(spark, folder).groupBy(*file_month_keys()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()).alias("n_unlocated"))


UNLOCATED_TRIPS_BY_MONTH_SQL = f"""
SELECT {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE PUlocationID IS NULL AND DOlocationID IS NULL) AS n_unlocated
FROM fhv_trips GROUP BY 1, 2
"""


def null_profile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per for-hire file month, rows and nulls in each trip column."""
    return tables.fhv_trips(spark, folder).groupBy(*file_month_keys()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FHV_TRIP_COLUMNS])


NULL_PROFILE_BY_MONTH_SQL = f"""
SELECT {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, count(*) AS n_rows,
""" + ",\n".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in FHV_TRIP_COLUMNS) + """
FROM fhv_trips GROUP BY 1, 2
"""


# --- bases -----------------------------------------------------------------

def base_affiliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dispatching base as stored: trips affiliated to itself, to another base, or to none."""
    f = tables.fhv_trips(spark, folder)
    aff, disp = F.col("Affiliated_base_number"), F.col("dispatching_base_num")
    out = f.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(aff == disp).alias("n_same"),
        F.count_if(aff.isNull()).alias("n_missing"))
    return out.select("dispatching_base_num", "n_trips", "n_same",
                      (F.col("n_trips") - F.col("n_same") - F.col("n_missing")).alias("n_other"),
                      "n_missing")


BASE_AFFILIATION_SUMMARY_SQL = """
SELECT dispatching_base_num, count(*) AS n_trips,
       count(*) FILTER (WHERE Affiliated_base_number = dispatching_base_num) AS n_same,
       count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL
                          AND Affiliated_base_number <> dispatching_base_num) AS n_other,
       count(*) FILTER (WHERE Affiliated_base_number IS NULL) AS n_missing
FROM fhv_trips GROUP BY 1
"""


def base_trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips and unlocated trips per dispatching base (as stored) and pickup date."""
    f = tables.fhv_trips(spark, folder).where(F.col("pickup_datetime").isNotNull())
    return f.groupBy("dispatching_base_num", dates.calendar_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()).alias("n_unlocated"))


BASE_TRIPS_BY_DAY_SQL = """
SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       count(*) FILTER (WHERE PUlocationID IS NULL AND DOlocationID IS NULL) AS n_unlocated
FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

def active_day_runs(trips: DataFrame) -> DataFrame:
    """Per dispatching base (as stored), every run of consecutive pickup dates
    with at least one trip: its first and last date, its number of dates and
    its trips. Trips without a pickup time are left out.

    Trips are first reduced to one row per (base, date), combined map-side, so
    the window that numbers a base's dates holds at most one row per calendar
    date however many trips the base has. A date minus its rank within the
    base is the same for every date of one run, which names the run.
    """
    f = trips.where(F.col("pickup_datetime").isNotNull())
    per_day = f.groupBy("dispatching_base_num", dates.calendar_date("pickup_datetime").alias("day")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    rank = F.row_number().over(Window.partitionBy("dispatching_base_num").orderBy("day"))
    runs = per_day.withColumn("__run", F.date_sub("day", rank.cast("int")))
    return runs.groupBy("dispatching_base_num", "__run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"), F.sum("__n").alias("n_trips")).drop("__run")


def base_active_day_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive active pickup dates per for-hire dispatching base."""
    return active_day_runs(tables.fhv_trips(spark, folder))


BASE_ACTIVE_DAY_RUNS_SQL = """
WITH d AS (
  SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS day, count(*) AS n
  FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY dispatching_base_num ORDER BY day) AS INTEGER) AS run
  FROM d)
SELECT dispatching_base_num, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, sum(n) AS n_trips
FROM r GROUP BY dispatching_base_num, run
"""


ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def canonical_base_code(c: Column) -> Column:
    """Base code with surrounding spaces removed and ASCII letters upper-cased."""
    return F.translate(F.trim(c), ASCII_LOWER, ASCII_UPPER)


def base_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Base codes stored in more than one spelling (case or surrounding spaces)."""
    per_code = tables.fhv_trips(spark, folder).groupBy(F.col("dispatching_base_num").alias("stored_code")) \
        .agg(F.count(F.lit(1)).alias("n_trips")) \
        .withColumn("canonical_code", canonical_base_code(F.col("stored_code")))
    # After the first aggregate a row is one stored spelling; a canonical code
    # has only a handful of them, so counting them is a small window.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical_code"))
    return per_code.withColumn("__spellings", spellings).where(F.col("__spellings") > 1) \
        .select("canonical_code", "stored_code", "n_trips")


BASE_CODE_VARIANTS_SQL = """
WITH c AS (
  SELECT upper(trim(dispatching_base_num, ' ')) AS canonical_code, dispatching_base_num AS stored_code,
         count(*) AS n_trips
  FROM fhv_trips GROUP BY 1, 2)
SELECT * FROM c WHERE canonical_code IN (
  SELECT canonical_code FROM c GROUP BY 1 HAVING count(*) > 1)
"""


def active_base_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup month, the exact number of distinct affiliated bases and the trips.

    Rows are first reduced per (month, base), which also gives the trip counts;
    a hot base is combined map-side before it is shuffled.
    """
    f = tables.fhv_trips(spark, folder).where(F.col("pickup_datetime").isNotNull())
    per_base = f.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
                         "Affiliated_base_number").agg(F.count(F.lit(1)).alias("__n"))
    return per_base.groupBy("year", "month").agg(
        F.count("Affiliated_base_number").alias("n_bases"), F.sum("__n").alias("n_trips"))


ACTIVE_BASE_COUNTS_BY_MONTH_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(DISTINCT Affiliated_base_number) AS n_bases, count(*) AS n_trips
FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def approx_active_base_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per pickup month, trips and an estimate of the distinct affiliated bases.

    The estimate is a HyperLogLog++ sketch merged across tasks, so its memory
    stays fixed however many rows or bases a month holds. ``rsd`` is the
    sketch's relative standard deviation.
    """
    f = tables.fhv_trips(spark, folder).where(F.col("pickup_datetime").isNotNull())
    return f.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.approx_count_distinct("Affiliated_base_number", rsd).alias("est_bases"))


def approx_duration_quantiles_by_day(spark: SparkSession, folder: str,
                                     accuracy: int = 1000) -> DataFrame:
    """Per pickup date, trips with both times and their median and 99th-percentile
    duration in whole seconds, from a mergeable quantile sketch (rank error
    1/accuracy: 0.1% by default, ten times inside a 1% bound, with sketches small
    enough to merge cheaply across many tasks)."""
    f = tables.fhv_trips(spark, folder) \
        .where(F.col("pickup_datetime").isNotNull() & F.col("dropOff_datetime").isNotNull())
    secs = dates.duration_seconds("pickup_datetime", "dropOff_datetime")
    q = f.groupBy(dates.calendar_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx(secs, [0.5, 0.99], accuracy).alias("__q"))
    return q.select("pickup_date", "n_trips", F.col("__q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("__q")[1].cast("bigint").alias("p99_seconds"))


# --- all services ----------------------------------------------------------

def _service_month(s, t, pu_ts, do_ts, pu, do):
    return t.groupBy(F.lit(s).alias("service"), *file_month_keys())


def trips_by_service_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service and pickup year and month (not the file's month)."""
    def build(s, t, pu_ts, do_ts, pu, do):
        return t.where(F.col(pu_ts).isNotNull()).groupBy(
            F.lit(s).alias("service"), F.year(pu_ts).alias("year"), F.month(pu_ts).alias("month")) \
            .agg(F.count(F.lit(1)).alias("n_trips"))
    return per_service(spark, folder, ("yellow", "green", "fhv"), build)


TRIPS_BY_SERVICE_MONTH_SQL = """
SELECT service, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_trips
FROM (SELECT 'yellow' AS service, tpep_pickup_datetime AS ts FROM yellow_trips
      UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
      UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def negative_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and file month, rows with a negative total (refunds) and their sum."""
    def build(s, t, pu_ts, do_ts, pu, do):
        neg = F.col("total_amount") < 0
        return _service_month(s, t, pu_ts, do_ts, pu, do).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(neg).alias("n_negative"),
            F.coalesce(money_sum(F.when(neg, F.col("total_amount"))), F.lit(0.0)).alias("negative_total"))
    return per_service(spark, folder, ("yellow", "green"), build)


NEGATIVE_AMOUNT_ROWS_SQL = f"""
SELECT service, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE total_amount < 0) AS n_negative,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(12,2))) FILTER (WHERE total_amount < 0) AS DOUBLE), 0.0)
         AS negative_total
FROM (SELECT 'yellow' AS service, source_file, total_amount FROM yellow_trips
      UNION ALL SELECT 'green', source_file, total_amount FROM green_trips)
GROUP BY 1, 2, 3
"""


def rows_outside_file_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and file month, rows whose pickup falls before or after that month."""
    def build(s, t, pu_ts, do_ts, pu, do):
        y, m = dates.file_year("source_file"), dates.file_month("source_file")
        start = dates.month_start(y, m)
        nxt = F.add_months(F.make_date(y, m, F.lit(1)), 1)
        end = dates.month_start(F.year(nxt), F.month(nxt))
        ts = F.col(pu_ts)
        return _service_month(s, t, pu_ts, do_ts, pu, do).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(ts.isNull()).alias("n_null_pickup"),
            F.count_if(ts < start).alias("n_before"), F.count_if(ts >= end).alias("n_after"))
    return per_service(spark, folder, ("yellow", "green", "fhv"), build)


ROWS_OUTSIDE_FILE_MONTH_SQL = f"""
WITH t AS (
  SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS ts FROM yellow_trips
  UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips),
m AS (SELECT service, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, ts FROM t)
SELECT service, year, month, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_null_pickup,
       count(*) FILTER (WHERE ts < make_timestamp(year, month, 1, 0, 0, 0)) AS n_before,
       count(*) FILTER (WHERE ts >= make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS n_after
FROM m GROUP BY 1, 2, 3
"""


def invalid_duration_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and file month: missing times, dropoffs before pickups, zero-length
    and over-a-day trips."""
    def build(s, t, pu_ts, do_ts, pu, do):
        a, b = F.col(pu_ts), F.col(do_ts)
        both = a.isNotNull() & b.isNotNull()
        over_day = b > a + F.expr("INTERVAL 86400 SECONDS")
        return _service_month(s, t, pu_ts, do_ts, pu, do).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(~both).alias("n_missing_time"),
            F.count_if(both & (b < a)).alias("n_negative"), F.count_if(both & (b == a)).alias("n_zero"),
            F.count_if(both & over_day).alias("n_over_day"))
    return per_service(spark, folder, ("yellow", "green", "fhv"), build)


INVALID_DURATION_TRIPS_SQL = f"""
WITH t AS (
  SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
  UNION ALL SELECT 'green', source_file, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT 'fhv', source_file, pickup_datetime, dropOff_datetime FROM fhv_trips)
SELECT service, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE a IS NULL OR b IS NULL) AS n_missing_time,
       count(*) FILTER (WHERE b < a) AS n_negative,
       count(*) FILTER (WHERE b = a) AS n_zero,
       count(*) FILTER (WHERE b > a + INTERVAL 86400 SECOND) AS n_over_day
FROM t GROUP BY 1, 2, 3
"""


# Hashes (8 bytes each) of repeated rows that may be broadcast: 16 MB at most.
MAX_BROADCAST_HASHES = 2_000_000


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Each different row that occurs more than once, with ``n_copies``; null equals null.

    Rows are first counted by a 64-bit hash, so that only those whose hash repeats are shuffled and compared whole.
    """
    digest = F.xxhash64(*rows.columns)
    twice = rows.groupBy(digest.alias("__hash")).count().where("count > 1").select("__hash").checkpoint()
    return (rows.join(sized_broadcast(twice, MAX_BROADCAST_HASHES), digest == F.col("__hash"), "left_semi")
            .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1"))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and file month: rows, distinct rows, extra copies, and rows repeated."""
    def build(s, t, pu_ts, do_ts, pu, do):
        none = F.lit(0).cast("bigint")
        counted = t.groupBy(*file_month_keys()).agg(F.count(F.lit(1)).alias("n_rows"), none.alias("n_extra"), none.alias("n_repeated"))
        copies = repeated_rows(t).groupBy(*file_month_keys()).agg(
            none.alias("n_rows"), F.sum(F.col("n_copies") - 1).alias("n_extra"), F.count(F.lit(1)).alias("n_repeated"))
        return counted.union(copies).groupBy(F.lit(s).alias("service"), "year", "month").agg(
            *[F.sum(c).alias(c) for c in ("n_rows", "n_extra", "n_repeated")])
    return per_service(spark, folder, ("yellow", "green", "fhv"), build).select(
        "service", "year", "month", "n_rows", (F.col("n_rows") - F.col("n_extra")).alias("n_distinct"), "n_extra", "n_repeated")


DUPLICATE_ROWS_REPORT_SQL = f"""
WITH c AS (
  SELECT 'yellow' AS service, source_file, c FROM (SELECT *, count(*) AS c FROM yellow_trips GROUP BY ALL)
  UNION ALL SELECT 'green', source_file, c FROM (SELECT *, count(*) AS c FROM green_trips GROUP BY ALL)
  UNION ALL SELECT 'fhv', source_file, c FROM (SELECT *, count(*) AS c FROM fhv_trips GROUP BY ALL))
SELECT service, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month, sum(c) AS n_rows,
       count(*) AS n_distinct, sum(c) - count(*) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_repeated
FROM c GROUP BY 1, 2, 3
"""


def unmatched_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids used by trips that the zone table does not know, with their counts."""
    zones = tables.taxi_zones(spark, folder)

    def build(s, t, pu_ts, do_ts, pu, do):
        # Both ends of a trip in one pass over the table: two (end, id) pairs per row.
        ends = F.explode(F.array(F.struct(F.lit("pickup").alias("trip_end"), F.col(pu).alias("location_id")),
                                 F.struct(F.lit("dropoff").alias("trip_end"), F.col(do).alias("location_id"))))
        per_id = t.select(ends.alias("e")).groupBy("e.trip_end", "e.location_id") \
            .agg(F.count(F.lit(1)).alias("n_trips"))
        return zone_ops.unknown_ids(per_id, zones, "location_id") \
            .select(F.lit(s).alias("service"), "trip_end", "location_id", "n_trips")
    return per_service(spark, folder, ("yellow", "green", "fhv"), build)


UNMATCHED_LOCATION_IDS_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, 'pickup' AS trip_end, PULocationID AS id FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips
  UNION ALL SELECT 'fhv', 'pickup', PUlocationID FROM fhv_trips
  UNION ALL SELECT 'fhv', 'dropoff', DOlocationID FROM fhv_trips)
SELECT service, trip_end, id AS location_id, count(*) AS n_trips FROM t
WHERE id IS NOT NULL AND id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3
"""


def canonical_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow, green and for-hire trips in one table under common column names."""
    def build(s, t, pu_ts, do_ts, pu, do):
        return t.select(F.lit(s).alias("service"), F.col(pu_ts).alias("pickup_ts"),
                        F.col(do_ts).alias("dropoff_ts"), F.col(pu).cast("bigint").alias("pu_location_id"),
                        F.col(do).cast("bigint").alias("do_location_id"), "source_file")
    return per_service(spark, folder, ("yellow", "green", "fhv"), build)


CANONICAL_TRIPS_SQL = """
SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, source_file FROM yellow_trips
UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, source_file
FROM green_trips
UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, source_file FROM fhv_trips
"""


def fill_passenger_count(yellow: DataFrame) -> DataFrame:
    """Missing passenger counts become 0; every other value is left as it is."""
    return yellow.fillna({"passenger_count": 0})


def passenger_fill_report(yellow: DataFrame) -> DataFrame:
    """Rows with a null passenger count before and after the fill, in one pass."""
    filled = F.coalesce(F.col("passenger_count"), F.lit(0))
    return yellow.agg(F.count_if(F.col("passenger_count").isNull()).alias("null_before"),
                      F.count_if(filled.isNull()).alias("null_after"))


def write_filled_passengers(yellow: DataFrame, path: str) -> dict[str, int]:
    """Write yellow trips with missing passenger counts set to 0 to ``path`` and
    return the null counts seen before and after the fill.

    Both counts are observed while the rows stream through the write, so the
    table is read once.
    """
    before, after = Observation("passengers_before"), Observation("passengers_after")
    counted = yellow.observe(before, F.count_if(F.col("passenger_count").isNull()).alias("n"))
    filled = fill_passenger_count(counted).observe(after, F.count_if(F.col("passenger_count").isNull()).alias("n"))
    filled.write.mode("overwrite").parquet(path)
    return {"null_before": before.get["n"], "null_after": after.get["n"]}


def fill_missing_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips with missing passenger counts set to 0, written and read back; the null
    counts before and after the fill are written beside them, as ``null_counts``."""
    out = run_folder(spark, "passengers")
    counts = write_filled_passengers(tables.yellow_trips(spark, folder), f"{out}/trips")
    spark.range(1).select(*[F.lit(n).cast("bigint").alias(k) for k, n in counts.items()]) \
        .write.parquet(f"{out}/null_counts")
    return spark.read.parquet(f"{out}/trips")


FILL_MISSING_PASSENGERS_SQL = """
SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count) FROM yellow_trips
"""


# Canonical column names of a trip, per service layout.
CANONICAL_NAMES = {
    "yellow": {"tpep_pickup_datetime": "pickup_ts", "tpep_dropoff_datetime": "dropoff_ts",
               "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"},
    "green": {"lpep_pickup_datetime": "pickup_ts", "lpep_dropoff_datetime": "dropoff_ts",
              "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"},
    "fhv": {"pickup_datetime": "pickup_ts", "dropOff_datetime": "dropoff_ts",
            "PUlocationID": "pu_location_id", "DOlocationID": "do_location_id"},
    "fhvhv": {"pickup_datetime": "pickup_ts", "dropoff_datetime": "dropoff_ts",
              "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"},
}


def clean_trips(trips: DataFrame, layout: str) -> DataFrame:
    """Give a layout's trip times and locations their canonical names, typing the
    times as timestamps without zone when they arrive as text; every row and
    every other column is kept."""
    names = CANONICAL_NAMES[layout]
    out = trips.withColumnsRenamed(names)
    fix = {c: F.to_timestamp_ntz(F.col(c)) if dict(out.dtypes)[c] == "string" else F.col(c).cast("timestamp_ntz")
           for c in ("pickup_ts", "dropoff_ts")}
    return out.withColumns(fix)
