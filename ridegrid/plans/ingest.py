"""Loading raw monthly trip files: checks, typing, quarantine and lake/table layout.

The raw files are read as landed lines ``(file_name, line_no, line)``. Every
job here is one distributed plan over those lines; per-file facts (the
header, the month in the name) travel as columns, and the header table, one
short row per file, is the only thing broadcast.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid import schemas, session
from ridegrid.functions import dates, parse
from ridegrid.operators.joins import sized_broadcast
from ridegrid.sinks import database, lake, topics as topic_sink, warehouse
from ridegrid.sources import csv_files, csv_lines, tables, text_files, topics as topic_source

LOG = logging.getLogger(__name__)


# --- checks ----------------------------------------------------------------

def check_headers(lines: DataFrame) -> DataFrame:
    """Per file: its layout, whether its header is the layout's own (``ok``), the
    same names in another order (``reordered``) or anything else (``mismatch``),
    and its number of data lines."""
    # Counting reads only the file name and line number columns; the header text
    # comes from a scan of line 1 rows, which Parquet statistics narrow down.
    counts = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("n_data_lines"))
    heads = csv_lines.headers(lines).select("file_name", "header")
    per_file = counts.join(heads, "file_name", "left")
    layout = dates.file_layout("file_name")
    expected = F.create_map(*[x for name in schemas.LAYOUTS for x in (F.lit(name), F.lit(schemas.header_text(name)))])
    want = expected[layout]
    got_fields, want_fields = F.split("header", ",", -1), F.split(want, ",", -1)
    status = (F.when(want.isNull() | F.col("header").isNull(), "mismatch")
              .when(F.col("header") == want, "ok")
              .when(F.array_sort(got_fields) == F.array_sort(want_fields), "reordered")
              .otherwise("mismatch"))
    return per_file.select("file_name", layout.alias("layout"), status.alias("status"), "n_data_lines")


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header status and data-line count of every raw trip file."""
    return check_headers(tables.csv_lines(spark, folder))


INFER_INTEGER = r"^[+-]?[0-9]+$"
INFER_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INFER_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per (file, header column): the type its non-empty values would be inferred
    as, their number, and whether that column's type differs between files.

    Fields are counted per (file, field position), combined map-side, so a busy
    file is reduced inside each task. Header names are attached afterwards to
    those few aggregated rows; the lines themselves never meet the headers.
    """
    cells = csv_lines.data_lines(lines).select("file_name", F.posexplode("fields").alias("pos", "value"))
    filled = F.col("value") != ""

    def misses(pattern: str) -> Column:
        return F.count_if(filled & ~F.col("value").rlike(pattern))
    counts = ["n_values", "__not_int", "__not_double", "__not_ts"]
    per_pos = cells.groupBy("file_name", "pos").agg(
        F.count_if(filled).alias("n_values"), misses(INFER_INTEGER).alias("__not_int"),
        misses(INFER_DOUBLE).alias("__not_double"), misses(INFER_TIMESTAMP).alias("__not_ts"))
    # Every header column gets a row, also one with no field on any line;
    # fields beyond the header have no name and drop out. A name listed twice
    # in one header pools the fields of both positions.
    names = csv_lines.headers(lines).select("file_name", F.posexplode("header_fields").alias("pos", "column_name"))
    per = names.join(per_pos, ["file_name", "pos"], "left").groupBy("file_name", "column_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    inferred = (F.when(F.col("n_values") == 0, "empty").when(F.col("__not_int") == 0, "bigint")
                .when(F.col("__not_double") == 0, "double").when(F.col("__not_ts") == 0, "timestamp")
                .otherwise("string"))
    per = per.select("file_name", "column_name", inferred.alias("inferred_type"), "n_values")
    # One row per (file, column) remains; a column's rows are one per file, so
    # comparing types across files is a window over a small, bounded group.
    kinds = F.size(F.collect_set("inferred_type").over(Window.partitionBy("column_name")))
    return per.select("file_name", "column_name", "inferred_type", "n_values", (kinds > 1).alias("drift"))


def schema_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every column of every raw for-hire file, with drift between months."""
    return infer_column_types(csv_lines.of_layout(tables.csv_lines(spark, folder), "fhv"))


# --- strict loads with quarantine --------------------------------------------

def check_for_hire(lines: DataFrame) -> DataFrame:
    """For-hire data lines typed by their header names, each with its outcome.

    A line fails, first reason first, on ``field_count`` (not as many fields as
    its header), ``bad_timestamp`` (a non-empty pickup or dropoff time that is
    not ``yyyy-MM-dd HH:mm:ss``) or ``bad_integer`` (a non-empty location that is
    not a sign and digits); ``reason`` holds the first failure and ``__ok`` is
    true for passing lines.
    """
    names = ["pickup_datetime", "dropoff_datetime", "PUlocationID", "DOlocationID"] + schemas.names(schemas.FHV_COLUMNS)
    data = csv_lines.with_headers(csv_lines.data_lines(lines), lines, names, ignore_case=True)
    f, h = F.col("fields"), F.col("header_fields")

    def named(name):
        return csv_lines.field_named(f, name, ignore_case=True)

    def bad_ts(name):
        v = named(name)
        return (v != "") & parse.timestamp_ntz(v).isNull()

    def bad_int(name):
        v = named(name)
        return (v != "") & ~v.rlike(parse.INTEGER_TEXT)
    reason = (F.when(F.size(f) != F.size(h), "field_count")
              .when(bad_ts("pickup_datetime") | bad_ts("dropoff_datetime"), "bad_timestamp")
              .when(bad_int("PUlocationID") | bad_int("DOlocationID"), "bad_integer"))
    checked = data.select("file_name", "line_no", "line", reason.alias("reason"),
                          *csv_lines.by_header(f, schemas.FHV_COLUMNS, ignore_case=True))
    return checked.withColumn("__ok", F.col("reason").isNull())


FHV_LOADED = schemas.names(schemas.FHV_COLUMNS)
QUARANTINE_LINE = ["file_name", "line_no", "reason", "line"]


def split_for_hire(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed for-hire rows and the quarantine, as two views of one check
    (nothing is written; see :func:`load_for_hire`)."""
    checked = check_for_hire(lines)
    loaded = checked.where("__ok").select(*FHV_LOADED, F.col("file_name").alias("source_file"))
    return loaded, checked.where(~F.col("__ok")).select(*QUARANTINE_LINE)


def load_for_hire(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Check and type for-hire lines in one pass, writing the loaded rows and the
    quarantine under ``path``; returns both read back."""
    ok, bad = lake.write_with_quarantine(check_for_hire(lines), path, "__ok")
    return (ok.select(*FHV_LOADED, F.col("file_name").alias("source_file")),
            bad.select(*QUARANTINE_LINE))


def quarantine_bad_rows(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load raw for-hire lines strictly and return the quarantine: every line that
    fails, with its reason. The passing lines are stored typed beside it."""
    lines = tables.csv_lines(spark, folder)
    fhv = csv_lines.of_layout(lines, "fhv").unionByName(csv_lines.of_layout(lines, "fhvhv"))
    path = path or session.run_folder(spark, "for_hire_load")
    return load_for_hire(fhv, path)[1]


def decode_yellow_lines(lines: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Strictly type yellow data lines as 18-field ride records.

    A line is rejected whole when it has other than 18 fields or any non-text
    field is empty or does not parse. Returns ``(records, quarantine)``; the
    quarantine keeps file name, line number and the line. With ``path``, both
    are written there in one pass and read back.
    """
    data = csv_lines.data_lines(lines)
    cols = csv_lines.by_position(F.col("fields"), schemas.YELLOW_RECORD, keep_empty_text=True)
    rec = data.select("file_name", "line_no", "line", F.size("fields").alias("__n"), *cols)
    checked = [F.col(name).isNotNull() for name, kind in schemas.YELLOW_RECORD if kind != "text"]
    ok = F.col("__n") == len(schemas.YELLOW_RECORD)
    for c in checked:
        ok = ok & c
    rec = rec.withColumn("__ok", F.coalesce(ok, F.lit(False))).drop("__n")
    if path is None:
        return (rec.where("__ok").select(*YELLOW_NAMES),
                rec.where(~F.col("__ok")).select("file_name", "line_no", "line"))
    good, bad = lake.write_with_quarantine(rec, path, "__ok")
    return good.select(*YELLOW_NAMES), bad.select("file_name", "line_no", "line")


YELLOW_NAMES = ["file_name", "line_no"] + schemas.names(schemas.YELLOW_RECORD)


def decode_rides_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Strictly type raw yellow lines as ride records, storing the records and a
    quarantine of rejected lines; returns the records."""
    path = path or session.run_folder(spark, "yellow_records")
    return decode_yellow_lines(csv_lines.of_layout(tables.csv_lines(spark, folder), "yellow"), path)[0]


# --- rides to topics ---------------------------------------------------------

def ride_key(fields: Column, index: int) -> Column:
    """Pickup-location key: the integer at ``index`` written plainly, else ``None``."""
    v = F.trim(parse.field(fields, index))
    m = r"^([+-]?)0*([0-9]+)$"
    digits = F.regexp_extract(v, m, 2)
    sign = F.when((F.regexp_extract(v, m, 1) == "-") & (digits != "0"), "-").otherwise("")
    return F.when(v.rlike(m), F.concat(sign, digits)).otherwise(F.lit("None"))


def ride_messages_of(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed ride messages ``(topic, key, value)`` from for-hire and green data lines, with the columns to ``keep``."""
    out = None
    for layout, topic in (("fhv", schemas.FHV_TOPIC), ("green", schemas.GREEN_TOPIC)):
        data = csv_lines.data_lines(csv_lines.of_layout(lines, layout))
        part = data.select(F.lit(topic).alias("topic"),
                           ride_key(F.col("fields"), schemas.KEY_FIELD[layout]).alias("key"),
                           parse.csv_join(F.col("fields")).alias("value"), *keep)
        out = part if out is None else out.unionByName(part)
    return out


def rides_to_topics(spark: SparkSession, folder: str, store: str | None = None,
                    kafka: dict[str, str] | None = None) -> DataFrame:
    """Publish raw for-hire and green lines as keyed ride messages and read them back.

    With ``kafka`` options the messages go to that cluster and the published
    messages are returned as sent. Otherwise ``store`` is the file-backed topic
    store to publish to (a fresh one under the session's checkpoint folder by
    default)."""
    msgs = ride_messages_of(tables.csv_lines(spark, folder))
    if kafka is not None:
        topic_sink.publish_kafka(msgs, kafka)
        return msgs
    store = store or session.run_folder(spark, "topics") + "/store"
    topic_sink.publish_files(msgs, store)
    back = topic_source.read_messages(spark, store, schemas.FEED_TOPICS)
    return back.select("topic", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"))


# --- lake loads ----------------------------------------------------------------

def typed_month_rows(lines: DataFrame, color: str) -> DataFrame:
    """Typed rows of one color's files, bound by header names, with the
    ``color``, ``year`` and ``month`` of the file they came from."""
    columns = schemas.LAYOUTS[color]
    data = csv_lines.with_headers(csv_lines.data_lines(lines), lines, schemas.names(columns))
    return data.select(*csv_lines.by_header(F.col("fields"), columns),
                       F.lit(color).alias("color"), dates.file_year("file_name").alias("year"),
                       dates.file_month("file_name").alias("month"))


def load_months_to_lake(lines: DataFrame, lake_path: str, color: str, year: int,
                        months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Clean the chosen months of ``color`` into the lake; returns rows written per month.

    The lake is partitioned by color, year and month, gzip-compressed; only the
    months written are replaced. A row's month is its file's, never its pickup's.
    """
    chosen = csv_lines.of_layout(lines, color, year, list(months))
    lake.write_partitioned(typed_month_rows(chosen, color), lake_path, ["color", "year", "month"])
    clear_empty_months(chosen, typed_month_rows(chosen, color), lake_path, color=color)
    return read_lake(lines.sparkSession, lake_path, color) \
        .where((F.col("year") == year) & F.col("month").isin(list(months))) \
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def clear_empty_months(lines: DataFrame, typed: DataFrame, lake_path: str, **fixed: str) -> None:
    """Clear the earlier rows of months whose files hold only a header: such a month writes no rows, so
    the write leaves its partition (``fixed`` values, ``year``, ``month``) as it was."""
    listed = lines.groupBy(dates.file_year("file_name").alias("year"), dates.file_month("file_name").alias("month")) \
        .agg(F.max(F.col("line_no") > 1).alias("filled"))
    for row in listed.where("not filled").collect():
        lake.empty_partition(typed, lake_path, {**fixed, "year": row.year, "month": row.month})


def read_lake(spark: SparkSession, lake_path: str, color: str) -> DataFrame:
    """One color's rows of the lake, with ``color``, ``year`` and ``month``; the colors
    have columns of their own, so each is read from its own folder. A color not loaded yet has no rows."""
    columns = schemas.names(schemas.LAYOUTS[color]) + ["color", "year", "month"]
    if not tables.path_exists(spark, f"{lake_path.rstrip('/')}/color={color}"):
        schema = csv_files.declared_schema(schemas.LAYOUTS[color]).add("color", "string").add("year", "integer").add("month", "integer")
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", lake_path).parquet(f"{lake_path.rstrip('/')}/color={color}").select(*columns)


def months_to_lake(spark: SparkSession, folder: str, color: str = "green", year: int = 2020,
                   months: Sequence[int] = tuple(range(1, 13)), lake_path: str | None = None) -> DataFrame:
    """Load raw monthly files into the lake and return the lake as read back."""
    lake_path = lake_path or session.run_folder(spark, "lake") + "/trips"
    report = load_months_to_lake(tables.csv_lines(spark, folder), lake_path, color, year, months)
    for row in report.orderBy("year", "month").collect():
        LOG.info("%s %d-%02d: %d rows written", color, row.year, row.month, row.n_rows)
    return read_lake(spark, lake_path, color)


def fhv_year_to_typed_lake(spark: SparkSession, folder: str, year: int = 2019,
                           root: str | None = None) -> DataFrame:
    """Convert a year of for-hire files to one fixed Parquet schema, expose the
    Parquet as an external table and copy it into a managed table.

    Every month is written with the same types (locations and shared-ride
    flag bigint, even in a month where they are all empty); a rerun replaces
    the months it covers. Returns the managed table's rows.
    """
    root = root or session.run_folder(spark, "fhv_year")
    lines = csv_lines.of_layout(tables.csv_lines(spark, folder), "fhv", year)
    data = csv_lines.with_headers(csv_lines.data_lines(lines), lines, schemas.names(schemas.FHV_COLUMNS))
    typed = data.select(*csv_lines.by_header(F.col("fields"), schemas.FHV_COLUMNS),
                        F.col("file_name").alias("source_file"),
                        dates.file_year("file_name").alias("year"), dates.file_month("file_name").alias("month"))
    lake_path = f"{root}/lake/fhv"
    lake.write_partitioned(typed, lake_path, ["year", "month"])
    clear_empty_months(lines, typed, lake_path)
    db = warehouse.create_database(spark, f"{root}/warehouse")
    ext = warehouse.external_table(spark, f"{db}.fhv_external", lake_path, "parquet")
    cols = schemas.names(schemas.FHV_COLUMNS) + ["source_file"]
    return warehouse.replace_table(ext.where(F.col("year") == year).select(*cols), f"{db}.fhv_trips")


def fhvhv_month_to_parquet(spark: SparkSession, folder: str, out_path: str | None = None,
                           n_files: int = 12) -> DataFrame:
    """Type the high-volume for-hire files by their declared layout into ``n_files``
    even Parquet files.

    The job fails before writing if any file's header names differ from the
    declared ones (case ignored)."""
    lines = csv_lines.of_layout(tables.csv_lines(spark, folder), "fhvhv")
    want = schemas.header_text("fhvhv").lower()
    bad = csv_lines.headers(lines).where(F.lower("header") != want).select("file_name").limit(20).collect()
    if bad:
        raise ValueError(f"header differs from the declared layout in: {[r.file_name for r in bad]}")
    data = csv_lines.data_lines(lines)
    typed = data.select(*csv_lines.by_position(
        F.col("fields"), schemas.FHVHV_COLUMNS,
        types={"PULocationID": "int", "DOLocationID": "int"}))
    out_path = out_path or session.run_folder(spark, "fhvhv") + "/parquet"
    lake.write_even_files(typed, out_path, n_files)
    return spark.read.parquet(out_path)


# --- warehouse loads -----------------------------------------------------------

def append_months(trips: DataFrame, table: str, months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Append the rows of the chosen file months to ``table`` (created if absent) and
    return the rows appended per month plus a total row (year and month null), which is
    there even when nothing was appended. Months are those of the ``source_file``, or the
    ``year`` and ``month`` columns of rows read from the lake.

    The write itself counts the rows it appends (an observed metric, gathered
    by the tasks as they write); the per-month split is a separate aggregate
    over the file-name column only, and the two must agree.
    """
    if "source_file" in trips.columns:
        y, m = dates.file_year("source_file"), dates.file_month("source_file")
    else:
        y, m = F.col("year"), F.col("month")
    chosen = trips
    if months is not None:
        cond = F.lit(False)
        for yy, mm in months:
            cond = cond | ((y == yy) & (m == mm))
        chosen = trips.where(cond)
    return append_counted(chosen, table, year=y, month=m)


def append_counted(rows: DataFrame, table: str, **keys: Column) -> DataFrame:
    """Append ``rows`` to ``table`` (created if absent); return the rows appended per ``keys`` and a total row,
    in which the keys are null."""
    written = Observation("appended")
    warehouse.append_table(rows.observe(written, F.count(F.lit(1)).alias("n_rows")), table)
    n_written = written.get["n_rows"]
    per_key = rows.groupBy(*[column.alias(name) for name, column in keys.items()]).agg(F.count(F.lit(1)).alias("n_rows"))
    kinds = dict(per_key.dtypes)
    total = rows.sparkSession.range(1).select(*[F.lit(None).cast(kinds[name]).alias(name) for name in keys],
                                              F.lit(n_written).cast("bigint").alias("n_rows"))
    return per_key.union(total)


# Columns of the warehouse table over both colors; those that one color's files lack are null there.
WAREHOUSE_TRIPS = [("VendorID", "bigint"), ("pickup_ts", "timestamp_ntz"), ("dropoff_ts", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
                   ("RatecodeID", "bigint"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("passenger_count", "bigint"),
                   ("trip_distance", "double"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
                   ("tip_amount", "double"), ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
                   ("total_amount", "double"), ("payment_type", "bigint"), ("trip_type", "bigint"), ("congestion_surcharge", "double"),
                   ("color", "string"), ("year", "int"), ("month", "int")]


def append_lake_months(spark: SparkSession, lake_path: str, table: str, colors: Sequence[str], year: int,
                       months: Sequence[int]) -> DataFrame:
    """Append chosen lake months of several colors to one warehouse table; return the rows appended per
    color and month and in total."""
    rows = None
    for color in colors:
        trips = read_lake(spark, lake_path, color).where((F.col("year") == year) & F.col("month").isin(list(months)))
        named = {re.sub("^[tl]pep_(pickup|dropoff)_datetime$", r"\1_ts", name): F.col(name) for name in trips.columns}
        part = trips.select(*[named.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in WAREHOUSE_TRIPS])
        rows = part if rows is None else rows.union(part)
    return append_counted(rows, table, color=F.col("color"), year=F.col("year"), month=F.col("month"))


def csv_months_to_warehouse(spark: SparkSession, folder: str, colors: Sequence[str] = ("yellow", "green"), year: int = 2020,
                            months: Sequence[int] = tuple(range(1, 13)), root: str | None = None) -> DataFrame:
    """Load raw monthly files of several colors into the lake and from there into one warehouse table.

    A second run over the same ``root`` replaces the lake's months with the same rows and appends them to the
    warehouse again. The rows appended per color and month, and in total, are logged. Returns the warehouse table.
    """
    root = root or session.run_folder(spark, "months")
    table = f"{warehouse.create_database(spark, f'{root}/warehouse')}.trips"
    for color in colors:
        load_months_to_lake(tables.csv_lines(spark, folder), f"{root}/lake", color, year, months)
    for row in append_lake_months(spark, f"{root}/lake", table, colors, year, months).orderBy("color", "month").collect():
        LOG.info("%s: %d rows appended", f"{row.color} {row.year}-{row.month:02d}" if row.color else "total", row.n_rows)
    return spark.table(table)


def lake_to_warehouse(spark: SparkSession, folder: str, color: str = "green",
                      months: Sequence[tuple[int, int]] | None = None, table: str | None = None) -> DataFrame:
    """Append chosen months of a color's trips to a warehouse table; report rows per month and total."""
    if table is None:
        db = warehouse.create_database(spark, session.run_folder(spark, "warehouse"))
        table = f"{db}.{color}_trips"
    return append_months(tables.read_table(spark, folder, f"{color}_trips"), table, months)


def build_partitioned_trips(trips: DataFrame, table: str) -> DataFrame:
    """Store for-hire trips partitioned by pickup date, clustered by affiliated base."""
    return warehouse.partitioned_clustered_table(
        trips, table, date_from="pickup_datetime", date_col="pickup_date",
        cluster_by="Affiliated_base_number", tie_break=["pickup_datetime", "dropOff_datetime", "dispatching_base_num", "PUlocationID", "DOlocationID"])


def fhv_partitioned_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The for-hire table stored partitioned by pickup date, read back."""
    if table is None:
        db = warehouse.create_database(spark, session.run_folder(spark, "warehouse"))
        table = f"{db}.fhv_by_day"
    return build_partitioned_trips(tables.fhv_trips(spark, folder), table)


def active_bases_partitioned(spark: SparkSession, folder: str, lo: str = "2019-03-01",
                             hi: str = "2019-03-31", table: str | None = None) -> DataFrame:
    """Distinct affiliated bases between two dates, read from the date-partitioned
    table so only those dates' partitions are scanned. An existing ``table`` is read as it is."""
    if table is not None and spark.catalog.tableExists(table):
        return bases_between_dates(spark.table(table), lo, hi)
    return bases_between_dates(fhv_partitioned_table(spark, folder, table), lo, hi)


def bases_between_dates(by_day: DataFrame, lo: str, hi: str) -> DataFrame:
    """Distinct affiliated bases of a date-partitioned trip table between two dates.

    The filter is on the partition column, so only those dates' folders are read."""
    return by_day.where(F.col("pickup_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))) \
        .select(F.col("Affiliated_base_number").alias("affiliated_base_number")).distinct()




# --- external CSV tables -------------------------------------------------------

# For-hire 2019 columns as declared on the external table over raw CSV: all
# text, so that values with spaces, signs or leading zeros reach the typed copy.
FHV_CSV_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in schemas.FHV_COLUMNS])
# Typing of the copy: locations and the shared-ride flag are plain integers here.
FHV_CSV_TYPES = [(name, "integer" if kind == "whole" else kind) for name, kind in schemas.FHV_COLUMNS]


def fhv_csv_to_managed(spark: SparkSession, csv_paths: str, database_name: str,
                       external_name: str = "fhv_csv", managed_name: str = "fhv_trips") -> tuple[DataFrame, DataFrame]:
    """Declare for-hire CSV files as an external table and copy it, typed, into a managed table.

    The external table only names the files (``csv_paths``, a folder or glob)
    with a fixed seven-column layout bound by position. A file whose first line
    is not exactly the standard header is rejected whole: none of its rows are
    copied, and it is listed in the returned report. Running again replaces
    both tables with the same rows. Returns ``(managed table, rejected files)``.
    """
    ext = warehouse.external_table(spark, f"{database_name}.{external_name}", csv_paths, "csv",
                                   schema=FHV_CSV_TEXT_SCHEMA, header="true", escape='"', mode="PERMISSIVE")
    heads = text_files.first_lines(spark, csv_paths)
    # The rejected files come from a pass over the raw text; they are kept in
    # the checkpoint folder, so neither the copy nor the report repeats it.
    rejected = heads.where(F.col("header").isNull() | (F.col("header") != schemas.header_text("fhv"))) \
        .select("file_path", "file_name", "header").checkpoint()
    rows = ext.select(*[csv_lines.typed(F.col(name), kind).alias(name) for name, kind in FHV_CSV_TYPES],
                      F.col("_metadata.file_name").alias("source_file"),
                      F.col("_metadata.file_path").alias("__path"))
    # Spark's CSV reader skips blank lines; each is a row whose fields are all missing.
    blank = spark.read.text(csv_paths).where(~F.col("value").rlike("[^\\x00-\\x20]"))
    rows = rows.unionByName(blank.select(F.col("_metadata.file_name").alias("source_file"),
                                         F.col("_metadata.file_path").alias("__path")), allowMissingColumns=True)
    bad = sized_broadcast(rejected.select(F.col("file_path").alias("__path")), csv_lines.MAX_BROADCAST_FILES)
    kept = rows.join(bad, "__path", "left_anti").drop("__path")
    managed = warehouse.replace_table(kept, f"{database_name}.{managed_name}")
    return managed, rejected


# --- database loads --------------------------------------------------------------

def typed_rows_by_header(lines: DataFrame, layout: str) -> DataFrame:
    """Data lines of one layout typed by their files' header names (no file columns)."""
    columns = schemas.LAYOUTS[layout]
    data = csv_lines.with_headers(csv_lines.data_lines(lines), lines, schemas.names(columns))
    return data.select(*csv_lines.by_header(F.col("fields"), columns))


def csv_to_database(spark: SparkSession, paths: str | Sequence[str], url: str, table: str,
                    properties: dict[str, str] | None = None, layout: str = "green",
                    batch_size: int = 100_000) -> None:
    """Load raw CSV files into a freshly recreated database table.

    The files are read as numbered lines, typed by their header names
    (timestamps parsed, integers and amounts checked, unreadable values null),
    and the table is recreated from the typed schema, then filled in batches of
    ``batch_size`` rows per round trip. No row-number column is added.
    """
    lines = text_files.read_text_lines(spark, paths)
    database.replace_database_table(typed_rows_by_header(lines, layout), url, table, properties, batch_size)
