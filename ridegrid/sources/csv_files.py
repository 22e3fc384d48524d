"""Reading monthly trip files straight from storage.

Monthly files are addressed by (color, year, month); one read covers every
month asked for, and the file a row came from stays available as
``_metadata.file_name``. Three ways of typing CSV are offered:

* inferred: Spark samples the data and picks types (quick looks only, since
  a month of empty ids infers differently from a month with ids);
* declared: a fixed schema bound by position, with the header checked
  against the declared names;
* overrides: every column read as text under its header name, then the
  named columns typed with the same parsers the line-based loads use, which
  gives one schema for every month.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.sources import csv_lines, text_files

SPARK_TYPES = {"text": T.StringType(), "timestamp": T.TimestampNTZType(), "integer": T.LongType(),
               "int": T.IntegerType(), "whole": T.LongType(), "double": T.DoubleType(),
               "money": T.DecimalType(10, 2)}


def monthly_paths(root: str, color: str, year: int, months: Sequence[int], suffix: str = "*") -> list[str]:
    """Paths of ``{root}/{color}_tripdata_{year}-{MM}{suffix}`` for the chosen months."""
    return [f"{root.rstrip('/')}/{color}_tripdata_{year}-{m:02d}{suffix}" for m in months]


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Plain or gzipped CSV with a header, types inferred by Spark."""
    return spark.read.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss") \
        .csv(paths, header=True, inferSchema=True)


def declared_schema(columns: list[tuple[str, str]], types: dict[str, str] | None = None) -> T.StructType:
    """A Spark schema for a layout of ``(name, kind)`` pairs; ``types`` overrides by name."""
    types = types or {}
    return T.StructType([T.StructField(n, T._parse_datatype_string(types[n]) if n in types else SPARK_TYPES[k])
                         for n, k in columns])


def read_csv_declared(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV bound by position to ``schema``; a header whose names differ fails the read."""
    return spark.read.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss") \
        .csv(paths, schema=schema, header=True, enforceSchema=False, escape='"')


def read_csv_overrides(spark: SparkSession, paths: str | Sequence[str],
                       kinds: dict[str, str]) -> DataFrame:
    """CSV with header names and all-text values; the columns in ``kinds`` are typed,
    the rest stay text, and the source file is kept as ``source_file``.

    Spark names the columns of all files by one file's header, so files are read
    together only with those of the same header, and the parts are put together by
    column name; a column that a file lacks is null there.
    """
    by_header: dict[str, list[str]] = {}
    for row in text_files.first_lines(spark, paths).orderBy("file_path").toLocalIterator():
        if row.header is not None:
            # Spark reports paths with spaces and other characters escaped.
            by_header.setdefault(row.header, []).append(unquote(row.file_path))
    parts = []
    for files in by_header.values() or [paths]:
        raw = spark.read.csv(files, header=True, inferSchema=False, escape='"')
        cols = [csv_lines.typed(F.col(c), kinds[c]).alias(c) if c in kinds else F.col(c) for c in raw.columns]
        parts.append(raw.select(*cols, F.col("_metadata.file_name").alias("source_file")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _column_profile(df: DataFrame, label: str) -> DataFrame:
    """One row per column of ``df``: its position, name, type and non-null count.

    All counts come from a single aggregation pass over ``df``, so the profile
    costs one scan of the files whatever their number of columns."""
    cols = [c for c in df.columns if c != "source_file"]
    types = dict(df.dtypes)
    counts = df.agg(F.count(F.lit(1)).alias(f"{label}_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(i).alias(f"{label}_position"), F.lit(c).alias("column_name"),
                     F.lit(types[c]).alias(f"{label}_type"), F.col(f"__n{i}").alias(f"{label}_values"))
            for i, c in enumerate(cols)]
    return counts.select(f"{label}_rows", F.inline(F.array(*rows)))


def typing_comparison(spark: SparkSession, paths: str | Sequence[str],
                      columns: list[tuple[str, str]]) -> DataFrame:
    """Read the same CSV files with inferred, declared and header-named typing
    and compare the three readings column by column.

    ``columns`` is the files' layout as ``(name, kind)`` pairs. One row per
    column name seen by any reading: each reading's type and count of non-null
    values (a value that fails to parse under a typing is null there), the row
    count of each reading, and flags telling whether the types, and the
    non-null counts, agree across the readings. A column missing from a
    reading has null type, values and rows for that reading.

    The three readings are three scans (four with the sampling pass of the
    inferred reading); each ends in a one-row aggregate, so only a few rows
    per reading are shuffled. Meant for one month at a time.
    """
    kinds = {name: kind for name, kind in columns if kind != "text"}
    readings = {"inferred": read_csv_inferred(spark, paths),
                "declared": read_csv_declared(spark, paths, declared_schema(columns)),
                "header": read_csv_overrides(spark, paths, kinds)}
    profiles = [_column_profile(df, label) for label, df in readings.items()]
    joined = profiles[0]
    for p in profiles[1:]:
        joined = joined.join(p, "column_name", "full")
    labels = list(readings)
    same_type = F.lit(True)
    same_values = F.lit(True)
    for a, b in zip(labels, labels[1:]):
        same_type = same_type & F.col(f"{a}_type").eqNullSafe(F.col(f"{b}_type"))
        same_values = same_values & F.col(f"{a}_values").eqNullSafe(F.col(f"{b}_values"))
    position = F.coalesce(*[F.col(f"{label}_position") for label in labels]).alias("position")
    return joined.select(
        position, "column_name",
        *[F.col(f"{label}_type") for label in labels],
        *[F.col(f"{label}_values") for label in labels],
        *[F.col(f"{label}_rows") for label in labels],
        same_type.alias("same_type"), same_values.alias("same_values"))
