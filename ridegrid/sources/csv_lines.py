"""Typing raw CSV files that have landed as lines.

Raw monthly files arrive as a table of physical lines
``(file_name, line_no, line)``, line 1 of each file being its header. Spark
parses every line in parallel with its own string functions; the only
per-file state, the header, is one short row per file, shipped to every task
after a size check.

Two ways of binding fields to columns are offered: by position in a declared
layout, or by the names in each file's own header (which survives files that
list their columns in another order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import dates, parse
from ridegrid.operators.joins import sized_broadcast

# Most files whose headers are broadcast to every task (a header row is a few
# hundred bytes, so this keeps the broadcast under about 70 MB); beyond it the
# header join shuffles.
MAX_BROADCAST_FILES = 200_000


def of_layout(lines: DataFrame, layout: str, year: int | None = None,
              months: list[int] | None = None) -> DataFrame:
    """Lines of files named ``<layout>_tripdata_<year>-<MM>...``, optionally one year and some months.

    The name filter is a prefix test, which Parquet statistics can use.
    """
    prefix = f"{layout}_tripdata_" + (f"{year}-" if year is not None else "")
    out = lines.where(F.col("file_name").startswith(prefix))
    if months is not None:
        out = out.where(dates.file_month("file_name").isin(list(months)))
    return out


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``header`` text and ``header_fields``."""
    h = lines.where(F.col("line_no") == 1).select(
        "file_name", parse.strip_line_end("line").alias("header"))
    return h.withColumn("header_fields", F.split("header", ",", -1))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, with the line ending dropped and the fields split."""
    d = lines.where(F.col("line_no") > 1)
    return d.withColumn("text", parse.strip_line_end("line")) \
        .withColumn("fields", parse.csv_fields(F.col("text")))


def _pos_col(name: str, ignore_case: bool = False) -> str:
    # Spark column names ignore case, so the exact name is spelled out in hex.
    return f"__ipos_{name.lower().encode().hex()}" if ignore_case else f"__pos_{name.encode().hex()}"


def with_headers(data: DataFrame, lines: DataFrame, names: list[str] = (),
                 ignore_case: bool = False) -> DataFrame:
    """Attach each file's header fields to its data lines (a broadcast join).

    For every column in ``names`` the header table also carries the column's
    0-based position in that file's header (-1 when absent). Positions are
    worked out once per file, so binding a line's fields by name costs one
    array lookup per field.
    """
    h = headers(lines).select("file_name", "header_fields")
    hf = F.transform("header_fields", F.lower) if ignore_case else F.col("header_fields")
    keys = dict.fromkeys(n.lower() if ignore_case else n for n in names)
    h = h.select("file_name", "header_fields", *[
        (F.array_position(hf, F.lit(n)) - 1).cast("int").alias(_pos_col(n, ignore_case)) for n in keys])
    return data.join(sized_broadcast(h, MAX_BROADCAST_FILES), "file_name", "left")


def typed(text: Column, kind: str, keep_empty_text: bool = False) -> Column:
    """Parse one text field by its kind (see :mod:`ridegrid.schemas`).

    Empty text is null, except in text columns when ``keep_empty_text`` is set."""
    t = parse.empty_to_null(text)
    if kind == "text":
        return text if keep_empty_text else t
    if kind == "timestamp":
        return parse.timestamp_ntz(t)
    if kind == "integer":
        return parse.integer(t, "bigint")
    if kind == "int":
        return parse.integer(t, "int")
    if kind == "whole":
        return parse.whole_number(t, "bigint")
    if kind == "double":
        return parse.decimal(t, "double")
    if kind == "money":
        return parse.decimal(t, "decimal(10,2)")
    raise ValueError(f"unknown column kind {kind!r}")


def by_position(fields: Column, columns: list[tuple[str, str]],
                types: dict[str, str] | None = None, keep_empty_text: bool = False) -> list[Column]:
    """Typed columns bound by position; missing fields are null."""
    types = types or {}
    out = []
    for i, (name, kind) in enumerate(columns):
        c = typed(parse.field(fields, i), kind, keep_empty_text)
        out.append((c.try_cast(types[name]) if name in types else c).alias(name))
    return out


def field_named(fields: Column, name: str, ignore_case: bool = False) -> Column:
    """The field under header column ``name``, using the position attached by
    :func:`with_headers` (called with the same ``ignore_case``); null when the
    file has no such column or the line is too short."""
    return F.get(fields, F.col(_pos_col(name, ignore_case)))


def by_header(fields: Column, columns: list[tuple[str, str]], ignore_case: bool = False) -> list[Column]:
    """Typed columns bound by the names in each file's header (positions from
    :func:`with_headers`)."""
    return [typed(field_named(fields, name, ignore_case), kind).alias(name) for name, kind in columns]
