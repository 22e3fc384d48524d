"""Dates, whole-second times and file months.

Trip timestamps carry no zone, so every expression here is pure calendar
arithmetic on the written wall-clock time and never depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DATE = "1970-01-01"
SECONDS_PER_DAY = 86400

# File names carry the month their rows were exported for:
# ``<layout>_tripdata_<yyyy>-<mm>[_part][.csv[.gz]]``.
FILE_MONTH = r"^(.*)_tripdata_([0-9]{4})-([0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp as written."""
    return F.to_date(_col(ts))


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the wall-clock time, cut to the whole second."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit(EPOCH_DATE).cast("date")).cast("bigint")
    return (days * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts)).cast("bigint")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; each end is cut to its second first."""
    return whole_seconds(end) - whole_seconds(start)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """:func:`duration_seconds` in hours, as a double."""
    return duration_seconds(start, end) / F.lit(3600.0)


def month_start(year: Column, month: Column) -> Column:
    """First instant of a month as a timestamp without zone."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def file_layout(name: Column | str) -> Column:
    """Layout part of a trip file name, before ``_tripdata``: ``fhv``, ``fhvhv``,
    ``green``, ``yellow`` (empty when the name has no ``_tripdata``)."""
    return F.regexp_extract(_col(name), r"^(.*?)_tripdata", 1)


def file_year(name: Column | str) -> Column:
    return F.regexp_extract(_col(name), FILE_MONTH, 2).try_cast("int")


def file_month(name: Column | str) -> Column:
    return F.regexp_extract(_col(name), FILE_MONTH, 3).try_cast("int")


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of a zoned timestamp, whatever the session zone is."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.date_add(F.lit(EPOCH_DATE).cast("date"), days.cast("int"))
