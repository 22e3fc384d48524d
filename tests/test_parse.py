"""Text parsing, dates and keys on hand-built odd values."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ridegrid.functions import dates, parse
from ridegrid.plans.ingest import ride_key


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_forms(spark):
    vals = ["007", " 12 ", "+5", "-3", "12.0", "abc", "", "N/A", "null", "-", "99999999999999999999"]
    assert one_col(spark, vals, parse.integer) == [7, 12, 5, -3, None, None, None, None, None, None, None]
    assert one_col(spark, ["12.0", "12.00", "12.5", " 7 "], parse.whole_number) == [12, 12, None, 7]


def test_decimal_forms(spark):
    got = one_col(spark, [".5", "-.3", "12.34", "1e3", "", "abc", "5."], parse.decimal)
    assert got == [Decimal("0.50"), Decimal("-0.30"), Decimal("12.34"), None, None, None, Decimal("5.00")]


def test_timestamp_is_zone_free(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; the wall-clock time must survive.
        got = one_col(spark, ["2019-03-10 02:30:00", "2019-02-30 01:00:00", "2019-1-01 01:00:00",
                              "2019-01-01 01:00:00x", None], parse.timestamp_ntz)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2019, 3, 10, 2, 30), None, None, None, None]


def split_in_python(line: str) -> list[str]:
    """Commas outside quotes split; outer quotes are removed and doubled quotes halved."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def test_csv_split_and_join_round_trip(spark):
    rnd = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', '1']
    rows = []
    for _ in range(300):
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(rnd.randint(1, 6))]
        rows.append((fields,))
    df = spark.createDataFrame(rows, "f array<string>")
    back = df.select("f", parse.csv_fields(parse.csv_join(F.col("f"))).alias("g")).collect()
    for r in back:
        assert list(r.g) == list(r.f)
    lines = ['a,b,"c, d",,e', 'x,"he said ""hi""",z', '', 'B1,"B2, B3"\r']
    got = one_col(spark, lines, lambda c: parse.csv_fields(parse.strip_line_end(c)))
    assert [list(g) for g in got] == [split_in_python(l.rstrip("\r")) for l in lines]


def test_ride_key_forms(spark):
    rows = [(["a", "b", "c", v],) for v in ["007", "+5", " 12 ", "12.0", "", "abc", "-0", "-007"]] + [(["a", "b"],)]
    df = spark.createDataFrame(rows, "f array<string>")
    got = [r[0] for r in df.select(ride_key(F.col("f"), 3)).collect()]
    assert got == ["7", "5", "12", "None", "None", "None", "0", "-7", "None"]


def test_whole_second_durations(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 6, 1, 0, 0, 0, 950000), dt.datetime(2021, 6, 1, 0, 0, 1, 900000)),
         (dt.datetime(2021, 6, 1, 23, 0, 0), dt.datetime(2021, 6, 1, 22, 0, 0)),
         (dt.datetime(1999, 12, 31, 23, 59, 59), dt.datetime(2000, 1, 1, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(dates.duration_seconds("a", "b")).collect()]
    assert got == [1, -3600, 1]


def test_file_month_parts(spark):
    df = spark.createDataFrame([("fhv_tripdata_2019-07_003.csv.gz",), ("green_tripdata_2020-11.parquet",)], "n string")
    got = df.select(dates.file_layout("n"), dates.file_year("n"), dates.file_month("n")).collect()
    assert [tuple(r) for r in got] == [("fhv", 2019, 7), ("green", 2020, 11)]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.sql("SELECT TIMESTAMP'2023-02-06 20:00:00 UTC' AS t")
        got = df.select(dates.utc_date("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.date(2023, 2, 6)


def py_integer(v):
    return int(v.strip(" ")) if v is not None and re.fullmatch(r" *[+-]?[0-9]+ *", v) else None


def py_whole(v):
    if v is None or not re.fullmatch(r" *[+-]?[0-9]+(\.0+)? *", v):
        return None
    return int(v.strip(" ").split(".")[0])


def py_decimal(v):
    if v is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return None
    d = Decimal(v).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return d if abs(d) < 10 ** 8 else None  # decimal(10,2) holds eight digits before the point


def py_timestamp(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", v or "")
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def random_texts(rnd, n):
    pieces = ["0", "7", "12", "007", "+", "-", " ", ".", "0", "5", "e3", "abc", ""]
    out = []
    for _ in range(n):
        out.append("".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5))))
    for _ in range(n // 4):
        y, mo, d = rnd.randint(1999, 2101), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
    return out + [None]


def test_parsers_agree_with_python(spark):
    rnd = random.Random(11)
    texts = random_texts(rnd, 2000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse.integer("s").alias("i"), parse.whole_number("s").alias("w"),
                    parse.decimal("s").alias("d"), parse.timestamp_ntz("s").alias("t")).collect()
    for r in got:
        assert r.i == py_integer(r.s), r.s
        assert r.w == py_whole(r.s), r.s
        assert r.d == py_decimal(r.s), r.s
        assert r.t == py_timestamp(r.s), r.s


def test_csv_split_agrees_with_python_on_raw_lines(spark):
    rnd = random.Random(5)
    pieces = ["a", "B1", ",", '"', '""', " ", "1.5", ",,"]
    lines = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 9))) for _ in range(1500)]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = df.select("line", parse.csv_fields(F.col("line")).alias("f")).collect()
    for r in got:
        assert list(r.f) == split_in_python(r.line), r.line
