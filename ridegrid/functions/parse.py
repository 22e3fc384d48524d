"""Typing of raw text fields.

Every parser returns null for text it cannot read instead of raising, so a
job decides for itself whether a null means "reject the row" (strict loads)
or "keep the row with a gap" (lenient loads). Each parser first checks the
text against the exact written form it accepts; only then does it cast, with
``try_cast`` guarding against overflow. All of this stays inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms accepted by the parsers.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
WHOLE_NUMBER_TEXT = r"^ *[+-]?[0-9]+(\.0+)? *$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# Stands for a comma between fields while quoted commas are still in the line. It is a
# character that Unicode bars from text.
FIELD_END = "\uffff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Optional sign and digits, surrounding spaces and leading zeros allowed."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(type_name))


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Like :func:`integer`, but a whole number written with ``.0`` is accepted too."""
    c = _col(c)
    digits = F.regexp_replace(F.trim(c), r"\.0+$", "")
    return F.when(c.rlike(WHOLE_NUMBER_TEXT), digits.try_cast(type_name))


def decimal(c: Column | str, type_name: str = "decimal(10,2)") -> Column:
    """Decimal text such as ``12.5``, ``.5`` or ``-.3``; no exponent, no spaces."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name))


def timestamp_ntz(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp without zone; impossible dates give null.

    The parts are assembled directly, so the session time zone plays no part
    (parsing through a zoned timestamp would move wall-clock times that fall
    into a daylight-saving gap).
    """
    c = _col(c)
    # Once the text matches the pattern, each part sits at a fixed position.
    part = [F.substring(c, start, length).try_cast("int")
            for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    # A seconds field of 60 would roll into the next minute; it is not valid text.
    valid = c.rlike(TIMESTAMP_TEXT) & (F.substring(c, 18, 2) < F.lit("60"))
    return F.when(valid, F.try_make_timestamp_ntz(*part))


def strip_line_end(line: Column | str) -> Column:
    """Drop a trailing carriage return: it belongs to the line ending, not to the data."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Remove CSV quoting from one field: the outer quotes go and doubled
    inner quotes become single ones."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields: commas inside ``"`` quotes do not split.

    A comma lies outside quotes when an even number of quotes precede it, so a line
    that holds a quote is cut at its quotes and only every other part is split.
    """
    line = _col(line)
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_END))).otherwise(part))
    quoted = F.split(F.array_join(parts, '"'), FIELD_END, -1)
    raw = F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))
    return F.transform(raw, unquote)


def csv_quote(field: Column) -> Column:
    """Quote a field only when it holds a comma or a quote, doubling inner quotes."""
    needs = field.contains(",") | field.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(field, '"', '""'), F.lit('"'))) \
        .otherwise(field)


def csv_join(fields: Column) -> Column:
    """Join fields into one CSV line that :func:`csv_fields` splits back unchanged."""
    return F.array_join(F.transform(fields, csv_quote), ",")


def field(fields: Column, index: int) -> Column:
    """0-based field of a split line; null when the line is shorter."""
    return F.get(fields, index)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)
