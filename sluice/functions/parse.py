"""Parsing raw text fields into typed values, NULL when the text is not valid.

Raw trip files carry every field as text, with padding, thousands separators,
scientific notation, impossible dates and other junk.  Each parser accepts a
strict textual form (checked with a regular expression, evaluated in the JVM)
and turns everything else into NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits.
SIGNED_INT_TEXT = r"^[+-]?[0-9]+\z"
# Digits only.
UNSIGNED_INT_TEXT = r"^[0-9]+\z"
# An optional sign, digits with at most one decimal point (".5" and "5." included).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# 'yyyy-MM-dd HH:mm:ss', or with a 'T' between date and time.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
DATETIME_TEXT_SPACE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, signed: bool = True, trim: bool = True) -> Column:
    """Integer from text after trimming spaces; anything else, or overflow, is NULL."""
    text = F.trim(_col(c)) if trim else _col(c)
    pattern = SIGNED_INT_TEXT if signed else UNSIGNED_INT_TEXT
    return F.when(text.rlike(pattern), text.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal from trimmed text, rounded half up; NULL when invalid or too large."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: Column | str) -> Column:
    """Double from trimmed text with at most one decimal point; else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_datetime(c: Column | str, allow_t: bool = True) -> Column:
    """Wall-clock ``timestamp_ntz`` from 'yyyy-MM-dd HH:mm:ss' text.

    The text must name a real date and time (no 30 February, no hour 24).
    The result does not depend on the session time zone.
    """
    text = _col(c)
    pattern = DATETIME_TEXT if allow_t else DATETIME_TEXT_SPACE_ONLY

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    value = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(text.rlike(pattern), value)


def parse_date_prefix(c: Column | str) -> Column:
    """Date from the first ten characters, read as a 'yyyy-MM-dd' date that exists."""
    prefix = F.substring(_col(c), 1, 10)
    return F.when(prefix.rlike(DATE_TEXT), F.try_to_date(prefix, "yyyy-MM-dd"))


def is_invalid(raw: Column, parsed: Column) -> Column:
    """True when a non-NULL raw value did not parse."""
    return raw.isNotNull() & parsed.isNull()
