"""Cleansing of money amounts for the curated trips table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.parse import parse_decimal


def clamp_negative(c: Column, floor: float | int = 0) -> Column:
    """Negative values become ``floor``; NULL stays NULL (unlike ``greatest``)."""
    return F.when(c < floor, F.lit(floor)).otherwise(c)


def to_money(text: Column | str, precision: int = 8, scale: int = 2) -> Column:
    """Money amount from text: negatives become 0.00, rounding half up from the
    written value; NULL when unparseable or above the largest ``decimal(p, s)``."""
    wide = parse_decimal(text, 38, scale)
    # Only text with a minus sign is negative.  Asking the text, not the value, parses it once.
    negative = F.startswith(F.trim(text), F.lit("-"))
    clamped = F.when(negative, F.when(wide.isNotNull(), F.lit(0).cast(f"decimal(38,{scale})"))).otherwise(wide)
    return clamped.try_cast(f"decimal({precision},{scale})")
