"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(c: Column | str) -> Column:
    """Trim, collapse inner runs of white space to one space, upper-case.

    Empty results become NULL so that callers can drop them with one test.
    """
    col = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(col, r"(?U)\s+", " ")
    out = F.upper(F.trim(collapsed))
    return F.when(out != "", out)


def weekday_name(date_col: Column | str) -> Column:
    """English weekday name, 'Monday' to 'Sunday', of a date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(col, "EEEE")
