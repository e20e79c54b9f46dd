"""Columns that are computed once per row, however often they are used.

Spark moves a filter below the columns it tests and puts their whole expressions
into it.  Where those build on each other, a costly first step such as parsing a
text is then repeated for every mention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added; later filters and columns use their values, not their expressions.

    All of them are computed, even those that nobody reads afterwards.
    """
    # Filters on what a generator returns stay above it.
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
