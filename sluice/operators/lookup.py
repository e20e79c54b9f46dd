"""Lookup joins with a size-checked broadcast.

Reference tables (zones, companies) are tiny next to the fact tables, so the
join should ship the lookup to every task instead of shuffling the facts --
that also makes skewed fact keys (one pickup zone holding a tenth of all
trips) harmless.  The broadcast is only forced after checking that the lookup
really is small; a lookup above the bound falls back to Spark's own choice
(sort-merge join with AQE skew handling).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast; at a few hundred bytes per row
# that stays well below executor memory.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the answer is no.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | list[str] | str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``fact`` to the lookup ``dim``.

    Inner by default: unmatched and NULL keys drop, and a key listed twice in
    the lookup multiplies its fact rows.
    """
    return fact.join(bounded_broadcast(dim, max_broadcast_rows), on, how)
