"""Hopping and tumbling event-time windows with an exact per-event watermark.

Windows are epoch-aligned and identified by their end ``T`` (a multiple of
the hop).  ``closed="right"`` windows cover ``(T - size, T]``, so an event on
a 5-second boundary belongs to the window ending there; ``closed="left"``
windows cover ``[T - size, T)``, Spark's native edges.

Lateness follows the arrival order of the events: an event counts in window
``T`` only if ``T`` exceeds the watermark at its arrival, the greatest event
time among events that arrived strictly earlier, minus ``delay``.  Spark's
built-in watermark moves once per micro-batch, so it cannot express this
per-event rule.  It is computed here without ordering all events:

    event i counts in T  <=>  no event j arrived before i with t_j >= T + delay
                         <=>  a_i <= A(T),  A(T) = min{a_j : t_j >= T + delay}

``A`` is a suffix minimum over window ends.  Events are reduced to the
earliest arrival per "slot" (the last window end each event closes) with a
combinable aggregate; the suffix minimum then runs over distinct window ends
only, block by block, and is joined back to the (event, window) pairs on
``T``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MICROS = 1_000_000
# Window-end tables up to this many rows (about 8 bytes each) are broadcast:
# five million ends cover almost a year of 5-second windows.
MAX_BROADCAST_ENDS = 5_000_000
# Window ends per block of the suffix minimum (about 3.8 days of 5 s windows).
ENDS_PER_BLOCK = 65_536


def floor_multiple(x: Column, step: int) -> Column:
    """Greatest multiple of ``step`` not above ``x`` (exact long arithmetic)."""
    return x - F.pmod(x, F.lit(step))


def ceil_multiple(x: Column, step: int) -> Column:
    """Least multiple of ``step`` not below ``x`` (exact long arithmetic)."""
    return x + F.pmod(-x, F.lit(step))


def window_ends(t_us: Column, size_us: int, hop_us: int, closed: str = "right") -> Column:
    """Array of the end ``T`` (in microseconds) of every window holding ``t_us``."""
    if size_us % hop_us:
        raise ValueError("window size must be a multiple of the hop")
    n = size_us // hop_us
    if closed == "right":
        first = ceil_multiple(t_us, hop_us)
    elif closed == "left":
        first = floor_multiple(t_us, hop_us) + hop_us
    else:
        raise ValueError("closed must be 'right' or 'left'")
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: first + k * F.lit(hop_us))


def last_closed_end(t_us: Column, delay_us: int, hop_us: int) -> Column:
    """The greatest window end ``T`` with ``T + delay <= t``: the windows an event closes."""
    return floor_multiple(t_us - F.lit(delay_us), hop_us)


def counted_windows(
    events: DataFrame,
    event_time: str,
    arrival_time: str,
    size_s: int,
    hop_s: int,
    delay_s: int,
    closed: str = "right",
) -> DataFrame:
    """(event, window) pairs that count under the arrival-order watermark.

    Adds ``_t_us`` (event time), ``_a_us`` (arrival time) and ``_end_us``
    (window end, microseconds) to ``events``.  Events with a NULL event time
    hold no window.
    """
    size_us, hop_us, delay_us = size_s * MICROS, hop_s * MICROS, delay_s * MICROS
    timed = events.where(F.col(event_time).isNotNull()).select(
        "*",
        F.unix_micros(F.col(event_time)).alias("_t_us"),
        F.unix_micros(F.col(arrival_time)).alias("_a_us"),
    )
    # Earliest arrival among the events that close each window end (slot).
    slots = timed.groupBy(last_closed_end(F.col("_t_us"), delay_us, hop_us).alias("_end_us")).agg(
        F.min("_a_us").alias("_slot_a")
    )
    pairs = timed.select("*", F.explode(window_ends(F.col("_t_us"), size_us, hop_us, closed)).alias("_end_us"))
    ends = pairs.select("_end_us").distinct().unionByName(slots.select("_end_us")).distinct()
    # Suffix minimum over the distinct window ends, in blocks of consecutive
    # ends: a window inside each block, plus the minimum over later blocks
    # (a table of one row per block), so no task holds all window ends.
    ends = ends.join(slots, "_end_us", "left").withColumn(
        "_block", F.floor(F.col("_end_us") / F.lit(hop_us * ENDS_PER_BLOCK))
    )
    within = Window.partitionBy("_block").orderBy(F.col("_end_us").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    later_blocks = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = (
        ends.groupBy("_block")
        .agg(F.min("_slot_a").alias("_block_min"))
        .select("_block", F.min("_block_min").over(later_blocks).alias("_later"))
    )
    closing = (
        ends.withColumn("_within", F.min("_slot_a").over(within))
        .join(F.broadcast(later), "_block")
        .select("_end_us", F.least("_within", "_later").alias("_closed_at_us"))
    )
    lo, hi = timed.agg(F.min("_t_us"), F.max("_t_us")).first()
    span_us = 0 if lo is None else hi - lo
    # Window ends and slots lie within the event-time span widened by the
    # window, the delay and one hop, so this bounds the table's rows.
    max_rows = (span_us + size_us + delay_us + 2 * hop_us) // hop_us + 1
    if max_rows <= MAX_BROADCAST_ENDS:
        closing = F.broadcast(closing)
    joined = pairs.join(closing, "_end_us", "left")
    return joined.where(
        F.col("_closed_at_us").isNull() | (F.col("_a_us") <= F.col("_closed_at_us"))
    ).drop("_closed_at_us")


def end_timestamp(end_us: Column) -> Column:
    """Window end as a ``timestamp``."""
    return F.timestamp_micros(end_us)


def truncate_utc(ts: Column, seconds: int) -> Column:
    """Instant truncated to a whole multiple of ``seconds`` since the epoch (UTC).

    Unlike ``date_trunc`` on a ``timestamp``, the result does not depend on
    the session time zone (an hour is a UTC hour even in a +05:30 session).
    """
    return F.timestamp_micros(floor_multiple(F.unix_micros(ts), seconds * MICROS))
