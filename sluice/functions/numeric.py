"""Exact arithmetic on stored doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_scaled(x: Column, factor: int) -> Column:
    """``floor(x * factor)`` of the exact binary value of the double ``x``.

    A plain ``floor(x * 100)`` rounds the product first: 0.29 is stored as
    0.28999999999999998..., whose exact hundredfold floors to 28, but the
    rounded product or a decimal cast of the shortest text may give 29.  Here
    ``x`` is rescaled by a power of two to an exact integer ``m`` (no
    rounding, since only the exponent changes), so ``x * factor`` equals
    ``m * factor / 2^k`` exactly and an arithmetic right shift floors it.
    ``factor`` must stay below 2^8 so ``m * factor`` fits in a long.
    """
    magnitude = F.abs(x)
    k = F.lit(53) - F.floor(F.log2(magnitude))
    m = (x * F.pow(F.lit(2.0), k)).cast("bigint")
    shifted = F.call_function("shiftright", m * F.lit(factor), k.cast("int"))
    small = F.when(x >= 0, F.lit(0)).otherwise(F.lit(-1)).cast("bigint")
    return (
        F.when(x.isNull(), F.lit(None).cast("bigint"))
        .when(x == 0, F.lit(0).cast("bigint"))
        .when(k > 62, small)
        .when(k < 0, F.floor(x * factor).cast("bigint"))
        .otherwise(shifted)
    )
