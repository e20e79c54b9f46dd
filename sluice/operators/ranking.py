"""Competition ranking ("1 plus the number strictly better") with ties kept.

``rank_top_k`` avoids a global sort of all groups: the k-th best value is
found with a distributed top-k (``orderBy().limit()``), rows at or above it
are kept, and each distinct kept value gets its rank from a table of at most
k values.  No step gathers all groups in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_top_k(df: DataFrame, measure: str, k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``measure`` (descending) is at most ``k``.

    Rows with a NULL measure are not ranked.  ``k=None`` ranks every row.
    """
    ranked = df.where(F.col(measure).isNotNull())
    # Distinct measure values with the number of rows holding each.
    values = ranked.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    if k is not None:
        # Only the k largest distinct values can reach rank k.
        values = values.orderBy(F.col(measure).desc()).limit(k)
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        measure,
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    if k is not None:
        ranks = ranks.where(F.col(rank_col) <= k)
    return ranked.join(F.broadcast(ranks) if k is not None else ranks, measure, "inner")


def rank_top_k_within(
    df: DataFrame, partition_cols: list[str], measure: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Competition rank within each partition; keeps rank <= k, ties included.

    Meant for partitions of bounded size (zones within a month).
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(measure).desc())
    return (
        df.where(F.col(measure).isNotNull())
        .withColumn(rank_col, F.rank().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )
