"""Evenly sized output files without a distribution key.

``DataFrame.repartition(n)`` spreads rows round-robin per input partition,
so output sizes can differ by up to the number of input partitions.  Here
every row gets a dense global index (per-partition counts, a prefix sum over
the few partitions, and the row's position inside its partition taken from
``monotonically_increasing_id``); row ``i`` goes to partition ``i mod n``, and
each partition becomes one file.  Only the per-partition counts are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def write_balanced(df: DataFrame, path: str, n: int) -> None:
    """Write ``df`` as exactly ``n`` Parquet files whose row counts differ by at most one."""
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright("_mid", _ROW_BITS)
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    indexed = tagged.withColumn("_part", part).withColumn("_row", row).join(F.broadcast(offsets), "_part")
    (
        indexed.repartitionById(n, F.pmod(F.col("_offset") + F.col("_row"), F.lit(n)).cast("int"))
        .drop("_mid", "_part", "_row", "_offset")
        .write.mode("errorifexists")
        .parquet(path)
    )


def file_row_counts(spark, path: str) -> DataFrame:
    """Rows per data file of a Parquet folder."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.count(F.lit(1)).alias("file_rows"))
    )
