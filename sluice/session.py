"""A SparkSession configured the way the jobs expect.

Cluster deployments usually receive their session from the platform; this
helper is for command-line runs and tests.  Settings that matter for the
results are the UTC session zone (trade times are instants, trip times are
wall-clock ``timestamp_ntz``) and adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "sluice",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Build (or reuse) a session; ``driver_memory`` matters in local mode,
    where the driver JVM also runs every task."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
