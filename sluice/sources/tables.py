"""Landed input tables.

Every raw input arrives as a Parquet table inside one folder, named after the
input (``trip_records``, ``taxi_zones``, ``collisions`` ...).  Readers only
name columns; Catalyst prunes the scan to them and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.workspace import table_path


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed input table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
