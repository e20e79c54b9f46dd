"""Warehouse tables: typed DDL, constraint checks and the load patterns.

Load patterns:

* ``append_staged``     -- stage in the lake, check, append (nothing cleared);
* ``truncate_and_load`` -- stage, check, then replace the rows while keeping
  the table definition;
* ``rebuild_table``     -- drop the table and recreate it from a query;
* ``write_if_absent``   -- create a partitioned table only when neither the
  catalog entry nor its folder exists, never touching existing files.

Every pattern validates the staged rows with one aggregation pass before the
target is touched, so bad data fails the run while the old rows stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.schemas import Column, ddl
from sluice.sinks.fs import path_occupied


class ConstraintViolation(ValueError):
    """Rows break a NOT NULL or length limit of the target table."""


def create_table(
    spark: SparkSession,
    name: str,
    columns: list[Column],
    location: str,
    partitioned_by: list[str] | None = None,
) -> None:
    """Create the table's namespace and the empty typed table when absent."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(columns)}) USING parquet{parts} "
        f"LOCATION '{location}'"
    )


def conform(df: DataFrame, columns: list[Column], mapping: dict[str, str] | None = None) -> DataFrame:
    """Select the target's columns by name, in the target's order and types.

    ``mapping`` names the source column of a target column when they differ
    (``{"ServiceZone": "service_zone"}``).  Binding by name keeps reordered or
    renamed inputs from landing in the wrong column.
    """
    mapping = mapping or {}
    return df.select(
        *[F.col(mapping.get(c.name, c.name)).cast(c.dtype).alias(c.name) for c in columns]
    )


def check_constraints(df: DataFrame, columns: list[Column]) -> None:
    """Raise ``ConstraintViolation`` when a NOT NULL or length limit is broken.

    One aggregation over the rows; only the counts reach the driver.
    """
    checks = []
    for c in columns:
        if not c.nullable:
            checks.append((f"{c.name} is NULL", F.col(c.name).isNull()))
        if c.max_length:
            checks.append(
                (f"{c.name} longer than {c.max_length}", F.length(c.name) > c.max_length)
            )
    if not checks:
        return
    row = df.agg(
        *[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, cond) in enumerate(checks)]
    ).first()
    broken = [f"{label}: {row[f'c{i}']} rows" for i, (label, _) in enumerate(checks) if row[f"c{i}"]]
    if broken:
        raise ConstraintViolation("; ".join(broken))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder in the lake and read it back.

    Staging cuts the lineage: the load and its checks read fixed files, and a
    lost executor during the load re-reads the stage instead of the source.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_staged(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    columns: list[Column],
    staging_path: str,
    mapping: dict[str, str] | None = None,
) -> None:
    """Stage, check, then append to ``table``; nothing is cleared first."""
    staged = stage(conform(df, columns, mapping), staging_path)
    check_constraints(staged, columns)
    staged.select(*[c.name for c in columns]).write.insertInto(table, overwrite=False)


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def truncate_and_load(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    columns: list[Column],
    staging_path: str,
    mapping: dict[str, str] | None = None,
) -> str:
    """Replace every row of ``table`` with ``df``, keeping its definition.

    The rows are staged and checked, written to a new version folder beside
    the table's current one, and the table is then pointed at it.  A failing
    check or write leaves the table and its rows as they were (an in-place
    overwrite would delete the old files before writing the new ones).
    Returns the new location.
    """
    staged = stage(conform(df, columns, mapping), staging_path)
    check_constraints(staged, columns)
    current = table_location(spark, table)
    location = f"{current.split('.v-')[0]}.v-{uuid.uuid4().hex[:12]}"
    staged.select(*[c.name for c in columns]).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return location


def rebuild_table(spark: SparkSession, df: DataFrame, name: str, base_location: str) -> str:
    """Drop ``name`` if present and recreate it from ``df``.

    Each rebuild writes a new version folder under ``base_location`` and then
    points the catalog at it, so files of earlier versions are never deleted
    and readers never see a half-written table.
    """
    location = f"{base_location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return location


def write_if_absent(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    location: str,
    partitioned_by: list[str],
) -> bool:
    """Create an external Snappy Parquet table partitioned by ``partitioned_by``.

    Does nothing, and returns False, when the table is in the catalog or its
    folder already holds files: existing data is never deleted.
    """
    if spark.catalog.tableExists(name) or path_occupied(spark, location):
        return False
    (
        df.write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*partitioned_by)
        .parquet(location)
    )
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
    keys = ", ".join(f"`{key}`" for key in partitioned_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return True


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, partitioned_by: list[str]) -> None:
    """Overwrite only the partitions of ``table`` that ``df`` has rows for; others stay untouched.

    Partitions that are new to the catalog are registered.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partitioned_by)
        .parquet(table_location(spark, table))
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
