"""Operational database tables read over JDBC.

A whole table is read in parallel slices of a numeric or date column
(``partition_column`` with its bounds), so a large table is not pulled
through one connection.  A query runs inside the database and only its
result travels.  Filters and column selections on the result are pushed to
the database by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A whole table, optionally in ``num_partitions`` parallel slices."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The result of ``query`` evaluated by the database."""
    return spark.read.jdbc(url, f"({query}) q", properties=properties or {})
