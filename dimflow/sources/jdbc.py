"""Relational tables read in parallel key ranges over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the numeric ``column``.

    Each range becomes one task with its own query, so the database is read in
    parallel; rows outside ``[lower, upper]`` still land in the first or last
    range, so nothing is lost when the bounds are estimates.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_jdbc_bounded(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                      properties: dict | None = None) -> DataFrame:
    """As ``read_jdbc``, with the bounds taken from the table itself by one
    aggregate query run in the database."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=properties or {}).first()
    lo = int(bounds["lo"]) if bounds and bounds["lo"] is not None else 0
    hi = int(bounds["hi"]) if bounds and bounds["hi"] is not None else 0
    return read_jdbc(spark, url, table, column, lo, hi + 1, partitions, properties)
