"""Database tables read in parallel key ranges.

A JDBC read without partitioning options is one task over one connection. With a
numeric partition column, bounds and a number of ranges, Spark issues one query per
range; the bounds only decide the stride, and rows outside them land in the first and
last range, so every row is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_partitioned(spark: SparkSession, url: str, table: str, user: str, password: str,
                           partition_column: str, lower_bound: int, upper_bound: int,
                           num_partitions: int, fetch_size: int = 10_000,
                           driver: str | None = None, **options: str) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries on
    ``partition_column``. Credentials come from the caller."""
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("user", user).option("password", password)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    if driver:
        reader = reader.option("driver", driver)
    return reader.options(**options).load()


def read_table(spark: SparkSession, url: str, table: str, user: str, password: str,
               **options: str) -> DataFrame:
    """Read a whole table over one connection (small tables only)."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("user", user).option("password", password).options(**options).load())


def key_bounds(spark: SparkSession, url: str, table: str, user: str, password: str,
               column: str, **options: str) -> tuple[int, int] | None:
    """The smallest and largest value of ``column``, computed by the database; None for a table without any."""
    row = (spark.read.format("jdbc").option("url", url)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .option("user", user).option("password", password).options(**options).load().first())
    return None if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def read_table_in_ranges(spark: SparkSession, url: str, table: str, user: str, password: str,
                         partition_column: str, num_partitions: int, **options: str) -> DataFrame:
    """``read_table_partitioned`` with bounds taken from the table itself, so the ranges
    split the actual keys evenly by value. A table without keys is read over one connection."""
    bounds = key_bounds(spark, url, table, user, password, partition_column, **options)
    if bounds is None:
        return read_table(spark, url, table, user, password, **options)
    lo, hi = bounds
    return read_table_partitioned(spark, url, table, user, password, partition_column, lo, hi + 1,
                                  num_partitions, **options)
