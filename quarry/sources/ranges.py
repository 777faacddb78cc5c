"""Tables read as parallel ranges of one key column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_in_ranges(spark: SparkSession, path: str, key: str, partitions: int) -> DataFrame:
    """A Parquet table dealt into ``partitions`` ranges of ``key``; rows with a null key go to the first."""
    return spark.read.parquet(path).repartitionByRange(partitions, key)


def read_db_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, partitions: int, **props) -> DataFrame:
    """A database table over JDBC, read as ``partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props)
