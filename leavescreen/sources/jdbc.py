"""Partitioned reads from an external SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Partitioning:
    """Split a JDBC read into ``num_partitions`` ranges of a numeric column,
    so executors fetch in parallel instead of one cursor pulling every row."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partitioning: Partitioning | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (a name or a parenthesised subquery) over JDBC."""
    props = dict(properties or {})
    if partitioning is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partitioning.column,
        lowerBound=partitioning.lower_bound,
        upperBound=partitioning.upper_bound,
        numPartitions=partitioning.num_partitions,
        properties=props,
    )
