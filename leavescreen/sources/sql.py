"""Running SQL text over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` on them.

    Parameters are bound by name (``:as_of`` in the text), never pasted into
    it. The result is a lazy DataFrame with the statement's column names.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
