"""Exact gapless ranks within groups of any size, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each group is ranked in so many parts of about equal size.
PARTS = 4096


def ranked(rows: DataFrame, group: str, part: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0 within ``group``) and ``group_rows`` (rows of the group).

    ``part`` is an integer column that rises with the order within the group
    and splits it into pieces. Only a piece is sorted in one task; the pieces'
    sizes, added up, say where each one begins. So a group that holds a third
    of all rows is shared out like the others. NULL is a group of its own.
    """
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col(part).alias("_part")).agg(F.count("*").alias("_size"))
    by_group = Window.partitionBy("_group")
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(
        "_group",
        "_part",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_begin"),
        F.sum("_size").over(by_group).alias("group_rows"),
    )
    joined = rows.join(begins, F.col(group).eqNullSafe(F.col("_group")) & (F.col(part) == F.col("_part")))
    within = Window.partitionBy(group, part).orderBy(*order)
    return joined.withColumn("place", F.col("_begin") + F.row_number().over(within) - 1).drop("_group", "_part", "_begin")


def shuffle_key(seed: int, *columns: str):
    """A pseudo-random 64-bit value of the columns, the same in every run with this seed."""
    return F.xxhash64(F.lit(seed), *columns)


def piece(key: str, parts: int = PARTS):
    """The piece, 0 to ``parts`` - 1, of a :func:`shuffle_key`; rises with the key."""
    return F.floor((F.shiftright(F.col(key), 32) + 2**31) * parts / 2**32).cast("int")
