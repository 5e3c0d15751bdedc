"""Join operators: size-checked lookups, skewed keys, existence tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups whose planned size is above this are joined by the optimizer's own
# choice (adaptive execution broadcasts them only if their runtime size is small).
LOOKUP_MAX_BYTES = 64 * 1024 * 1024


def planned_size(df: DataFrame) -> int:
    """The optimizer's upper estimate of ``df`` in bytes (file sizes for a
    scan, scaled by the columns read). No job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(lookup: DataFrame, max_bytes: int = LOOKUP_MAX_BYTES) -> DataFrame:
    """Mark ``lookup`` for broadcast only when its planned size is at most
    ``max_bytes``; otherwise leave the choice to adaptive execution, which
    falls back to a shuffle join when the table has grown."""
    if planned_size(lookup) <= max_bytes:
        return F.broadcast(lookup)
    return lookup


def shuffled(table: DataFrame) -> DataFrame:
    """Mark ``table`` so that its next join shuffles both sides.

    For tables that grow with the input. The optimizer judges a scan by its
    compressed files, of which a few narrow columns look small enough to
    broadcast; in memory they take many times that, on the driver too.
    """
    return table.hint("merge")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys`` into ``spark.sql.shuffle.partitions`` tasks, not fewer.

    For steps that sort or widen their rows. Adaptive execution merges small
    parts by their compressed bytes, of which such rows take many times that in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


# Parts into which the rows of one key are dealt when they meet a lookup.
KEY_PARTS = 16
# A key with more than one in so many rows is heavy. There can be no more heavy keys than this.
HEAVY_ONE_IN = 1000


def heavy_keys(rows: DataFrame, key: str) -> list:
    """The keys that hold a large share of ``rows``; never as many as
    ``HEAVY_ONE_IN``. Counts ``rows``, so store them first."""
    limit = rows.count() / HEAVY_ONE_IN
    counts = rows.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    return [r["key"] for r in counts.where(F.col("n") > limit).collect() if r["key"] is not None]


def join_in_parts(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    deal: str,
    how: str = "inner",
    heavy: list | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup on a key that can hold a large share of them.

    The rows of a key are dealt into parts by the column ``deal``, and the
    lookup is copied for every part, so no task gets all rows of a key. Meant
    for lookups with few rows for each key. With ``heavy`` (see
    :func:`heavy_keys`) only those keys are dealt and copied. Prefer that: the
    optimizer doesn't see the copies, and may broadcast a lookup that looks small
    without them. ``condition`` is a further test of matching rows.
    """
    part, parts = F.pmod(F.xxhash64(deal), F.lit(KEY_PARTS)).cast("int"), F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))
    if heavy is not None:
        part = F.when(F.col(key).isin(heavy), part).otherwise(0)
        parts = F.when(F.col(lookup_key).isin(heavy), parts).otherwise(F.array(F.lit(0)))
    dealt = rows.withColumn("_part", part)
    copies = lookup.withColumn("_copy", F.explode(parts))
    same = (F.col(key) == F.col(lookup_key)) & (F.col("_part") == F.col("_copy"))
    same = same if condition is None else same & condition
    return dealt.join(copies, same, how).drop("_part", "_copy")


def exclude_matching(df: DataFrame, other: DataFrame, on: Column | str | list, condition: Column | None = None) -> DataFrame:
    """Rows of ``df`` with no matching row in ``other`` (NOT EXISTS)."""
    cond = on if condition is None else (on & condition)
    return df.join(other, cond, "left_anti")


def keep_matching(df: DataFrame, other: DataFrame, on: Column | str | list, condition: Column | None = None) -> DataFrame:
    """Rows of ``df`` with at least one matching row in ``other`` (EXISTS);
    each row is kept once however many rows match."""
    cond = on if condition is None else (on & condition)
    return df.join(other, cond, "left_semi")


def within_interval(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    point: str,
    lo: str,
    hi: str,
    other_key: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``point`` lies in some closed interval
    [``lo``, ``hi``] of ``intervals`` with the same key.

    The key equality drives a hash or sort-merge semi join; the range test is a
    residual. NULL bounds never contain a point and inverted intervals contain
    nothing.
    """
    other_key = other_key or key
    right = intervals.select(
        F.col(other_key).alias("_iv_key"), F.col(lo).alias("_iv_lo"), F.col(hi).alias("_iv_hi")
    ).where(F.col("_iv_lo").isNotNull() & F.col("_iv_hi").isNotNull() & (F.col("_iv_lo") <= F.col("_iv_hi")))
    cond = (df[key] == right["_iv_key"]) & df[point].between(right["_iv_lo"], right["_iv_hi"])
    return df.join(right, cond, "left_semi")
