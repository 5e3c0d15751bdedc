"""Operators on closed date intervals grouped by a key.

Members with very long histories make "compare every interval with every
other of the same key" quadratic. These operators avoid that:

* Coverage questions are answered from per-(key, day) aggregates: an interval
  is exploded into its days, or reduced to +1/-1 events at its ends, and the
  aggregation runs with map-side combining, so a hot key is spread over its
  days instead of landing in one task.
* Island merging first collapses identical periods, so a key's work is
  bounded by its distinct (start, end) pairs, which the calendar bounds.

Intervals are closed; an interval counts only with both bounds and lo <= hi.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.functions.columns import valid_period

FAR_FUTURE = "9999-12-31"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def order_key(order: Column, ident: Column) -> Column:
    """A whole ``order`` and a BIGINT ``ident`` as one number that sorts by order, then by ident.

    Spark aggregates numbers in a hash table and structs only after a sort, which
    would hold all rows of a key with very many.
    """
    return order.cast("decimal(10,0)") * F.lit(Decimal(2**64)) + ident.cast("decimal(19,0)")


def exists_other_not_later(lo: Column, hi: Column, my_order: Column, my_ident: Column) -> Column:
    """TRUE when a group holds a row other than ``my_ident`` whose order is <=
    ``my_order``; FALSE when it does not or the group is empty.

    ``lo`` is the group's smallest ``order_key(order, ident)``, ``hi`` its
    largest ``order_key(-order, ident)``: both have the smallest order, with the
    smallest and the largest ident reaching it. An order equal to mine
    qualifies unless the only row reaching it is this row itself.
    """
    only_me = (lo == order_key(my_order, my_ident)) & (hi == order_key(-my_order, my_ident))
    return F.coalesce((lo <= order_key(my_order, F.lit(2**63 - 1))) & ~only_me, F.lit(False))


def merge_periods(
    df: DataFrame,
    keys: Sequence[str],
    lo: str,
    hi: str,
    open_ended: bool = False,
) -> DataFrame:
    """Merge each key's intervals that overlap or touch (one starts the day
    after another ends) into maximal islands.

    Returns ``keys`` + ``start``, ``end`` and ``rows`` (input rows merged,
    repeats counted). With ``open_ended`` a NULL upper bound means the interval
    never ends; ``end`` is then NULL for the island that contains it.

    Identical periods are collapsed first (an aggregate with map-side
    combining), so the window that finds island breaks sees at most one row per
    distinct period of a key, whatever the key's row count.
    """
    upper = F.coalesce(F.col(hi), F.lit(FAR_FUTURE).cast("date")) if open_ended else F.col(hi)
    periods = df.select(*_cols(keys), F.col(lo).alias("_lo"), upper.alias("_hi")).where(
        valid_period(F.col("_lo"), F.col("_hi"))
    )
    distinct = periods.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_lo", "_hi")
    prior_end = F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = distinct.withColumn(
        "_new", F.when(prior_end.isNull() | (F.col("_lo") > F.date_add(prior_end, 1)), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = starts.groupBy(*keys, "_island").agg(
        F.min("_lo").alias("start"), F.max("_hi").alias("end"), F.sum("_n").alias("rows")
    )
    end = F.col("end")
    if open_ended:
        end = F.when(end == F.lit(FAR_FUTURE).cast("date"), F.lit(None).cast("date")).otherwise(end)
    return islands.select(*_cols(keys), "start", end.alias("end"), F.col("rows").cast("bigint").alias("rows"))


def day_deltas(df: DataFrame, keys: Sequence[str], lo: str, hi: str, weight: Column | None = None) -> DataFrame:
    """+weight on the first day and -weight on the day after the last day of
    each valid interval, summed per (keys, day).

    A running sum of ``delta`` ordered by day gives how many intervals cover
    each day. The result has at most two rows per interval end day of a key.
    """
    w = weight if weight is not None else F.lit(1)
    valid = df.where(valid_period(F.col(lo), F.col(hi)))
    events = valid.select(
        *_cols(keys),
        F.explode(
            F.array(
                F.struct(F.col(lo).alias("day"), w.cast("bigint").alias("delta")),
                F.struct(F.date_add(F.col(hi), 1).alias("day"), (-w).cast("bigint").alias("delta")),
            )
        ).alias("_e"),
    ).select(*_cols(keys), "_e.day", "_e.delta")
    return events.groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))


def peak_concurrency(df: DataFrame, keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Per key, the largest number of valid intervals covering one same day
    (``peak``) and the earliest day reaching it (``peak_day``)."""
    deltas = day_deltas(df, keys, lo, hi)
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.withColumn("_cover", F.sum("delta").over(w))
    best = running.groupBy(*keys).agg(
        F.max(F.struct(F.col("_cover").alias("c"), (-F.unix_date("day")).alias("d"))).alias("_b")
    )
    return best.select(
        *_cols(keys),
        F.col("_b.c").cast("bigint").alias("peak"),
        F.date_from_unix_date(-F.col("_b.d")).alias("peak_day"),
    )


def gaps_between(islands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Uncovered spans between consecutive islands of a key (``start``,
    ``end``; a NULL end is open and can only be last)."""
    w = Window.partitionBy(*keys).orderBy("start")
    nxt = islands.withColumn("_next", F.lead("start").over(w))
    gaps = nxt.where(F.col("_next").isNotNull() & F.col("end").isNotNull())
    return gaps.select(
        *_cols(keys),
        F.date_add("end", 1).alias("gap_from"),
        F.date_sub("_next", 1).alias("gap_to"),
        F.datediff(F.col("_next"), F.col("end")).cast("int").alias("_d"),
    ).select(*_cols(keys), "gap_from", "gap_to", (F.col("_d") - 1).cast("int").alias("gap_days"))
