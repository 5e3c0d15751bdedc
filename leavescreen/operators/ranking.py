"""Deduplication, ranking and first/last-per-key selection."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = datetime.datetime(1970, 1, 1)


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); NULLs equal NULLs."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*cols).distinct()


def order_key(cols: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions for (column, descending) pairs, NULLs last in both
    directions."""
    out = []
    for name, desc in cols:
        out.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    return out


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each key by ``order`` (NULLs last).

    The order should be total for ranks that do not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order_key(order))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def _sortable(name: str) -> list[Column]:
    """Struct fields that order ascending like ``name`` with NULLs last: a
    NULL flag first, then the value."""
    c = F.col(name)
    return [c.isNull().alias(f"{name}__null"), c.alias(f"{name}__v")]


def descending_number(df: DataFrame, name: str) -> Column:
    """A number that orders ascending as ``name`` orders descending; for
    numeric, DATE and TIMESTAMP_NTZ columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return -F.timestamp_diff("MICROSECOND", F.lit(EPOCH), c)
    return -c


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """The first row of each key by ascending ``order`` (NULLs last).

    Written as a ``min`` over a struct of (null flag, value) pairs, so it is a
    mergeable aggregate: partial results are combined before the shuffle, and
    a key with very many rows costs no more memory than one with few.
    ``payload`` columns ride along; they act as the final tie-breakers.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    fields = []
    for name in order:
        fields.extend(_sortable(name))
    rest = [F.col(c).alias(f"{c}__p") for c in payload if c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields, *rest)).alias("_best"))
    out = [F.col(k) for k in keys]
    for c in payload:
        src = f"_best.{c}__v" if c in order else f"_best.{c}__p"
        out.append(F.col(src).alias(c))
    return best.select(*out)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the greatest ``newest`` wins; ties go to the smallest
    ``tiebreak`` values, then to the smallest remaining columns in column
    order, NULLs last throughout.

    Exact repeats collapse. Like :func:`first_per_key` this is a mergeable
    ``min`` over a struct, so it can also run as a streaming aggregate.
    """
    others = [c for c in df.columns if c not in keys]
    newest_col = F.col(newest)
    rank_fields = [newest_col.isNull().alias("_nn"), descending_number(df, newest).alias("_nv")]
    for name in tiebreak:
        rank_fields.extend(_sortable(name))
    # Remaining columns break any tie left, also NULLs last, so the pick is
    # the same whatever the row order.
    rest = []
    for c in others:
        rest.extend([F.col(c).isNull().alias(f"{c}__n"), F.col(c).alias(f"{c}__p")])
    best = df.groupBy(*keys).agg(F.min(F.struct(*rank_fields, *rest)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}__p").alias(c) for c in others]).select(
        *df.columns
    )
