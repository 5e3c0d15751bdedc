"""Scalar column expressions. All are built-in Spark expressions, so they run
inside whole-stage code generation and never call back into Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date_literal(value: dt.date | str | Column) -> Column:
    """A run date as a DATE column; strings must be ISO yyyy-MM-dd."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def text_key(number: Column | str, text: Column | str) -> Column:
    """Number as decimal text directly followed by the text, no separator.

    NULL when either part is NULL (``concat``, not ``concat_ws``), so rows with
    a missing part never match each other.
    """
    number = F.col(number) if isinstance(number, str) else number
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(number.cast("string"), text)


def final_signal(signal: Column, reviewer: Column, pattern: str, label: str) -> Column:
    """The signal, replaced by ``label`` when the reviewer matches ``pattern``
    in any letter case. A NULL reviewer keeps the signal."""
    return F.when(reviewer.ilike(pattern), F.lit(label)).otherwise(signal)


def lookback_cutoff(as_of: dt.date | str | Column, monday_days: int = 3, other_days: int = 1) -> Column:
    """First reception date inside the run's window: ``as_of`` minus
    ``monday_days`` on Mondays (reaching back over the weekend), otherwise
    minus ``other_days``. ``weekday`` numbers Monday 0."""
    day = as_date_literal(as_of)
    return F.date_sub(day, F.when(F.weekday(day) == 0, F.lit(monday_days)).otherwise(F.lit(other_days)))


def month_boundaries(start: Column, end: Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    2023-10-31 to 2024-01-15 gives 3; elapsed-month functions such as
    ``months_between`` would give 2.48.
    """
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def lacks_prefixes(text: Column, prefixes: tuple[str, ...]) -> Column:
    """TRUE when the upper-cased text starts with none of ``prefixes``.

    No trimming is done, and a NULL text gives NULL (so a rule built on it
    rejects the row).
    """
    upper = F.upper(text)
    hit = None
    for prefix in prefixes:
        test = upper.startswith(prefix)
        hit = test if hit is None else (hit | test)
    return ~hit


def valid_period(lo: Column, hi: Column) -> Column:
    """TRUE for a closed period with both bounds and ``lo <= hi``; never NULL."""
    return F.coalesce(lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.lit(False))


def period_days(lo: Column, hi: Column) -> Column:
    """Length in days of a valid closed period, NULL otherwise."""
    return F.when(valid_period(lo, hi), F.datediff(hi, lo) + 1)
