"""Finding the member behind a mistyped id.

Two ids are one slip apart when one character was left out, added, replaced or
swapped with its neighbour. Then they become equal when at most one character is
deleted from each. So every id is filed under itself and under each way of
deleting one character, and only ids that meet there are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]

# Tables that name known members, and those whose rows the screening misses when the id is wrong.
KNOWING = ("leaves", "contracts")
ASKING = ("requests", "predictions", "beneficiaries", "member_actions")


def _filed(ids: DataFrame, name: str) -> DataFrame:
    without_one = f"transform(sequence(1, length({name})), i -> concat(left({name}, i - 1), substring({name}, i + 1)))"
    places = f"array_distinct(concat(array({name}), if(length({name}) > 0, {without_one}, array())))"
    return ids.select(name, F.explode(F.expr(places)).alias("place"))


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one slip turns the text in column ``a`` into that in ``b``."""
    swapped = (
        f"exists(sequence(1, greatest(length({a}) - 1, 1)), i -> "
        f"concat(left({a}, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)) = {b})"
    )
    return (F.levenshtein(a, b) == 1) | ((F.col(a) != F.col(b)) & (F.length(a) == F.length(b)) & F.expr(swapped))


def orphan_id_repair(t: Tables) -> DataFrame:
    """Known members one slip away from each id that no leave and no contract has.

    ``orphan_rows`` counts the rows that carry the wrong id, ``candidates`` the
    members it may stand for. ``linked_leaves`` counts the member's leaves that
    requests under the wrong id name, which settles most cases.
    """
    known = reduce(DataFrame.union, [t[name].select(F.col("member_id").alias("known_id")) for name in KNOWING]).distinct()
    asked = reduce(DataFrame.union, [t[name].select(F.col("member_id").alias("orphan_id")) for name in ASKING])
    orphans = asked.groupBy("orphan_id").agg(F.count("*").alias("orphan_rows"))
    orphans = orphans.join(known, F.col("orphan_id") == F.col("known_id"), "left_anti")

    met = _filed(orphans, "orphan_id").join(_filed(known, "known_id"), "place").select("orphan_id", "known_id").distinct()
    pairs = met.where(one_slip_apart("orphan_id", "known_id"))
    counts = pairs.groupBy(F.col("orphan_id").alias("_orphan")).agg(F.count("*").alias("candidates"))

    named = t["requests"].select(F.col("member_id").alias("_by"), F.col("first_leave_id").alias("_leave")).distinct()
    named = named.join(orphans.select(F.col("orphan_id").alias("_by")), "_by", "left_semi")
    leaves = t["leaves"].select("leave_id", F.col("member_id").alias("_of"))
    links = named.join(leaves, F.col("_leave") == F.col("leave_id")).groupBy("_by", "_of").agg(F.count("*").alias("linked"))

    return (
        pairs.join(orphans, "orphan_id")
        .join(counts, F.col("orphan_id") == F.col("_orphan"))
        .join(links, (F.col("orphan_id") == F.col("_by")) & (F.col("known_id") == F.col("_of")), "left")
        .select("orphan_id", "known_id", "orphan_rows", "candidates", F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked_leaves"))
    )
