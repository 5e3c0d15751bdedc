"""Prescribers and employers that share more members than chance explains."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.functions.columns import text_key
from leavescreen.operators.components import components
from leavescreen.sources.checkpoints import checkpointed

Tables = dict[str, DataFrame]


def shared_members(t: Tables) -> DataFrame:
    """The distinct (prescriber_id, employer_id, member_id) of predicted requests and their leaves."""
    p = t["predictions"].where("prescriber_id IS NOT NULL").select(text_key("request_no", "member_id").alias("p_key"), "prescriber_id")
    q = t["requests"].select(text_key("request_no", "member_id").alias("q_key"), "first_leave_id")
    leaves = t["leaves"].where("employer_id IS NOT NULL AND member_id IS NOT NULL").select("leave_id", "employer_id", "member_id")
    rows = p.join(q, F.col("p_key") == F.col("q_key")).join(leaves, F.col("first_leave_id") == F.col("leave_id"))
    return rows.select("prescriber_id", "employer_id", "member_id").distinct()


def prescriber_employer_rings(t: Tables, min_members: int = 3, min_ratio: float = 3) -> DataFrame:
    """Linked pairs of a prescriber and an employer, and the ring each pair belongs to.

    If members chose prescribers whatever their employer, a pair would share
    ``expected`` members. A pair is linked when it shares at least ``min_members``
    and at least ``min_ratio`` times the expected number. Links that meet form a
    ring, named by its smallest prescriber.
    """
    shared = checkpointed(shared_members(t))
    everyone = shared.select(F.count_distinct("member_id")).first()[0]

    def members_of(column: str) -> DataFrame:
        own = shared.select(column, "member_id").distinct()
        return own.groupBy(F.col(column).alias(f"_{column}")).agg(F.count("*").alias(f"{column}_members"))

    pairs = shared.groupBy("prescriber_id", "employer_id").agg(F.count("*").alias("members")).where(F.col("members") >= min_members)
    for column in ("prescriber_id", "employer_id"):
        pairs = pairs.join(members_of(column), F.col(column) == F.col(f"_{column}"))
    # Compared as whole numbers: members / (prescriber's * employer's / everyone) >= ratio.
    ratio = Fraction(str(min_ratio))
    product = F.expr("cast(prescriber_id_members as decimal(15, 0)) * cast(employer_id_members as decimal(15, 0))")
    enough = F.col("members").cast("decimal(15, 0)") * F.lit(everyone * ratio.denominator) >= product * F.lit(ratio.numerator)
    expected = F.col("prescriber_id_members") * F.col("employer_id_members") / F.lit(everyone)
    links = checkpointed(pairs.where(enough).select("prescriber_id", "employer_id", "members", expected.alias("expected")))
    # A prescriber and an employer with the same id are two nodes; prescribers sort first.
    prescriber, employer = F.concat(F.lit("1"), "prescriber_id"), F.concat(F.lit("2"), "employer_id")
    rings = components(links.select(prescriber.alias("a"), employer.alias("b")))
    found = links.join(rings, prescriber == F.col("node"))
    return found.select(F.expr("substring(component, 2)").alias("ring_id"), "prescriber_id", "employer_id", "members", "expected")
