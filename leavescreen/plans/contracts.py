"""Contract periods: coverage gaps, the contract at a leave's issue date,
overlapping periods, in-force pairs and the tenure used by the screening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.functions.columns import as_date_literal, month_boundaries
from leavescreen.operators.intervals import FAR_FUTURE, gaps_between, merge_periods
from leavescreen.operators.joins import heavy_keys, join_in_parts
from leavescreen.plans.screening import tenure_months
from leavescreen.policy import DEFAULT_POLICY, Policy

Tables = dict[str, DataFrame]


def contract_coverage_gaps(t: Tables) -> DataFrame:
    """Per member, runs of days between contract periods that no contract
    covers. A NULL end is open-ended; rows without a start or inverted are
    ignored."""
    islands = merge_periods(t["contracts"], ["member_id"], "valid_from", "valid_to", open_ended=True)
    return gaps_between(islands, ["member_id"])


def contract_at_issue(t: Tables) -> DataFrame:
    """Per leave, the member's contract that most recently started on or
    before the issue date (ties: later or open end first, then smallest plan),
    and whether it was still running then.

    The contracts are settled first: one for each start day of a member, which
    counts until the member's next start. Each leave then meets one contract at
    most, so the leaves need no grouping.
    """
    order = F.struct(
        F.col("valid_to").isNotNull().alias("a"),
        (-F.unix_date("valid_to")).alias("b"),
        F.col("plan_code").isNull().alias("c"),
        F.col("plan_code").alias("plan_code"),
        F.col("valid_to").alias("valid_to"),
    )
    started = t["contracts"].where("valid_from IS NOT NULL").groupBy(F.col("member_id").alias("c_member"), "valid_from")
    starts = Window.partitionBy("c_member").orderBy("valid_from")
    best = started.agg(F.min(order).alias("k")).select(
        "c_member", "valid_from", "k.valid_to", "k.plan_code", F.lead("valid_from").over(starts).alias("next_from")
    )
    issued = F.col("issued_on")
    counts = (F.col("valid_from") <= issued) & (F.col("next_from").isNull() | (issued < F.col("next_from")))
    leaves = t["leaves"].select("leave_id", "member_id", "issued_on")
    heavy = heavy_keys(leaves, "member_id")
    found = join_in_parts(leaves, best, "member_id", "c_member", deal="leave_id", how="left", heavy=heavy, condition=counts)
    running = F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= issued))
    return found.select("leave_id", "valid_from", "valid_to", "plan_code", running.alias("running"))


def overlapping_contracts(t: Tables) -> DataFrame:
    """Unordered pairs of different contract rows of one member whose
    periods (NULL end = open) share a day; exact repeats pair with each
    other.

    Identical rows are counted first, so a pair of distinct rows is emitted
    n1 x n2 times and a row repeated n times pairs with itself n(n-1)/2
    times, without numbering rows.
    """
    far = F.lit(FAR_FUTURE).cast("date")
    rows = t["contracts"].where(
        F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
    )
    counted = rows.groupBy("member_id", "valid_from", "valid_to", "plan_code").agg(F.count(F.lit(1)).alias("n"))
    # A total order on distinct rows: start, end (NULL last), plan (NULL last).
    order = F.struct(
        F.col("valid_from"),
        F.col("valid_to").isNull(),
        F.col("valid_to"),
        F.col("plan_code").isNull(),
        F.col("plan_code"),
    )
    a = counted.select(
        F.col("member_id"),
        F.col("valid_from").alias("a_from"),
        F.col("valid_to").alias("a_to"),
        F.col("n").alias("a_n"),
        order.alias("a_key"),
    )
    b = counted.select(
        F.col("member_id").alias("b_member"),
        F.col("valid_from").alias("b_from"),
        F.col("valid_to").alias("b_to"),
        F.col("n").alias("b_n"),
        order.alias("b_key"),
    )
    overlap = (a["a_from"] <= F.coalesce(b["b_to"], far)) & (b["b_from"] <= F.coalesce(a["a_to"], far))
    pairs = a.join(b, (a["member_id"] == b["b_member"]) & (a["a_key"] < b["b_key"]) & overlap, "inner").select(
        "member_id", "a_from", "a_to", "b_from", "b_to", (F.col("a_n") * F.col("b_n")).alias("copies")
    )
    selfs = counted.where(F.col("n") > 1).select(
        "member_id",
        F.col("valid_from").alias("a_from"),
        F.col("valid_to").alias("a_to"),
        F.col("valid_from").alias("b_from"),
        F.col("valid_to").alias("b_to"),
        (F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("copies"),
    )
    allp = pairs.unionByName(selfs)
    # first = smaller start, then smaller end with NULL (open) last.
    a_first = (F.col("a_from") < F.col("b_from")) | (
        (F.col("a_from") == F.col("b_from")) & (F.coalesce(F.col("a_to"), far) <= F.coalesce(F.col("b_to"), far))
    )
    out = allp.select(
        "member_id",
        F.when(a_first, F.col("a_from")).otherwise(F.col("b_from")).alias("first_from"),
        F.when(a_first, F.col("a_to")).otherwise(F.col("b_to")).alias("first_to"),
        F.when(a_first, F.col("b_from")).otherwise(F.col("a_from")).alias("second_from"),
        F.when(a_first, F.col("b_to")).otherwise(F.col("a_to")).alias("second_to"),
        "copies",
    )
    return out.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_i", "copies")


def contract_in_force_pairs(t: Tables) -> DataFrame:
    """Each leave with every contract of its member whose closed period
    contains the issue date; repeated contracts repeat the pair."""
    leaves = t["leaves"].select("leave_id", "member_id", "issued_on")
    c = t["contracts"].select(F.col("member_id").alias("c_member"), "valid_from", "valid_to", "plan_code")
    cond = (leaves["member_id"] == c["c_member"]) & leaves["issued_on"].between(c["valid_from"], c["valid_to"])
    return leaves.join(c, cond, "inner").select("leave_id", "member_id", "valid_from", "valid_to", "plan_code")


def member_tenure(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per contract row and each beneficiary of the member (or one row of
    NULL credit when there is none): the tenure the accreditation rule tests."""
    day = as_date_literal(as_of)
    c = t["contracts"].select("member_id", "valid_from")
    b = t["beneficiaries"].select(F.col("member_id").alias("b_member"), "beneficiary_id", "credited_months")
    joined = c.join(b, c["member_id"] == b["b_member"], "left")
    tenure = tenure_months(F.col("credited_months"), F.col("valid_from"), day)
    return joined.select(
        "member_id",
        "beneficiary_id",
        "credited_months",
        "valid_from",
        month_boundaries(F.col("valid_from"), day).cast("int").alias("months_since_start"),
        tenure.cast("bigint").alias("tenure"),
        F.coalesce(tenure > policy.min_tenure_months, F.lit(False)).alias("passes"),
    )
