"""Evidence for reviewing the screening policy's day caps."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavescreen.functions.columns import period_days
from leavescreen.operators.joins import bounded_broadcast
from leavescreen.plans.screening import passing_rows
from leavescreen.policy import DEFAULT_POLICY, Policy
from leavescreen.sources.checkpoints import checkpointed

Tables = dict[str, DataFrame]


def cap_calibration(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per capped diagnosis code: first-leave requests within the cap whose
    leave is resolved, how many of those leaves ended rejected or reduced,
    and that share. A cap whose within-cap requests are often cut back is a
    candidate for tightening."""
    caps = t["day_caps"].select(F.col("diagnosis_code").alias("cap_code"), F.col("max_days").alias("cap"))
    q = t["requests"].where(F.col("continuation") == policy.first_leave_flag).select(
        "first_leave_id", "diagnosis_code", "days_requested"
    )
    within = q.join(bounded_broadcast(caps), q["diagnosis_code"] == caps["cap_code"], "inner").where(
        F.col("days_requested") <= F.col("cap")
    )
    leaves = t["leaves"].where(F.col("resolution_code").isNotNull()).select("leave_id", "resolution_code")
    joined = within.join(leaves, within["first_leave_id"] == leaves["leave_id"], "inner")
    bad = F.col("resolution_code").isin(*policy.bad_predecessor_resolutions)
    agg = joined.groupBy(F.col("cap_code").alias("diagnosis_code"), F.col("cap").alias("max_days")).agg(
        F.count(F.lit(1)).alias("resolved_within_cap"), F.count(F.when(bad, 1)).alias("cut_back")
    )
    return agg.withColumn("cut_back_share", F.col("cut_back") / F.col("resolved_within_cap"))


def leave_duration_by_diagnosis(t: Tables) -> DataFrame:
    """Per request diagnosis code and leave resolution: linked leaves with a
    counting approved period, and their total and average granted days."""
    q = t["requests"].select("first_leave_id", "diagnosis_code")
    leaves = t["leaves"].select(
        "leave_id", "resolution_code", period_days(F.col("approved_from"), F.col("approved_to")).alias("days")
    ).where(F.col("days").isNotNull())
    joined = q.join(leaves, q["first_leave_id"] == leaves["leave_id"], "inner")
    return joined.groupBy("diagnosis_code", "resolution_code").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.sum("days").cast("bigint").alias("granted_days"),
        F.avg("days").alias("mean_days"),
    )


def _widest_caps(caps: DataFrame, name: str) -> DataFrame:
    """The widest cap of each diagnosis code; NULL where a row sets no limit."""
    widest = F.when(F.count("*") == F.count("max_days"), F.max("max_days"))
    return caps.groupBy(F.col("diagnosis_code").alias(f"{name}_code")).agg(widest.alias(f"{name}_cap"))


def _within(name: str, limit: int) -> Column:
    cap = F.col(f"{name}_cap")
    return (F.col("q_days") < limit) & (cap.isNull() | (F.col("q_days") <= cap))


def policy_trial(
    t: Tables, as_of: dt.date, trial_caps: DataFrame, trial_limit: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """What other day limits would change in the report of ``as_of``.

    ``trial_caps`` takes the place of ``day_caps`` and ``trial_limit`` that of the
    general limit, which requests must stay below. For each diagnosis code the
    result counts the leaves that both limits let through (``kept``), those that
    only the trial does (``gained``) and those that only the present limits do
    (``lost``), and how those leaves were resolved.

    The rules run once, under limits as wide as the wider of the two. Each row
    that passes is then held against both.
    """
    present, trial = checkpointed(_widest_caps(t["day_caps"], "present")), checkpointed(_widest_caps(trial_caps, "trial"))
    # A code that either table leaves without a limit has none here.
    either = present.join(trial, F.col("present_code") == F.col("trial_code")).where("present_cap IS NOT NULL AND trial_cap IS NOT NULL")
    either = either.select(F.col("present_code").alias("diagnosis_code"), F.greatest("present_cap", "trial_cap").alias("max_days"))
    wide = replace(policy, max_days_exclusive=max(policy.max_days_exclusive, trial_limit))
    rows = passing_rows({**t, "day_caps": either}, as_of, wide).select("q_code", "q_days", F.col("l_leave_id").alias("passed_id")).distinct()

    for name, caps in (("present", present), ("trial", trial)):
        rows = rows.join(bounded_broadcast(caps), F.col("q_code") == F.col(f"{name}_code"), "left")
    entries = rows.groupBy("q_code", "passed_id").agg(
        F.bool_or(_within("present", policy.max_days_exclusive)).alias("now"), F.bool_or(_within("trial", trial_limit)).alias("then")
    ).where("now OR then")
    leaves = t["leaves"].select("leave_id", "resolution_code").distinct()
    change = F.when(F.col("now") & F.col("then"), "kept").when(F.col("then"), "gained").otherwise("lost")
    bad = F.col("resolution_code").isin(*policy.bad_predecessor_resolutions)
    return entries.join(leaves, F.col("passed_id") == F.col("leave_id")).groupBy(
        F.col("q_code").alias("diagnosis_code"), change.alias("change")
    ).agg(F.count("*").alias("leaves"), F.count("resolution_code").alias("resolved"), F.count_if(bad).alias("bad"))
