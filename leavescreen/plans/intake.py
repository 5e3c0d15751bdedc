"""Request and prediction intake: key matching, per-rule flags, current
request state, dashboards and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leavescreen import schemas
from leavescreen.functions.columns import as_date_literal, lookback_cutoff, text_key
from leavescreen.operators.joins import bounded_broadcast
from leavescreen.operators.ranking import latest_per_key
from leavescreen.plans import screening as S
from leavescreen.policy import DEFAULT_POLICY, Policy
from leavescreen.sources.loads import read_upserted, upsert

Tables = dict[str, DataFrame]


def concat_key_join(t: Tables) -> DataFrame:
    """Each prediction with every request sharing its concatenated
    number-and-member text key; unmatched predictions keep NULL request
    columns."""
    p = S._predictions(t)
    q = S._requests(t)
    return S._pair_key_join(p, q, "left").select(
        F.col("p_request_no").alias("request_no"),
        F.col("p_member_id").alias("member_id"),
        F.col("q_request_no").alias("req_request_no"),
        F.col("q_member_id").alias("req_member_id"),
        F.col("q_reviewer").alias("reviewer"),
        F.col("q_received_at").alias("received_at"),
    )


def key_collision_audit(t: Tables) -> DataFrame:
    """Prediction-request value combinations that match only through the
    concatenated key, with the rows carrying each side's values.

    Both sides are counted per (number, member) before the join, so a value
    repeated n and m times costs one joined row, not n x m.
    """
    p = t["predictions"].groupBy("request_no", "member_id").agg(F.count(F.lit(1)).alias("n_predictions"))
    q = t["requests"].groupBy(
        F.col("request_no").alias("req_request_no"), F.col("member_id").alias("req_member_id")
    ).agg(F.count(F.lit(1)).alias("n_requests"))
    cond = (text_key(p["request_no"], p["member_id"]) == text_key(q["req_request_no"], q["req_member_id"])) & (
        (p["request_no"] != q["req_request_no"]) | (p["member_id"] != q["req_member_id"])
    )
    return p.join(q, cond, "inner").select(
        "request_no", "member_id", "req_request_no", "req_member_id", "n_predictions", "n_requests"
    )


def _pairs(t: Tables) -> DataFrame:
    return S._pair_key_join(S._predictions(t), S._requests(t), "inner")


def recent_green_requests(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Matched requests received in the run's look-back window whose final
    signal (after the automatic-review override) is green."""
    cutoff = lookback_cutoff(as_of, policy.monday_lookback_days, policy.other_lookback_days)
    rows = _pairs(t).where((S.received_on() >= cutoff) & (S.signal_column(policy) == policy.green_signal))
    return rows.select(
        F.col("p_member_id").alias("member_id"),
        F.col("q_request_no").alias("request_no"),
        F.col("q_received_at").alias("received_at"),
        F.col("q_reviewer").alias("reviewer"),
    )


def _flag(expr) -> F.Column:
    return F.coalesce(expr, F.lit(False))


def request_rule_flags(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per matched prediction and request: the final signal and the outcome
    of the signal, reception, first-leave, type, days, channel and midwife
    rules (FALSE where a test is NULL)."""
    r = S.rule_exprs(policy, as_of)
    return _pairs(t).select(
        F.col("p_request_no").alias("request_no"),
        F.col("p_member_id").alias("member_id"),
        S.signal_column(policy).alias("final_signal"),
        _flag(r["R02"]).alias("green_signal"),
        _flag(r["R04"]).alias("reception_window"),
        _flag(r["R05"]).alias("first_leave"),
        _flag(r["R06"]).alias("leave_type_ok"),
        _flag(r["R07"]).alias("max_days"),
        _flag(r["R08"]).alias("electronic"),
        _flag(r["R09"]).alias("not_midwife"),
    )


def clinical_rule_flags(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per matched prediction and request: self-prescription, psychiatric
    limit and diagnosis-cap outcomes, with the cap that applies."""
    r = S.rule_exprs(policy, None)
    rows = S._with_caps(_pairs(t), t)
    return rows.select(
        F.col("p_request_no").alias("request_no"),
        F.col("p_member_id").alias("member_id"),
        F.col("q_code").alias("diagnosis_code"),
        F.col("q_days").alias("days_requested"),
        F.col("cap_max_days").alias("max_days"),
        _flag(r["R11"]).alias("not_self_prescribed"),
        _flag(r["R12"]).alias("psychiatric_limit"),
        _flag(r["R16"]).alias("diagnosis_cap"),
    )


def flagged_members(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Members with a flagged action: how many such rows and which codes."""
    flagged = t["member_actions"].where(F.col("action_code").isin(*policy.flagged_action_codes))
    return flagged.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("flagged_actions"),
        F.array_sort(F.collect_set("action_code")).alias("flagged_codes"),
    )


def diagnosis_cap_violations(t: Tables) -> DataFrame:
    """Per capped code (all of them): requests with the exact code, those
    over the cap, and the largest request."""
    caps = t["day_caps"]
    q = t["requests"].select("diagnosis_code", "days_requested")
    c = caps.select(F.col("diagnosis_code").alias("cap_code"), F.col("max_days").alias("cap"))
    matched = q.join(bounded_broadcast(c), q["diagnosis_code"] == c["cap_code"], "inner")
    agg = matched.groupBy("cap_code").agg(
        F.count(F.lit(1)).alias("requests_with_code"),
        F.count(F.when(F.col("days_requested") > F.col("cap"), 1)).alias("over_cap"),
        F.max("days_requested").alias("max_requested"),
    )
    out = caps.join(agg, caps["diagnosis_code"] == agg["cap_code"], "left")
    return out.select(
        "diagnosis_code",
        "max_days",
        F.coalesce("requests_with_code", F.lit(0)).cast("bigint").alias("requests_with_code"),
        F.coalesce("over_cap", F.lit(0)).cast("bigint").alias("over_cap"),
        F.col("max_requested").cast("int"),
    )


# Requests are numbered as they arrive, so a load touches few ranges of numbers.
NUMBERS_PER_PART = 1_000_000


def request_part() -> Column:
    """The part of a stored table that a request belongs to."""
    return F.coalesce(F.floor(F.col("request_no") / NUMBERS_PER_PART), F.lit(-1)).cast("int")


def newest_requests(requests: DataFrame) -> DataFrame:
    """One row per (request_no, member_id): the most recently loaded version
    (ties: smallest reviewer, then smallest reception, NULLs last)."""
    return latest_per_key(requests, ["request_no", "member_id"], "loaded_at", ["reviewer", "received_at"])


def upsert_requests(spark: SparkSession, requests: DataFrame, path: str, load: int) -> None:
    """Merge a load of requests into the current-state table at ``path``.

    An older version never replaces a newer one, and applying a load again
    changes nothing.
    """
    upsert(spark, requests, path, load, request_part(), newest_requests)


def current_requests(spark: SparkSession, path: str) -> DataFrame:
    """The current-state table: one row per (request_no, member_id)."""
    return read_upserted(spark, path, schemas.REQUESTS)


def member_profile(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per requesting member with counts from every member table."""
    day = as_date_literal(as_of)

    def per_member(df: DataFrame, *aggs) -> DataFrame:
        return df.groupBy(F.col("member_id").alias("m")).agg(*aggs)

    req = per_member(t["requests"], F.count(F.lit(1)).alias("requests"))
    lv = per_member(t["leaves"], F.count(F.lit(1)).alias("leaves"))
    ct = per_member(
        t["contracts"],
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(day.between(F.col("valid_from"), F.col("valid_to")), 1)).alias("in_force"),
    )
    bn = per_member(
        t["beneficiaries"], F.count(F.lit(1)).alias("beneficiaries"), F.max("credited_months").alias("max_credited")
    )
    fl = per_member(
        t["member_actions"].where(F.col("action_code").isin(*policy.flagged_action_codes)),
        F.count(F.lit(1)).alias("flagged_actions"),
    )
    out = req
    for other in (lv, ct, bn, fl):
        out = out.join(other, "m", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("m").alias("member_id"),
        F.col("requests").cast("bigint"),
        F.coalesce("leaves", zero).cast("bigint").alias("leaves"),
        F.coalesce("contracts", zero).cast("bigint").alias("contracts"),
        F.coalesce("in_force", zero).cast("bigint").alias("in_force"),
        F.coalesce("beneficiaries", zero).cast("bigint").alias("beneficiaries"),
        F.col("max_credited").cast("int"),
        F.coalesce("flagged_actions", zero).cast("bigint").alias("flagged_actions"),
    )


# --------------------------------------------------------------------------
# Dashboards.
# --------------------------------------------------------------------------


def approx_distinct_members_daily(t: Tables, rsd: float | None = None) -> DataFrame:
    """Per reception day: rows and distinct members.

    By default the member count is exact: Spark plans a distinct count as a
    two-level aggregate (first per day and member, then per day), which
    scales like any grouped count, and a sketch could not promise a fixed
    error bound on every day. Pass ``rsd`` to use a HyperLogLog++ sketch with
    that relative standard deviation instead.
    """
    members = F.countDistinct("member_id") if rsd is None else F.approx_count_distinct("member_id", rsd)
    return t["requests"].groupBy(F.to_date("received_at").alias("received_on")).agg(
        F.count(F.lit(1)).alias("row_count"),
        members.cast("double").alias("members_estimate"),
    )


def approx_days_quantiles_by_diagnosis(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per diagnosis code: requests with days, and approximate median and
    90th percentile of requested days (values taken from the data)."""
    q = t["requests"].where(F.col("days_requested").isNotNull())
    agg = q.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("days_requested", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "diagnosis_code",
        "requests",
        F.col("_p")[0].cast("double").alias("p50"),
        F.col("_p")[1].cast("double").alias("p90"),
    )


def approx_top_diagnoses(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` most frequent diagnosis codes with their counts.

    The counts are exact: a per-code aggregate combines map-side, and its
    size is the number of distinct codes, so exactness costs nothing extra.
    """
    counts = (
        t["requests"]
        .where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code")
        .agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    )
    top = counts.orderBy(F.col("rows_estimate").desc(), F.col("diagnosis_code").asc()).limit(k)
    w = Window.orderBy(F.col("rows_estimate").desc(), F.col("diagnosis_code").asc())
    return top.withColumn("rank_no", F.row_number().over(w).cast("int"))


def autovis_daily_share(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per reception day: requests and those handled by an automatic reviewer."""
    auto = F.col("reviewer").ilike(policy.auto_review_pattern)
    agg = t["requests"].groupBy(F.to_date("received_at").alias("received_on")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(auto, 1)).alias("auto_reviewed")
    )
    return agg.withColumn("share", F.col("auto_reviewed") / F.col("requests"))


def signal_daily_counts(t: Tables) -> DataFrame:
    """Per scoring day and signal: predictions and distinct requests."""
    return t["predictions"].groupBy("predicted_on", "signal").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("request_no", "member_id").alias("requests")
    )


def signal_changes(t: Tables) -> DataFrame:
    """Consecutive scorings of a request whose signals differ."""
    pairs = t["predictions"].select("request_no", "member_id", "predicted_on", "signal").distinct()
    w = Window.partitionBy("request_no", "member_id").orderBy(
        F.col("predicted_on").asc_nulls_last(), F.col("signal").asc_nulls_last()
    )
    prev = pairs.select(
        "request_no",
        "member_id",
        F.lag("predicted_on").over(w).alias("from_day"),
        F.lag("signal").over(w).alias("from_signal"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
        F.col("predicted_on").alias("to_day"),
        F.col("signal").alias("to_signal"),
    )
    return prev.where(F.col("_has_prev").isNotNull() & ~F.col("from_signal").eqNullSafe(F.col("to_signal"))).drop(
        "_has_prev"
    )


def prescriber_volume(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per prescriber: predictions, members, green ones and self-prescriptions."""
    return t["predictions"].groupBy("prescriber_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.countDistinct("member_id").alias("members"),
        F.count(F.when(F.col("signal") == policy.green_signal, 1)).alias("green"),
        F.count(F.when(F.col("prescriber_id") == F.col("member_id"), 1)).alias("self_prescribed"),
    )


def prescriber_outliers(t: Tables, min_requests: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Prescribers whose mean requested days lies more than ``z_limit``
    sample standard deviations above the mean over prescribers with at
    least ``min_requests`` matched requests."""
    rows = _pairs(t).where(F.col("p_prescriber_id").isNotNull() & F.col("q_days").isNotNull())
    per = (
        rows.groupBy(F.col("p_prescriber_id").alias("prescriber_id"))
        .agg(F.count(F.lit(1)).alias("requests"), F.avg("q_days").alias("mean_days"))
        .where(F.col("requests") >= min_requests)
    )
    stats = per.agg(F.avg("mean_days").alias("_m"), F.stddev_samp("mean_days").alias("_s")).withColumn("_k", F.lit(0))
    joined = per.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k")
    z = (F.col("mean_days") - F.col("_m")) / F.col("_s")
    return joined.where(F.col("_s").isNotNull() & (F.col("_s") != 0) & (z > z_limit)).select(
        "prescriber_id", "requests", "mean_days", z.alias("z")
    )

