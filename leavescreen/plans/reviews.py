"""Medical review records: reason labels, deduplication, ranking and the
first review of each leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.operators.joins import bounded_broadcast
from leavescreen.operators.ranking import dedupe, first_per_key, rank_within

Tables = dict[str, DataFrame]

REVIEW_COLUMNS = ["leave_id", "justification", "reason_code", "reviewed_at", "reason_label", "reason_detail"]
# Ranking order of a leave's distinct reviews, every key NULLs last.
REVIEW_ORDER = ["reviewed_at", "justification", "reason_code", "reason_label", "reason_detail"]


def review_reasons(t: Tables) -> DataFrame:
    """Every review with the label and detail of its reason code; a code
    listed twice doubles its reviews, an unknown code gives NULLs."""
    reasons = t["reasons"].select(F.col("reason_code").alias("r_code"), "reason_label", "reason_detail")
    reviews = t["reviews"]
    joined = reviews.join(bounded_broadcast(reasons), reviews["reason_code"] == F.col("r_code"), "left")
    return joined.select(*REVIEW_COLUMNS)


def dedupe_reviews(t: Tables) -> DataFrame:
    """Distinct rows of :func:`review_reasons` over all six columns."""
    return dedupe(review_reasons(t), REVIEW_COLUMNS)


def rank_reviews(t: Tables) -> DataFrame:
    """Distinct reviews numbered 1, 2, ... per leave, earliest first."""
    return rank_within(dedupe_reviews(t), ["leave_id"], [(c, False) for c in REVIEW_ORDER], "review_rank")


def first_review(t: Tables) -> DataFrame:
    """The rank-1 distinct review of each leave.

    Computed as a per-leave minimum over the ranking key rather than a
    window, so a leave with very many reviews is reduced before the shuffle.
    Deduplication is unnecessary here: identical rows give the same minimum.
    """
    return first_per_key(review_reasons(t), ["leave_id"], REVIEW_ORDER, REVIEW_COLUMNS).select(*REVIEW_COLUMNS)


def first_review_report(t: Tables) -> DataFrame:
    """Each request with the first review of its first leave (NULLs when the
    leave has none); one output row per request row."""
    fr = first_review(t).withColumnRenamed("leave_id", "fr_leave_id")
    q = t["requests"].select("request_no", "member_id", "first_leave_id")
    joined = q.join(fr, q["first_leave_id"] == fr["fr_leave_id"], "left")
    return joined.select(
        "request_no",
        "member_id",
        "first_leave_id",
        "justification",
        "reason_code",
        "reason_label",
        "reason_detail",
        "reviewed_at",
    )


def review_turnaround(t: Tables) -> DataFrame:
    """Hours from a request's reception to the first review of its first
    leave (the leave's smallest non-NULL review stamp)."""
    first = (
        t["reviews"]
        .where(F.col("reviewed_at").isNotNull())
        .groupBy(F.col("leave_id").alias("fr_leave_id"))
        .agg(F.min("reviewed_at").alias("first_reviewed_at"))
    )
    q = t["requests"].where(F.col("received_at").isNotNull() & F.col("first_leave_id").isNotNull())
    joined = q.join(first, q["first_leave_id"] == first["fr_leave_id"], "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("first_reviewed_at"))
    return joined.select(
        "request_no",
        "member_id",
        "received_at",
        "first_reviewed_at",
        (micros / F.lit(3_600_000_000.0)).alias("hours"),
    )


def reason_label_frequency(t: Tables) -> DataFrame:
    """Per reason label (NULL for unknown or missing codes): review rows and
    distinct leaves."""
    return (
        review_reasons(t)
        .groupBy("reason_label")
        .agg(F.count(F.lit(1)).alias("reviews"), F.countDistinct("leave_id").alias("distinct_leaves"))
    )
