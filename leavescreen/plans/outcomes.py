"""How leaves were resolved in the end, set against the model's scores and against
who prescribed them. A leave went badly when it was rejected or reduced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.functions.columns import text_key
from leavescreen.operators.joins import bounded_broadcast
from leavescreen.policy import DEFAULT_POLICY, Policy
from leavescreen.sources.checkpoints import checkpointed

Tables = dict[str, DataFrame]

# The pieces into which the range of scores is cut for running totals.
SCORE_PIECES = 4096


def resolved_predictions(predictions: DataFrame, t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Predictions with the request that shares their text key, where that is a
    first leave and resolved; ``bad`` tells how."""
    own = [c for c in predictions.columns if c not in ("request_no", "member_id")]
    p = predictions.select(*own, text_key("request_no", "member_id").alias("p_key"))
    q = t["requests"].where(F.col("continuation") == policy.first_leave_flag).select(
        text_key("request_no", "member_id").alias("q_key"), "first_leave_id", "diagnosis_group", "days_requested"
    )
    leaves = t["leaves"].where("resolution_code IS NOT NULL").select(
        "leave_id", F.col("resolution_code").isin(*policy.bad_predecessor_resolutions).alias("bad")
    )
    pairs = p.join(q.distinct(), F.col("p_key") == F.col("q_key"))
    return pairs.join(leaves, F.col("first_leave_id") == F.col("leave_id")).drop("p_key", "q_key", "first_leave_id")


def _number_of(rows: Column) -> Column:
    return F.sum(rows.cast("bigint"))


def _running_totals(scores: DataFrame, score: str, totals: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Add up each column of ``totals`` over all rows with a score up to the row's own.

    ``scores`` has one row for each score (and value of ``by``). They are added up
    within pieces of the range of scores, and then from piece to piece. So no task
    sorts all scores.
    """
    # Scores lie between 0 and 1. Others would only make the first or last piece larger.
    place = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)) * SCORE_PIECES)
    scores = scores.withColumn("_piece", place)
    before = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = scores.groupBy(*by, "_piece").agg(*[F.sum(c).alias(c) for c in totals])
    pieces = pieces.select(*by, "_piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in totals])
    up_to = Window.partitionBy(*by, "_piece").orderBy(score)
    sums = {name: F.col(f"_{c}_before") + F.sum(c).over(up_to) for c, name in totals.items()}
    return scores.join(bounded_broadcast(pieces), [*by, "_piece"]).withColumns(sums).drop("_piece", *[f"_{c}_before" for c in totals])


def score_threshold_curve(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For every cut-off of the model's score, how many resolved leaves would be
    green, and how many of those went badly.

    Each leave counts once, with its latest score (the highest of that day). The
    totals need no task that sorts all scores.
    """
    scored = t["predictions"].where("score IS NOT NULL AND NOT isnan(score)")
    rows = resolved_predictions(scored.select("request_no", "member_id", "predicted_on", "score"), t, policy)
    leaves = rows.groupBy("leave_id", "bad").agg(F.max(F.struct("predicted_on", "score")).alias("latest"))
    scores = leaves.groupBy(F.col("latest.score").alias("threshold")).agg(F.count("*").alias("n"), _number_of(F.col("bad")).alias("n_bad"))
    total = scores.agg(F.sum("n")).scalar()
    curve = _running_totals(scores, "threshold", {"n": "green", "n_bad": "bad_green"})
    return curve.select(
        "threshold", "green", "bad_green",
        (F.col("green") / total).alias("green_share"), (F.col("bad_green") / F.col("green")).alias("bad_share"),
    )


def prescriber_case_mix(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Prescribers with more rejected or reduced leaves than their cases explain.

    A case is expected to go badly as often as all cases with its diagnosis group
    and requested days do. A ratio above 1 says that a prescriber's went badly more
    often than such cases usually do, whatever their mix.
    """
    predictions = t["predictions"].where("prescriber_id IS NOT NULL").select("request_no", "member_id", "prescriber_id")
    cases = resolved_predictions(predictions, t, policy).distinct()
    sort = ["diagnosis_group", "days_requested"]
    own = cases.groupBy("prescriber_id", *sort).agg(F.count("*").alias("n"), _number_of(F.col("bad")).alias("n_bad"))
    usual = own.groupBy(*[F.col(c).alias(f"_{c}") for c in sort]).agg((F.sum("n_bad") / F.sum("n")).alias("rate"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sort]
    found = own.join(usual, same[0] & same[1]).groupBy("prescriber_id").agg(
        F.sum("n").alias("cases"), F.sum("n_bad").alias("bad"), F.sum(F.col("n") * F.col("rate")).alias("expected")
    )
    return found.withColumn("ratio", F.when(F.col("expected") != 0, F.col("bad") / F.col("expected")))


def model_monitoring(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per month, how far the model's scores have moved since the month before, and
    how well they tell leaves that went badly from others.

    ``drift`` is the largest distance between the two months' distributions
    (Kolmogorov-Smirnov). ``auc`` is the chance that a bad leave was scored higher
    than another one. A request counts once a month, with its latest score. Both
    figures come from running totals over the distinct scores of a month.
    """
    scored = t["predictions"].where("score IS NOT NULL AND NOT isnan(score) AND predicted_on IS NOT NULL")
    month = F.trunc("predicted_on", "month").alias("month")
    latest = scored.groupBy(month, "request_no", "member_id").agg(F.max(F.struct("predicted_on", "score")).alias("latest"))
    latest = checkpointed(latest.select("month", "request_no", "member_id", F.col("latest.score").alias("score")))
    in_time = Window.orderBy("month")
    months = latest.groupBy("month").agg(F.count("*").alias("scored")).select(
        "month", "scored", F.lag("scored").over(in_time).alias("scored_before"), F.lead("month").over(in_time).alias("next")
    )
    months = checkpointed(months)

    counts = latest.groupBy("month", "score").agg(F.count("*").alias("now"))
    request = F.struct("request_no", "member_id").alias("request")
    cases = resolved_predictions(latest.select("request_no", "member_id", "month", "score", request), t, policy)
    cases = cases.select("month", "score", "request", "leave_id", "bad").distinct()
    cases = cases.groupBy("month", "score").agg(_number_of(F.col("bad")).alias("bad"), _number_of(~F.col("bad")).alias("other"))
    earlier = counts.join(F.broadcast(months.where("next IS NOT NULL").select("month", "next")), "month")
    earlier = earlier.select(F.col("next").alias("month"), "score", F.col("now").alias("before"))
    kinds = ["now", "before", "bad", "other"]
    rows = counts.unionByName(earlier, True).unionByName(cases, True)
    rows = rows.groupBy("month", "score").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in kinds])

    sums = _running_totals(rows, "score", {"now": "now_up_to", "before": "before_up_to", "other": "other_up_to"}, by=("month",))
    sums = sums.join(F.broadcast(months.drop("next")), "month")
    apart = F.abs(F.col("now_up_to") / F.col("scored") - F.col("before_up_to") / F.col("scored_before"))
    # Twice the pairs in which the bad leave scored higher, so that an equal score counts one.
    won = F.sum(F.col("bad").cast("decimal(18, 0)") * (2 * F.col("other_up_to") - F.col("other")).cast("decimal(18, 0)"))
    found = sums.groupBy("month", "scored").agg(
        F.max(apart).alias("drift"), F.sum("bad").alias("bad"), F.sum("other").alias("other"), won.cast("double").alias("won")
    )
    pairs = F.col("bad").cast("double") * F.col("other")
    return found.select(
        "month", "scored", "drift", (F.col("bad") + F.col("other")).alias("cases"), "bad",
        F.when(pairs > 0, F.col("won") / (2 * pairs)).alias("auc"),
    )
