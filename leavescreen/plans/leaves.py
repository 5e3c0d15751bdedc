"""Leave-history analytics: member summaries, episodes, coverage, chains,
rolling counts and per-leave flags.

A leave's counting period is [approved_from, approved_to] with both bounds
and approved_from <= approved_to; its length is the number of days in it.
One member can hold a tenth of all leaves, so per-member work is first
reduced to per-(member, day) or per-distinct-period aggregates, whose size
the calendar bounds, before any window runs over a member.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavescreen.functions.columns import as_date_literal, lacks_prefixes, period_days, valid_period
from leavescreen.operators.intervals import day_deltas, merge_periods, peak_concurrency
from leavescreen.operators.joins import within_interval
from leavescreen.plans.leave_history import history_flags
from leavescreen.policy import DEFAULT_POLICY, Policy

Tables = dict[str, DataFrame]

# Resolutions whose approved period means the member was actually on leave.
GRANTED_RESOLUTIONS = (1, 4)


def _granted_days():
    return period_days(F.col("approved_from"), F.col("approved_to"))


def member_leave_summary(t: Tables) -> DataFrame:
    """Per member: leaves, outcome counts, granted days and issue range."""
    res = F.col("resolution_code")
    return t["leaves"].groupBy("member_id").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.count(F.when(res == 1, 1)).alias("approved"),
        F.count(F.when(res == 2, 1)).alias("rejected"),
        F.count(F.when(res == 4, 1)).alias("reduced"),
        F.count(F.when(res.isNull(), 1)).alias("pending"),
        F.coalesce(F.sum(_granted_days()), F.lit(0)).cast("bigint").alias("granted_days"),
        F.min("issued_on").alias("first_issued"),
        F.max("issued_on").alias("last_issued"),
    )


def top_members_by_leaves(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` members with most leaves, ties cut by member id."""
    counts = t["leaves"].groupBy("member_id").agg(F.count(F.lit(1)).alias("leaves"))
    top = counts.orderBy(F.col("leaves").desc(), F.col("member_id").asc()).limit(k)
    w = Window.orderBy(F.col("leaves").desc(), F.col("member_id").asc())
    return top.withColumn("rank_no", F.row_number().over(w).cast("int"))


def leave_episodes(t: Tables) -> DataFrame:
    """Each member's counting periods merged where they overlap or follow
    day after day."""
    islands = merge_periods(t["leaves"], ["member_id"], "approved_from", "approved_to")
    return islands.select(
        "member_id",
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        F.col("rows").alias("leaves"),
        (F.datediff("end", "start") + 1).cast("int").alias("days"),
    )


def _granted_islands(t: Tables) -> DataFrame:
    granted = t["leaves"].where(F.col("resolution_code").isin(*GRANTED_RESOLUTIONS))
    return merge_periods(granted, ["member_id"], "approved_from", "approved_to")


def member_covered_days(t: Tables) -> DataFrame:
    """Per member and calendar year, distinct days on granted leave."""
    islands = _granted_islands(t)
    per_year = islands.withColumn("cal_year", F.explode(F.sequence(F.year("start"), F.year("end"))))
    year_start = F.make_date(F.col("cal_year"), F.lit(1), F.lit(1))
    year_end = F.make_date(F.col("cal_year"), F.lit(12), F.lit(31))
    days = F.datediff(F.least("end", year_end), F.greatest("start", year_start)) + 1
    return (
        per_year.groupBy("member_id", "cal_year")
        .agg(F.sum(days).alias("covered_days"))
        .select("member_id", F.col("cal_year").cast("int"), F.col("covered_days").cast("int"))
        .where(F.col("covered_days") > 0)
    )


def daily_active_leaves(
    t: Tables,
    from_date: dt.date = dt.date(2022, 1, 1),
    to_date: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Per day in the range: granted leaves running, and members on leave.

    Both come from +1/-1 events summed per day (a member's merged islands for
    the member count), then a running sum over the days. That last window
    has one row per event day or calendar day, so its size is bounded by the
    calendar, not by the number of leaves.
    """
    spark = t["leaves"].sparkSession
    granted = t["leaves"].where(F.col("resolution_code").isin(*GRANTED_RESOLUTIONS))
    leave_d = day_deltas(granted, [], "approved_from", "approved_to").select(
        "day", F.col("delta").alias("dl"), F.lit(0).cast("bigint").alias("dm")
    )
    member_d = day_deltas(_granted_islands(t), [], "start", "end").select(
        "day", F.lit(0).cast("bigint").alias("dl"), F.col("delta").alias("dm")
    )
    calendar = calendar_days(spark, from_date, to_date).select(
        "day", F.lit(0).cast("bigint").alias("dl"), F.lit(0).cast("bigint").alias("dm")
    )
    per_day = leave_d.unionByName(member_d).unionByName(calendar).groupBy("day").agg(
        F.sum("dl").alias("dl"), F.sum("dm").alias("dm")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        F.col("day").alias("on_day"),
        F.sum("dl").over(w).cast("bigint").alias("active_leaves"),
        F.sum("dm").over(w).cast("bigint").alias("active_members"),
    )
    return running.where(F.col("on_day").between(F.lit(from_date), F.lit(to_date)))


def calendar_days(spark: SparkSession, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """One row per day of [from_date, to_date] in column ``day``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(from_date), F.lit(to_date))).alias("day"))


def concurrent_leave_peak(t: Tables) -> DataFrame:
    """Per member, most counting periods covering one day and its first day."""
    return peak_concurrency(t["leaves"], ["member_id"], "approved_from", "approved_to")


CHAIN_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("best", T.IntegerType()),
    ]
)


def leave_chain_depth(t: Tables) -> DataFrame:
    """Per leave: the longest back-to-back chain ending with it (``depth``)
    and its direct predecessors.

    p precedes l when they share a member, p ends the day before l starts and
    p starts before l; for a leave that ends before it starts the last test
    fails, so link sources are leaves with start_on <= approved_to. Chain
    lengths are a per-member recurrence over days. It runs over distinct
    (start, end) periods only, so a member's share is bounded by its
    distinct periods rather than its row count, and the result is read back
    with one lookup join on (member, day).
    """

    def chain_best(batches):
        """Longest chain ending on each end day, per member.

        Input rows are distinct (member, start, end) periods of link sources
        as day numbers, sorted by member, then end day. A source ending on day e with start s
        extends the best chain ending on s - 1; days come in increasing order,
        so every day read is final. A member may span several Arrow batches,
        so its table is carried over until the member changes.
        """
        member, best = None, {}
        out_m, out_d, out_b = [], [], []

        def flush():
            out_m.extend([member] * len(best))
            out_d.extend(best.keys())
            out_b.extend(best.values())

        for pdf in batches:
            for m, s_day, e_day in zip(pdf["member_id"].tolist(), pdf["s"].tolist(), pdf["e"].tolist()):
                if m != member:
                    if member is not None:
                        flush()
                    member, best = m, {}
                cand = 1 + best.get(s_day - 1, 0)
                if cand > best.get(e_day, 0):
                    best[e_day] = cand
            if out_m:
                yield pd.DataFrame({"member_id": out_m, "day": out_d, "best": out_b})
                out_m, out_d, out_b = [], [], []
        if member is not None:
            flush()
            yield pd.DataFrame({"member_id": out_m, "day": out_d, "best": out_b})

    leaves = t["leaves"]
    sources = leaves.where(
        F.col("start_on").isNotNull() & F.col("approved_to").isNotNull() & (F.col("start_on") <= F.col("approved_to"))
    )
    edges = sources.groupBy("member_id", F.col("start_on").alias("s"), F.col("approved_to").alias("e")).agg(
        F.count(F.lit(1)).alias("n")
    )
    pred_counts = edges.groupBy("member_id", F.col("e").alias("day")).agg(F.sum("n").alias("preds"))
    # One Python call per Arrow batch of a member-sorted partition (not one
    # per member). A member's distinct periods are bounded by the calendar,
    # so even the largest member's rows fit one task.
    ordered = (
        edges.select("member_id", F.unix_date("s").alias("s"), F.unix_date("e").alias("e"))
        .repartition("member_id")
        .sortWithinPartitions("member_id", "e", "s")
    )
    best = ordered.mapInPandas(chain_best, CHAIN_SCHEMA).select(
        "member_id", F.date_from_unix_date("day").alias("day"), "best"
    )
    per_day = best.join(pred_counts, ["member_id", "day"], "full")
    lookup = leaves.select("leave_id", "member_id", F.date_sub("start_on", 1).alias("day"))
    joined = lookup.join(per_day, ["member_id", "day"], "left")
    return joined.select(
        "leave_id",
        (F.lit(1) + F.coalesce(F.col("best"), F.lit(0))).cast("int").alias("depth"),
        F.coalesce(F.col("preds"), F.lit(0)).cast("int").alias("predecessors"),
    )


def leave_days_by_month(t: Tables) -> DataFrame:
    """Per month of approved_from and resolution: leaves and granted days."""
    counted = t["leaves"].where(valid_period(F.col("approved_from"), F.col("approved_to")))
    return counted.groupBy(F.trunc("approved_from", "month").alias("month_start"), "resolution_code").agg(
        F.count(F.lit(1)).alias("leaves"), F.sum(_granted_days()).cast("bigint").alias("granted_days")
    )


def employer_leave_stats(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per employer: leaves, members, rejections and employer rejections."""
    employer_rejected = ~lacks_prefixes(F.col("remarks"), policy.employer_rejection_prefixes)
    return t["leaves"].groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.countDistinct("member_id").alias("members"),
        F.count(F.when(F.col("resolution_code") == 2, 1)).alias("rejected"),
        F.count(F.when(employer_rejected, 1)).alias("employer_rejections"),
    )


def rolling_leave_counts(t: Tables, window_days: int = 365) -> DataFrame:
    """Per leave: other leaves of the member issued in the preceding
    ``window_days`` days (same day included), and their granted days.

    Leaves are first summed per (member, issue day); the range window then
    runs over at most one row per issue day of a member.
    """
    leaves = t["leaves"].withColumn("_g", F.coalesce(_granted_days(), F.lit(0)))
    per_day = leaves.groupBy("member_id", "issued_on").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_g").alias("g")
    )
    w = Window.partitionBy("member_id").orderBy(F.unix_date("issued_on")).rangeBetween(-window_days, 0)
    framed = per_day.select(
        "member_id", "issued_on", F.sum("n").over(w).alias("fn"), F.sum("g").over(w).alias("fg")
    )
    joined = leaves.join(framed, ["member_id", "issued_on"], "inner")
    return joined.select(
        "leave_id",
        (F.col("fn") - 1).cast("bigint").alias("prior_365"),
        (F.col("fg") - F.col("_g")).cast("bigint").alias("prior_days_granted"),
    )


def pending_leaves_aging(t: Tables, as_of: dt.date, age_days: int = 30) -> DataFrame:
    """Per status: unresolved leaves, oldest issue and those older than
    ``age_days`` on ``as_of``."""
    cutoff = F.date_sub(as_date_literal(as_of), age_days)
    return (
        t["leaves"]
        .where(F.col("resolution_code").isNull())
        .groupBy("status_code")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.min("issued_on").alias("oldest_issued"),
            F.count(F.when(F.col("issued_on") < cutoff, 1)).alias("over_30_days"),
        )
    )


def leave_history_flags(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per leave: no bad adjacent predecessor, and no overlapping earlier
    blocking leave (see :func:`leave_history.history_flags`)."""
    leaves = t["leaves"]
    return history_flags(leaves, policy)


def leave_admin_flags(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per leave: remarks free of employer rejection (NULL remarks fail) and
    a contract of the member in force on the issue date."""
    leaves = t["leaves"]
    in_force = within_interval(
        leaves.select("leave_id", "member_id", "issued_on"),
        t["contracts"],
        "member_id",
        "issued_on",
        "valid_from",
        "valid_to",
    ).select(F.col("leave_id").alias("f_id"), F.lit(True).alias("f"))
    joined = leaves.join(in_force, leaves["leave_id"] == in_force["f_id"], "left")
    return joined.select(
        "leave_id",
        F.coalesce(lacks_prefixes(F.col("remarks"), policy.employer_rejection_prefixes), F.lit(False)).alias(
            "employer_remarks_ok"
        ),
        F.coalesce(F.col("f"), F.lit(False)).alias("contract_in_force"),
    )


def reception_lag_distribution(t: Tables) -> DataFrame:
    """Requests per day count between leave issue and request reception."""
    q = t["requests"].where(F.col("received_at").isNotNull()).select("first_leave_id", "received_at")
    leaves = t["leaves"].select("leave_id", "issued_on")
    joined = q.join(leaves, q["first_leave_id"] == leaves["leave_id"], "inner")
    return joined.groupBy(F.datediff(F.to_date("received_at"), F.col("issued_on")).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def resolution_mix_by_diagnosis(t: Tables) -> DataFrame:
    """Per request diagnosis code: linked leaves and their rejected and
    reduced share."""
    q = t["requests"].select("first_leave_id", "diagnosis_code")
    leaves = t["leaves"].select("leave_id", "resolution_code")
    joined = q.join(leaves, q["first_leave_id"] == leaves["leave_id"], "inner")
    agg = joined.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("resolution_code") == 2, 1)).alias("rejected"),
        F.count(F.when(F.col("resolution_code") == 4, 1)).alias("reduced"),
    )
    return agg.withColumn("bad_share", (F.col("rejected") + F.col("reduced")) / F.col("requests"))
