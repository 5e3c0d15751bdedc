"""Per-leave history checks: a bad adjacent predecessor (R03) and an
overlapping earlier leave (R15), as flags and as pairs.

Both checks compare a leave with the other leaves of its member. A member
can hold a tenth of all leaves, so neither is written as a self-join on the
member. Flags come from per-(member, day) aggregates. The leaves of most members
fit in one task, which settles them there; for the others one lookup join reads
the aggregates. Pairs come from an equi-join of distinct periods on (member, part of the
calendar), which spreads a hot member over its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.functions.columns import valid_period
from leavescreen.operators.intervals import exists_other_not_later, order_key
from leavescreen.operators.joins import heavy_keys, keep_matching, spread
from leavescreen.policy import DEFAULT_POLICY, Policy

# Days in one part of the calendar. Periods are compared within the parts they touch.
# Most periods touch one or two parts of this length, so few copies of them are shuffled.
PART_DAYS = 16


def _blocks_overlap(policy: Policy) -> Column:
    """A leave that can block another for overlap: resolution is not the
    ignored one and status is not ignored; NULL in either means it cannot."""
    res = F.col("resolution_code")
    status = F.col("status_code")
    return F.coalesce(
        (res != policy.overlap_ignored_resolution) & ~status.isin(*policy.overlap_ignored_statuses), F.lit(False)
    )


def _bad_predecessor(policy: Policy) -> Column:
    return F.coalesce(F.col("resolution_code").isin(*policy.bad_predecessor_resolutions), F.lit(False))


def _days(rows: DataFrame, columns: list, spans: list[tuple[int, Column, Column]]) -> DataFrame:
    """``columns`` of each row with every ``day`` of the closed spans (kind, first
    day, last day). A span without both days or with none between them has no rows."""
    listed = F.array(*[F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b")) for kind, a, b in spans])
    names = rows.select(*columns).columns
    found = rows.select(*columns, F.inline(listed)).where("a <= b")
    return found.select(*names, "kind", F.explode(F.sequence("a", "b")).alias("day"))


def _touches_another() -> Column:
    """Whether the days ``lo`` to ``hi`` of a row share one with another row of the member."""
    by_day = Window.partitionBy("member_id").orderBy("lo", "hi")
    earlier = F.max("hi").over(by_day.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("lo")
    later = F.lead("lo").over(by_day) <= F.col("hi")
    return F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False))


def _periods(history: DataFrame, policy: Policy, members: DataFrame | None) -> DataFrame:
    """The approved periods of each member and issue day ``o``: the smallest
    and largest id of the blocking leaves among them (``first_id``, ``last_id``),
    the smallest id of the rejected or reduced ones (``bad_id``), and whether
    another leave of the member shares a day with the period (``touched``).

    Most leaves touch no other one, so their days need not be listed. The
    calendar bounds the periods of a member, however many leaves it has. So the
    leaves become distinct periods before anything brings a member's rows together.
    """
    ident, blocks, bad = F.col("leave_id"), _blocks_overlap(policy), _bad_predecessor(policy)
    keys = ["member_id", "approved_from", "approved_to", F.unix_date("issued_on").alias("o")]
    periods = history.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min(F.when(blocks, ident)).alias("first_id"),
        F.max(F.when(blocks, ident)).alias("last_id"),
        F.min(F.when(bad, ident)).alias("bad_id"),
    )
    periods = spread(periods, "member_id")
    # Periods can be entered the wrong way round or with one end only.
    lo, hi = F.least("approved_from", "approved_to"), F.greatest("approved_from", "approved_to")
    if members is not None:
        asked = members.select(*[F.col(c).alias(f"_{c}") for c in members.columns]).distinct()
        same = F.col("member_id") == F.col("_member_id")
        if "first_day" in members.columns:
            same = same & (hi >= F.col("_first_day")) & (lo <= F.col("_last_day"))
        # The optimizer moves a semi join below the spreading, which then has no effect.
        periods = periods.join(asked, same).drop(*asked.columns)
    dated = periods.select("*", lo.alias("lo"), hi.alias("hi")).where("lo IS NOT NULL")
    return dated.withColumn("touched", (F.col("n") > 1) | _touches_another()).where("touched OR bad_id IS NOT NULL")


# What a leave asks of a day: is it in another period, does another one start there,
# and does a predecessor end before it. A day's questions add up.
COVERED, STARTS, PREDECESSOR = 1, 2, 4
# What a period offers, each on rows of its own: its days, its start and the day after it.
HAS_DAY, HAS_START, HAS_ENDED = -1, -2, -3


def _offers(blocks: Column, bad: Column, policy: Policy) -> list[tuple[int, Column, Column]]:
    """The days on which a period can answer other leaves, for :func:`_days`."""
    first, last = F.col("approved_from"), F.col("approved_to")
    loose = F.when(blocks & ~valid_period(first, last), last)
    after = F.when(bad, F.date_add(last, policy.predecessor_gap_days))
    start = F.when(blocks, first)
    return [(HAS_DAY, start, last), (HAS_START, start, first), (HAS_START, loose, loose), (HAS_ENDED, after, after)]


def _day_stats(lo: Column, hi: Column, bad_id: Column) -> dict[str, Column]:
    """The aggregates of a day's offers that :func:`history_day_stats` describes."""
    kind = F.col("kind")
    return {
        "cov_lo": F.min(F.when(kind == HAS_DAY, lo)),
        "cov_hi": F.max(F.when(kind == HAS_DAY, hi)),
        "pt_lo": F.min(F.when(kind == HAS_START, lo)),
        "pt_hi": F.max(F.when(kind == HAS_START, hi)),
        "pred_min": F.min(F.when(kind == HAS_ENDED, bad_id)),
    }


def history_day_stats(history: DataFrame, policy: Policy = DEFAULT_POLICY, members: DataFrame | None = None) -> DataFrame:
    """Per (member_id, day), what the history offers another of its leaves that probes that day.

    * ``cov_lo``/``cov_hi``: earliest issue among blocking leaves whose approved
      period covers the day (for "my endpoint lies in your period").
    * ``pt_lo``/``pt_hi``: earliest issue among blocking leaves whose approved
      period starts on the day (for "your start lies in my period"), or also ends
      there if it is entered the wrong way round or with one end only.
    * ``pred_min``: smallest id of a rejected or reduced leave whose approved
      period ends ``predecessor_gap_days`` before the day.
    """
    offers = _offers(F.col("touched") & F.col("first_id").isNotNull(), F.col("bad_id").isNotNull(), policy)
    earliest = [order_key(F.col("o"), F.col("first_id")).alias("lo"), order_key(-F.col("o"), F.col("last_id")).alias("hi")]
    rows = _days(_periods(history, policy, members), ["member_id", *earliest, "bad_id"], offers)
    stats = _day_stats(F.col("lo"), F.col("hi"), F.col("bad_id"))
    return rows.groupBy("member_id", "day").agg(*[c.alias(name) for name, c in stats.items()])


def _questions(touched: Column) -> list[tuple[int, Column, Column]]:
    """The days that a leave asks about, for :func:`_days`. Only a leave that
    shares days with another one (``touched``) needs to ask about overlaps."""
    first, last, start = F.col("approved_from"), F.col("approved_to"), F.col("start_on")
    whole, begins = valid_period(first, last), F.coalesce(first == start, F.lit(False))
    loose = F.when(touched & ~whole, last)
    overlaps = F.when(touched, F.lit(COVERED) + F.when(whole, STARTS).otherwise(0)).otherwise(0)
    other_start = F.when(~begins, start)
    return [
        (overlaps + F.when(begins, PREDECESSOR).otherwise(0), first, first),
        (STARTS, F.when(touched & whole, F.date_add(first, 1)), last),
        (COVERED, loose, loose),
        (PREDECESSOR, other_start, other_start),
    ]


def probed_days(probe: DataFrame) -> DataFrame:
    """Each leave once for every day that it asks about, with its questions as
    ``kind``; a leave that asks nothing has one row without a day."""
    own = ["leave_id", "member_id", F.unix_date("issued_on").alias("o")]
    dateless = probe.where("approved_from IS NULL AND approved_to IS NULL AND start_on IS NULL")
    none = [F.lit(0).alias("kind"), F.lit(None).cast("date").alias("day")]
    return _days(probe, own, _questions(F.lit(True))).unionByName(dateless.select(*own, *none))


def _answers(asked: DataFrame, keys: list[str]) -> DataFrame:
    """The flags of each leave from its questions and the stats of their days."""
    me_o, me_id, kind = F.col("o"), F.col("leave_id"), F.col("kind")
    covered = kind.bitwiseAND(COVERED) > 0
    starts = kind.bitwiseAND(STARTS) > 0
    overlap = (covered & exists_other_not_later(F.col("cov_lo"), F.col("cov_hi"), me_o, me_id)) | (
        starts & exists_other_not_later(F.col("pt_lo"), F.col("pt_hi"), me_o, me_id)
    )
    pred = (kind.bitwiseAND(PREDECESSOR) > 0) & F.coalesce(F.col("pred_min") < me_id, F.lit(False))
    flags = asked.groupBy(*keys).agg(F.max(pred).alias("_pred"), F.max(overlap).alias("_ovl"))
    return flags.select("leave_id", (~F.col("_pred")).alias("no_bad_predecessor"), (~F.col("_ovl")).alias("no_overlap"))


def leave_flags(
    probe: DataFrame, history: DataFrame, policy: Policy = DEFAULT_POLICY, members: DataFrame | None = None
) -> DataFrame:
    """``leave_id``, ``no_bad_predecessor`` and ``no_overlap`` for every row of
    ``probe`` (leaves, unique leave_id), checked against ``history`` (all
    leaves of the same members, including the probed ones). Where few members are
    probed, ``members`` with their ``member_id`` spares the work for the others, and
    ``first_day`` and ``last_day`` beside it the work for other parts of their history.

    no_bad_predecessor is FALSE iff a rejected or reduced leave of the member
    with a lower id ends the day before this one starts. no_overlap is FALSE
    iff another blocking leave of the member issued no later has one of its
    approved endpoints in this leave's approved period, or this leave has an
    endpoint in its period (closed ranges; a NULL never matches). Two whole periods
    overlap where one starts within the other, so their last days need no test.
    """
    stats = history_day_stats(history, policy, members)
    # The stats side has one row per (member, day), so a member with many
    # leaves is spread over its days.
    return _answers(probed_days(probe).join(stats, ["member_id", "day"], "left"), ["leave_id"])


def flags_within_members(leaves: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`leave_flags` of all ``leaves`` against each other, where no member has very many.

    One shuffle brings a member's leaves together. Their days are listed and compared there."""
    known = F.col("member_id").isNotNull()
    marks = [(_blocks_overlap(policy) & known).alias("blocks"), (_bad_predecessor(policy) & known).alias("bad")]
    own = ["leave_id", "member_id", F.unix_date("issued_on").alias("o")]
    rows = spread(leaves.select(*own, "start_on", "approved_from", "approved_to", *marks), "member_id")
    ends = ["approved_from", "approved_to"]
    rows = rows.select("*", F.least(*ends).alias("lo"), F.greatest(*ends).alias("hi")).withColumn("touched", _touches_another())
    # A leave that asks nothing keeps a row, on any day.
    no_day = F.when(F.col("approved_from").isNull() & F.col("start_on").isNull(), F.lit(dt.date(1970, 1, 1)))
    offers = _offers(F.col("touched") & F.col("blocks"), F.col("bad"), policy)
    days = _days(rows, ["leave_id", "member_id", "o"], [*offers, *_questions(F.col("touched")), (0, no_day, no_day)])
    o, ident = F.col("o"), F.col("leave_id")
    stats = _day_stats(order_key(o, ident), order_key(-o, ident), ident)
    same_day = Window.partitionBy("member_id", "day")
    asked = days.select("*", *[c.over(same_day).alias(name) for name, c in stats.items()]).where("kind >= 0")
    return _answers(asked, ["member_id", "leave_id"])


def history_flags(leaves: DataFrame, policy: Policy = DEFAULT_POLICY, asked: DataFrame | None = None) -> DataFrame:
    """:func:`leave_flags` of all ``leaves`` against each other.

    Members with a large share of the leaves are spread over their days. Of theirs
    only those with a ``leave_id`` in ``asked`` are judged, if it is given."""
    heavy = F.coalesce(F.col("member_id").isin(heavy_keys(leaves, "member_id")), F.lit(False))
    many = leaves.where(heavy)
    probe = many
    if asked is not None:
        probe = keep_matching(many, asked.select(F.col("leave_id").alias("_asked")), F.col("leave_id") == F.col("_asked"))
    return leave_flags(probe, many, policy).unionByName(flags_within_members(leaves.where(~heavy), policy))


def adjacent_predecessor_pairs(leaves: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pairs (leave, predecessor): same member, predecessor rejected or reduced,
    lower id, and its approved period ends the day before the leave starts.

    The day arithmetic is moved into the key (predecessor end + 1 = start), so
    this is an equi-join on (member, day) with only the id test as residual.
    """
    cur = leaves.select("leave_id", "member_id", F.col("start_on").alias("day"))
    prev = leaves.where(_bad_predecessor(policy)).select(
        F.col("leave_id").alias("predecessor_id"),
        F.col("member_id").alias("p_member"),
        F.date_add("approved_to", policy.predecessor_gap_days).alias("p_day"),
        F.col("resolution_code").alias("predecessor_resolution"),
    )
    cond = (cur["member_id"] == prev["p_member"]) & (cur["day"] == prev["p_day"]) & (
        prev["predecessor_id"] < cur["leave_id"]
    )
    return cur.join(prev, cond, "inner").select(
        "leave_id", "predecessor_id", "member_id", F.col("predecessor_resolution").cast("int")
    )


def _within(p: Column, lo: Column, hi: Column) -> Column:
    return F.coalesce(p.between(lo, hi), F.lit(False))


def interval_overlap_pairs(leaves: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ordered pairs (leave, blocker) of overlapping leaves."""
    return overlap_pairs_between(leaves, leaves, policy)


def same_period(leaves: DataFrame, member: str, issued: str, first: str, last: str, ids: str) -> DataFrame:
    """The ids of the leaves that a member was issued on one day for one approved period."""
    keys = {"member_id": member, "issued_on": issued, "approved_from": first, "approved_to": last}
    return leaves.groupBy(*[F.col(c).alias(name) for c, name in keys.items()]).agg(F.collect_list("leave_id").alias(ids))


def _points(periods: DataFrame, first: str, last: str) -> DataFrame:
    """Each period's first day (``k`` 1), and also its last one (``k`` 2) where it is
    entered the wrong way round or with one end only, with the days' ``part`` of the calendar."""
    loose = F.when(~valid_period(F.col(first), F.col(last)), F.col(last))
    ends = F.array(*[F.struct(F.lit(k).alias("k"), d.alias("day")) for k, d in ((1, F.col(first)), (2, loose))])
    return periods.select("*", F.inline(ends)).where("day IS NOT NULL").withColumn("part", _calendar_part("day"))


def _spans(periods: DataFrame, first: str, last: str) -> DataFrame:
    """Each whole period once for every part of the calendar that it touches."""
    parts = F.sequence(_calendar_part(first), _calendar_part(last))
    return periods.where(valid_period(F.col(first), F.col(last))).withColumn("span_part", F.explode(parts))


def _calendar_part(day: str) -> Column:
    return F.floor(F.unix_date(day) / PART_DAYS)


def overlap_pairs_between(leaves: DataFrame, blockers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pairs of a row of ``leaves`` and a row of ``blockers``, where the
    latter is another blocking leave of the member, issued no later, and some
    approved endpoint of one lies in the other's approved period (closed;
    NULLs never match)."""
    return listed_pairs(overlapping_periods(leaves, blockers, policy))


def listed_pairs(found: DataFrame) -> DataFrame:
    """Every pair of leaves behind the periods that :func:`overlapping_periods` found.

    The pairs of two periods come one after another, which lets files of them compress well."""
    listed = found.select("member_id", "blocker_ids", F.explode("leave_ids").alias("leave_id"))
    pairs = listed.select("leave_id", F.explode("blocker_ids").alias("blocker_id"), "member_id")
    return pairs.where("leave_id <> blocker_id")


def overlapping_periods(leaves: DataFrame, blockers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The pairs of :func:`overlap_pairs_between`, one row for each two periods:
    ``member_id``, ``leave_ids`` and ``blocker_ids``, all of which pair up but for
    a leave with itself.

    Leaves with the same issue day and period overlap the same others, so the
    periods are compared, which the calendar bounds. Two whole periods overlap
    where one starts within the other, so their last days need no test. Two
    periods are found only by the first test that holds, and a day lies in one
    part of the calendar, so no deduplication is needed.
    """
    me = same_period(leaves, "member_id", "issued_on", "a_from", "a_to", "leave_ids")
    other = same_period(blockers.where(_blocks_overlap(policy)), "b_member", "b_issued", "b_from", "b_to", "blocker_ids")
    starts_within = _within(F.col("a_from"), F.col("b_from"), F.col("b_to"))
    holds_start = _within(F.col("b_from"), F.col("a_from"), F.col("a_to"))
    same = (F.col("member_id") == F.col("b_member")) & (F.col("part") == F.col("span_part"))
    same = same & (F.col("b_issued") <= F.col("issued_on"))

    # My day in the blocker's period, then the blocker's day in mine.
    one = _points(me, "a_from", "a_to").join(
        _spans(other, "b_from", "b_to"),
        same & F.col("day").between(F.col("b_from"), F.col("b_to")) & ((F.col("k") == 1) | ~starts_within),
    )
    two = _spans(me, "a_from", "a_to").join(
        _points(other, "b_from", "b_to"),
        same & F.col("day").between(F.col("a_from"), F.col("a_to")) & ~starts_within & ((F.col("k") == 1) | ~holds_start),
    )
    lists = ["member_id", "leave_ids", "blocker_ids"]
    alone = (F.size("leave_ids") == 1) & (F.col("leave_ids") == F.col("blocker_ids"))
    return one.select(*lists).unionByName(two.select(*lists)).where(~alone)
