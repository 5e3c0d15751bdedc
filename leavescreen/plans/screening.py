"""The eligibility screening: candidate rows, the sixteen rules and the report.

Candidates start from every prediction, left-joined to its request (by the
concatenated text key), the request's first leave, that leave's reason, and
all beneficiaries and contracts of the request's member. The report keeps the
candidate rows for which all sixteen rules are TRUE (a NULL rejects):

R01 member has no flagged action          R09 practitioner is not a midwife
R02 final signal is green                 R10 tenure exceeds two months
R03 no bad adjacent predecessor leave     R11 prescriber is not the member
R04 received inside the look-back window  R12 psychiatric leaves up to 15 days
R05 first leave, not a continuation       R13 no employer rejection in remarks
R06 leave type 1 or 7                     R14 a contract in force at issue
R07 fewer than 21 days requested          R15 no overlapping earlier leave
R08 electronic channel                    R16 within the diagnosis day cap

Two plans compute this. The report plan filters as early as each rule
allows (request-level rules on the request scan, leave checks only for the
candidates' leaves) and multiplies by beneficiaries and contracts last. The
audit plan keeps every candidate with each rule's outcome; it never builds
the beneficiary x contract fan-out, but carries per-member counts of it as
weights, so counts over candidate rows cost the same as counts over requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavescreen.functions.columns import (
    as_date_literal,
    final_signal,
    lacks_prefixes,
    lookback_cutoff,
    month_boundaries,
    text_key,
)
from leavescreen.operators.joins import (
    bounded_broadcast,
    exclude_matching,
    heavy_keys,
    join_in_parts,
    keep_matching,
    shuffled,
    within_interval,
)
from leavescreen.plans.leave_history import history_flags, leave_flags
from leavescreen.policy import DEFAULT_POLICY, Policy
from leavescreen.sources.checkpoints import checkpointed

Tables = dict[str, DataFrame]

RULE_IDS = tuple(f"R{i:02d}" for i in range(1, 17))


# --------------------------------------------------------------------------
# Role projections: each input renamed for the role it plays, so columns
# such as member_id (prediction, request, leave) never collide.
# --------------------------------------------------------------------------


def _predictions(t: Tables) -> DataFrame:
    p = t["predictions"]
    return p.select(
        F.col("request_no").alias("p_request_no"),
        F.col("member_id").alias("p_member_id"),
        F.col("signal").alias("p_signal"),
        F.col("leave_type").alias("p_leave_type"),
        F.col("prescriber_id").alias("p_prescriber_id"),
        F.col("channel_code").alias("p_channel_code"),
        F.col("predicted_on").alias("p_predicted_on"),
    )


def _requests(t: Tables) -> DataFrame:
    q = t["requests"]
    return q.select(
        F.col("request_no").alias("q_request_no"),
        F.col("member_id").alias("q_member_id"),
        F.col("folio_prefix").alias("q_folio_prefix"),
        F.col("operator_name").alias("q_operator_name"),
        F.col("first_leave_id").alias("q_first_leave_id"),
        F.col("reviewer").alias("q_reviewer"),
        F.col("received_at").alias("q_received_at"),
        F.col("continuation").alias("q_continuation"),
        F.col("days_requested").alias("q_days"),
        F.col("practitioner_type").alias("q_practitioner"),
        F.col("diagnosis_group").alias("q_group"),
        F.col("diagnosis_code").alias("q_code"),
    )


def _leaves(t: Tables) -> DataFrame:
    return t["leaves"].select(
        F.col("leave_id").alias("l_leave_id"),
        F.col("member_id").alias("l_member_id"),
        F.col("issued_on").alias("l_issued_on"),
        F.col("start_on").alias("l_start_on"),
        F.col("approved_from").alias("l_approved_from"),
        F.col("approved_to").alias("l_approved_to"),
        F.col("reason_code").alias("l_reason_code"),
        F.col("remarks").alias("l_remarks"),
    )


def _pair_key_join(p: DataFrame, q: DataFrame, how: str) -> DataFrame:
    return p.join(q, text_key(p["p_request_no"], p["p_member_id"]) == text_key(q["q_request_no"], q["q_member_id"]), how)


def _flagged_actions(t: Tables, policy: Policy) -> DataFrame:
    """The member of each flagged action. Not distinct: a join with a plain scan
    can be split between tasks where a member has very many rows."""
    flagged = t["member_actions"].where(F.col("action_code").isin(*policy.flagged_action_codes))
    return flagged.select(F.col("member_id").alias("f_member_id"))


def flagged_members(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct member ids with a flagged action (R01 rejects them)."""
    return _flagged_actions(t, policy).distinct()


# --------------------------------------------------------------------------
# Rule expressions over the role-prefixed columns.
# --------------------------------------------------------------------------


def signal_column(policy: Policy) -> Column:
    return final_signal(F.col("p_signal"), F.col("q_reviewer"), policy.auto_review_pattern, policy.auto_review_label)


def received_on() -> Column:
    return F.to_date(F.col("q_received_at"))


def rule_exprs(policy: Policy, as_of: dt.date | None) -> dict[str, Column]:
    """Rule tests that read only the prediction and request (plus the day cap
    in ``cap_max_days``); NULL-valued, as the rule text evaluates them."""
    days = F.col("q_days")
    out = {
        "R02": signal_column(policy) == policy.green_signal,
        "R05": F.col("q_continuation") == policy.first_leave_flag,
        "R06": F.col("p_leave_type").isin(*policy.leave_types),
        "R07": days < policy.max_days_exclusive,
        "R08": F.col("p_channel_code") == policy.electronic_channel,
        "R09": F.col("q_practitioner") != policy.excluded_practitioner,
        "R11": F.col("p_prescriber_id") != F.col("q_member_id"),
        "R12": ~((F.col("q_group") == policy.psychiatric_group) & (days > policy.psychiatric_max_days)),
        "R16": F.col("q_code").isNotNull() & (F.col("cap_max_days").isNull() | (days <= F.col("cap_max_days"))),
    }
    if as_of is not None:
        out["R04"] = received_on() >= lookback_cutoff(as_of, policy.monday_lookback_days, policy.other_lookback_days)
    return out


def tenure_months(credit: Column, valid_from: Column, as_of: Column) -> Column:
    """|credited months (NULL read as 0) + month boundaries from the contract
    start to the run date|; NULL without a contract start."""
    return F.abs(F.coalesce(credit, F.lit(0)) + month_boundaries(valid_from, as_of))


def tenure_passes(credit: Column, valid_from: Column, as_of: Column, policy: Policy) -> Column:
    return F.coalesce(tenure_months(credit, valid_from, as_of) > policy.min_tenure_months, F.lit(False))


def _with_caps(q: DataFrame, t: Tables) -> DataFrame:
    caps = t["day_caps"].select(F.col("diagnosis_code").alias("cap_code"), F.col("max_days").alias("cap_max_days"))
    return q.join(bounded_broadcast(caps), q["q_code"] == caps["cap_code"], "left").drop("cap_code")


def member_pairs(t: Tables) -> DataFrame:
    """Every (contract, beneficiary-or-none) combination of a member: each
    contract row with each beneficiary row of the member, or with one row of
    NULL credit when the member has none. Members without contracts are absent
    (they fail R10)."""
    c = t["contracts"].select(F.col("member_id").alias("m_member_id"), F.col("valid_from").alias("m_valid_from"))
    b = t["beneficiaries"].select(
        F.col("member_id").alias("b_member_id"), F.col("credited_months").alias("m_credited_months")
    )
    return c.join(b, c["m_member_id"] == b["b_member_id"], "left").drop("b_member_id")


# --------------------------------------------------------------------------
# The report plan.
# --------------------------------------------------------------------------


def report_candidates(t: Tables, policy: Policy, received_since: dt.date | None) -> DataFrame:
    """Prediction-request-leave rows passing every rule that reads only these
    tables, the day caps and the member's actions. Requests received before
    ``received_since`` are dropped at the scan (R04 can never pass them)."""
    p = _predictions(t).where(
        F.col("p_leave_type").isin(*policy.leave_types) & (F.col("p_channel_code") == policy.electronic_channel)
    )
    q = _requests(t).where(
        (F.col("q_continuation") == policy.first_leave_flag)
        & (F.col("q_days") < policy.max_days_exclusive)
        & (F.col("q_practitioner") != policy.excluded_practitioner)
        & ~((F.col("q_group") == policy.psychiatric_group) & (F.col("q_days") > policy.psychiatric_max_days))
        & F.col("q_code").isNotNull()
    )
    if policy.auto_review_label != policy.green_signal:
        # The override can only turn a green signal into the label, so a green
        # final signal needs a green prediction and a non-matching reviewer.
        p = p.where(F.col("p_signal") == policy.green_signal)
        q = q.where(~F.coalesce(F.col("q_reviewer").ilike(policy.auto_review_pattern), F.lit(False)))
    if received_since is not None:
        q = q.where(F.col("q_received_at") >= F.lit(dt.datetime.combine(received_since, dt.time())))
    q = _with_caps(q, t)
    q = q.where(F.col("cap_max_days").isNull() | (F.col("q_days") <= F.col("cap_max_days")))
    q = exclude_matching(q, _flagged_actions(t, policy), F.col("q_member_id") == F.col("f_member_id"))

    pq = _pair_key_join(p, q, "inner").where(
        (F.col("p_prescriber_id") != F.col("q_member_id")) & (signal_column(policy) == policy.green_signal)
    )
    leaves = _leaves(t).where(lacks_prefixes(F.col("l_remarks"), policy.employer_rejection_prefixes)).drop("l_remarks")
    return pq.join(leaves, pq["q_first_leave_id"] == leaves["l_leave_id"], "inner")


def screened_requests(t: Tables, policy: Policy, received_since: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Prediction-request-leave rows passing every rule except R04 and R10,
    with the reason join's multiplicity applied.

    The candidates are worked out once and stored. The contracts and the leave
    history are then searched for their leaves only. Returns the rows and the candidates."""
    rows = checkpointed(report_candidates(t, policy, received_since))
    own = ["leave_id", "member_id", "issued_on", "start_on", "approved_from", "approved_to"]
    probe = rows.select(*[F.col(f"l_{c}").alias(c) for c in own]).distinct()
    probe = within_interval(probe, t["contracts"], "member_id", "issued_on", "valid_from", "valid_to")
    days = F.array("l_start_on", "l_approved_from", "l_approved_to")
    members = rows.groupBy(F.col("l_member_id").alias("member_id")).agg(
        F.date_sub(F.min(F.array_min(days)), policy.predecessor_gap_days).alias("first_day"),
        F.max(F.array_max(days)).alias("last_day"),
    )
    flags = leave_flags(probe, _history_in_reach(rows, t["leaves"]), policy, members)
    clean = flags.where(F.col("no_bad_predecessor") & F.col("no_overlap")).select(F.col("leave_id").alias("ok_id"))
    kept = keep_matching(rows, clean, F.col("l_leave_id") == F.col("ok_id"))
    reasons = t["reasons"].select(F.col("reason_code").alias("r_code"))
    return kept.join(bounded_broadcast(reasons), F.col("l_reason_code") == F.col("r_code"), "left").drop("r_code"), rows


def _history_in_reach(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """The leaves that can matter to the candidates ``rows``: those whose
    approved period touches the days from before the first candidate leave to
    the last one. Those days become a filter of the scan."""
    days = F.array("l_start_on", "l_approved_from", "l_approved_to")
    first, last = rows.agg(F.date_sub(F.min(F.array_min(days)), 1), F.max(F.array_max(days))).first()
    ends = [F.col("approved_from"), F.col("approved_to")]
    touches = ((ends[0] >= F.lit(first)) | (ends[1] >= F.lit(first))) & ((ends[0] <= F.lit(last)) | (ends[1] <= F.lit(last)))
    return leaves.where(touches)


def _tenured(rows: DataFrame, candidates: DataFrame, t: Tables, passes: Column | None = None) -> DataFrame:
    """Each of ``rows`` with every contract and beneficiary of its member;
    ``passes`` may drop combinations beforehand. ``candidates`` are stored rows
    with all the members in play."""
    members = candidates.select(F.col("q_member_id").alias("_member"))
    asked = {
        name: keep_matching(t[name], members, F.col("member_id") == F.col("_member")) for name in ("contracts", "beneficiaries")
    }
    pairs = member_pairs(asked)
    pairs = pairs if passes is None else pairs.where(passes)
    heavy = heavy_keys(candidates, "q_member_id")
    return join_in_parts(rows, pairs, "q_member_id", "m_member_id", deal="q_request_no", heavy=heavy)


def project_report(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The six report columns. folio is prefix, '-', request number; NULL
    when either part is NULL."""
    return df.select(*_report_cols(policy))


def passing_rows(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The candidate rows that pass all sixteen rules on run date ``as_of``, with the columns of their tables."""
    rows, candidates = screened_requests(t, policy, received_since=_cutoff_date(as_of, policy))
    passes = tenure_passes(F.col("m_credited_months"), F.col("m_valid_from"), as_date_literal(as_of), policy)
    return _tenured(rows, candidates, t, passes)


def eligibility_report(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Candidate rows passing all sixteen rules on run date ``as_of``, as
    (member_id, folio, operator_name, first_leave_id, folio_prefix,
    final_signal). Repeated candidate rows stay repeated."""
    return project_report(passing_rows(t, as_of, policy), policy)


def _cutoff_date(as_of: dt.date, policy: Policy) -> dt.date:
    back = policy.monday_lookback_days if as_of.weekday() == 0 else policy.other_lookback_days
    return as_of - dt.timedelta(days=back)


def reports_for_dates(t: Tables, from_date: dt.date, to_date: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The report of every run date in [from_date, to_date], with ``as_of``.

    Only R04 and R10 depend on the run date, so the other fourteen rules run
    once. Each surviving row is paired with the run dates whose window it falls
    in: the window has no upper bound, so those are the dates from
    ``from_date`` up to a few days after its reception, generated per row.
    """
    if to_date < from_date:
        raise ValueError("to_date precedes from_date")
    earliest = from_date - dt.timedelta(days=max(policy.monday_lookback_days, policy.other_lookback_days))
    base, candidates = screened_requests(t, policy, received_since=earliest)
    reach = max(policy.monday_lookback_days, policy.other_lookback_days)
    last = F.least(F.lit(to_date), F.date_add(received_on(), reach))
    dated = base.where(last >= F.lit(from_date)).withColumn(
        "as_of", F.explode(F.sequence(F.lit(from_date), last))
    )
    dated = dated.where(
        received_on() >= lookback_cutoff(F.col("as_of"), policy.monday_lookback_days, policy.other_lookback_days)
    )
    rows = _tenured(dated, candidates, t).where(
        tenure_passes(F.col("m_credited_months"), F.col("m_valid_from"), F.col("as_of"), policy)
    )
    return rows.select(F.col("as_of"), *_report_cols(policy))


def _report_cols(policy: Policy) -> list[Column]:
    return [
        F.col("p_member_id").alias("member_id"),
        F.concat(F.col("q_folio_prefix").cast("string"), F.lit("-"), F.col("q_request_no").cast("string")).alias(
            "folio"
        ),
        F.col("q_operator_name").alias("operator_name"),
        F.col("q_first_leave_id").alias("first_leave_id"),
        F.col("q_folio_prefix").alias("folio_prefix"),
        signal_column(policy).alias("final_signal"),
    ]


# --------------------------------------------------------------------------
# The audit plan: every candidate with each rule's outcome.
# --------------------------------------------------------------------------


def candidate_rows(t: Tables) -> DataFrame:
    """All candidate rows before any rule, every fan-out kept."""
    p = _predictions(t)
    q = _requests(t)
    pq = _pair_key_join(p, q, "left")
    leaves = t["leaves"].select(F.col("leave_id"), F.col("reason_code").alias("l_reason_code"))
    pql = pq.join(leaves, pq["q_first_leave_id"] == leaves["leave_id"], "left")
    reasons = t["reasons"].select(F.col("reason_code").alias("r_code"), "reason_label")
    pqlr = pql.join(bounded_broadcast(reasons), pql["l_reason_code"] == F.col("r_code"), "left")
    b = t["beneficiaries"].select(F.col("member_id").alias("b_member"), "beneficiary_id", "credited_months")
    c = t["contracts"].select(F.col("member_id").alias("c_member"), "valid_from", "valid_to")
    # Every beneficiary with every contract of a member, also where one is missing.
    both = b.join(c, b["b_member"] == c["c_member"], "full").withColumn("m_member", F.coalesce("b_member", "c_member"))
    out = join_in_parts(pqlr, both, "q_member_id", "m_member", deal="q_request_no", how="left")
    return out.select(
        F.col("p_request_no").alias("request_no"),
        F.col("p_member_id").alias("member_id"),
        F.col("q_request_no").alias("req_request_no"),
        F.col("q_member_id").alias("req_member_id"),
        "leave_id",
        "reason_label",
        "beneficiary_id",
        "credited_months",
        "valid_from",
        "valid_to",
    )


def member_fanout(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per member: ``fan_rows``, how many rows one request of the member
    yields after the beneficiary and contract left joins (max(b,1) x
    max(c,1)), and ``tenure_rows``, how many of those pass R10 on ``as_of``.

    Computed from (member, credit) and (member, contract start month) counts,
    so a member with many beneficiaries and contracts costs the product of
    their distinct values, not of their rows.
    """
    b = t["beneficiaries"].groupBy(F.col("member_id").alias("member")).agg(
        F.count(F.lit(1)).alias("nb")
    )
    credits = t["beneficiaries"].groupBy(
        F.col("member_id").alias("member"), F.coalesce(F.col("credited_months"), F.lit(0)).alias("credit")
    ).agg(F.count(F.lit(1)).alias("n_credit"))
    months = t["contracts"].groupBy(
        F.col("member_id").alias("member"),
        month_boundaries(F.col("valid_from"), as_date_literal(as_of)).alias("months"),
    ).agg(F.count(F.lit(1)).alias("n_contract"))
    nc = months.groupBy("member").agg(F.sum("n_contract").alias("nc"))
    # Pair each contract-month with each credit value of the member, or with
    # credit 0 when the member has no beneficiary.
    with_credit = months.join(credits, "member", "left").select(
        "member",
        "months",
        "n_contract",
        F.coalesce(F.col("credit"), F.lit(0)).alias("credit"),
        F.coalesce(F.col("n_credit"), F.lit(1)).alias("n_credit"),
    )
    passing = with_credit.where(
        F.coalesce(F.abs(F.col("credit") + F.col("months")) > policy.min_tenure_months, F.lit(False))
    ).groupBy("member").agg(F.sum(F.col("n_contract") * F.col("n_credit")).alias("tenure_rows"))
    members = b.join(nc, "member", "full").join(passing, "member", "left")
    return members.select(
        "member",
        (F.greatest(F.coalesce("nb", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("nc", F.lit(0)), F.lit(1)))
        .cast("bigint")
        .alias("fan_rows"),
        F.coalesce("tenure_rows", F.lit(0)).cast("bigint").alias("tenure_rows"),
    )


def rule_outcomes(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per candidate row before the beneficiary/contract fan-out
    (prediction x request x leave x reason), with BOOLEAN columns R01-R16
    (R10 excluded) that are FALSE wherever the rule rejects, and the member
    weights ``fan_rows`` and ``tenure_rows`` that stand for the fan-out.

    With no matching leave, R13 and R14 reject while R03 and R15 pass: a
    missing leave has no predecessor and no overlap to report.
    """
    t = {name: rows if name in ("reasons", "day_caps") else shuffled(rows) for name, rows in t.items()}
    p = _predictions(t)
    exprs = rule_exprs(policy, as_of)
    # Each rule is settled where its columns are read, so that no text columns pass through the joins.
    q = _with_caps(_requests(t), t)
    q = q.select("*", *[exprs[r].alias(r) for r in ("R04", "R05", "R07", "R09", "R12", "R16")])
    flagged = flagged_members(t, policy).select(F.col("f_member_id").alias("member"), F.lit(True).alias("flagged"))
    members = member_fanout(t, as_of, policy).join(flagged, "member", "full")
    heavy = heavy_keys(_requests(t), "q_member_id")
    q = join_in_parts(q, shuffled(members), "q_member_id", "member", deal="q_request_no", how="left", heavy=heavy)
    pq = _pair_key_join(p, q, "left").select("*", *[exprs[r].alias(r) for r in ("R02", "R06", "R08", "R11")])

    leaves = t["leaves"]
    l_sel = leaves.select(
        F.col("leave_id").alias("l_leave_id"),
        F.col("reason_code").alias("l_reason_code"),
        lacks_prefixes(F.col("remarks"), policy.employer_rejection_prefixes).alias("R13"),
    )
    pql = pq.join(l_sel, pq["q_first_leave_id"] == l_sel["l_leave_id"], "left")

    # Leaves any request points to; the prediction join is not needed to
    # know them, so it is not recomputed here.
    wanted = t["requests"].select(F.col("first_leave_id").alias("_fl"))
    probe = keep_matching(leaves, wanted, F.col("leave_id") == F.col("_fl"))
    # Most leaves pass both checks, so only the others go on.
    asked = wanted.select(F.col("_fl").alias("leave_id"))
    flags = history_flags(leaves, policy, asked).where("NOT (no_bad_predecessor AND no_overlap)")
    flags = flags.withColumnRenamed("leave_id", "h_leave_id")
    in_force = within_interval(
        probe.select("leave_id", "member_id", "issued_on"),
        t["contracts"],
        "member_id",
        "issued_on",
        "valid_from",
        "valid_to",
    ).select(F.col("leave_id").alias("c_leave_id"))
    # By the request's column, as in the join above: the rows then lie right already.
    pql = pql.join(shuffled(flags), pql["q_first_leave_id"] == flags["h_leave_id"], "left")
    pql = pql.join(shuffled(in_force), pql["q_first_leave_id"] == in_force["c_leave_id"], "left")
    reasons = t["reasons"].select(F.col("reason_code").alias("r_code"))
    pql = pql.join(bounded_broadcast(reasons), pql["l_reason_code"] == F.col("r_code"), "left")

    settled = {r: F.col(r) for r in (*exprs, "R13")}
    settled["R01"] = F.col("flagged").isNull()
    settled["R03"] = F.coalesce(F.col("no_bad_predecessor"), F.lit(True))
    settled["R14"] = F.col("c_leave_id").isNotNull()
    settled["R15"] = F.coalesce(F.col("no_overlap"), F.lit(True))
    outcome_cols = [F.coalesce(settled[r], F.lit(False)).alias(r) for r in RULE_IDS if r != "R10"]
    return pql.select(
        "p_request_no",
        "p_member_id",
        "q_request_no",
        "q_member_id",
        "q_folio_prefix",
        "q_operator_name",
        "q_first_leave_id",
        "p_signal",
        "q_reviewer",
        "l_leave_id",
        received_on().alias("received_on"),
        *outcome_cols,
        F.coalesce(F.col("fan_rows"), F.lit(1)).alias("fan_rows"),
        F.coalesce(F.col("tenure_rows"), F.lit(0)).alias("tenure_rows"),
    )


def _all_true(rules: list[str]) -> Column:
    out = F.lit(True)
    for r in rules:
        out = out & F.col(r)
    return out


def _rows_passing(rules: list[str]) -> Column:
    """Candidate rows (after fan-out) passing every rule in ``rules``."""
    base = [r for r in rules if r != "R10"]
    weight = F.col("tenure_rows") if "R10" in rules else F.col("fan_rows")
    return F.coalesce(F.sum(F.when(_all_true(base), weight).otherwise(0)), F.lit(0))


def rule_rejection_counts(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rule: candidate rows it rejects, and rows only it rejects."""
    o = rule_outcomes(t, as_of, policy)
    base_rules = [r for r in RULE_IDS if r != "R10"]
    aggs = []
    for r in RULE_IDS:
        others = [x for x in base_rules if x != r]
        if r == "R10":
            failing = F.sum(F.col("fan_rows") - F.col("tenure_rows"))
            only = F.sum(F.when(_all_true(base_rules), F.col("fan_rows") - F.col("tenure_rows")).otherwise(0))
        else:
            failing = F.sum(F.when(~F.col(r), F.col("fan_rows")).otherwise(0))
            only = F.sum(F.when(~F.col(r) & _all_true(others), F.col("tenure_rows")).otherwise(0))
        counts = [F.coalesce(failing, F.lit(0)).alias("failing_rows"), F.coalesce(only, F.lit(0)).alias("only_rule_rows")]
        aggs.append(F.struct(F.lit(r).alias("rule_id"), *counts))
    one = o.agg(F.array(*aggs).alias("rows"))
    return one.select(F.inline("rows")).select(
        "rule_id", F.col("failing_rows").cast("bigint"), F.col("only_rule_rows").cast("bigint")
    )


def rule_funnel(t: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows left after applying R01, R02, ... R16 in order, from START."""
    o = rule_outcomes(t, as_of, policy)
    steps = [F.struct(F.lit(0).alias("step"), F.lit("START").alias("rule_id"), _rows_passing([]).alias("remaining"))]
    for i, r in enumerate(RULE_IDS, start=1):
        steps.append(
            F.struct(
                F.lit(i).alias("step"), F.lit(r).alias("rule_id"), _rows_passing(list(RULE_IDS[:i])).alias("remaining")
            )
        )
    return _funnel_from(o.agg(F.array(*steps).alias("rows")))


def _funnel_from(one: DataFrame) -> DataFrame:
    exploded = one.select(F.col("rows").alias("rows"), F.posexplode("rows").alias("i", "s"))
    prev = F.when(F.col("i") == 0, F.col("s.remaining")).otherwise(F.element_at("rows", F.col("i"))["remaining"])
    return exploded.select(
        F.col("s.step").cast("int").alias("step"),
        F.col("s.rule_id").alias("rule_id"),
        F.col("s.remaining").cast("bigint").alias("remaining"),
        (prev - F.col("s.remaining")).cast("bigint").alias("removed"),
    )
