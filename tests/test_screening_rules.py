"""The report and its audits against rules evaluated row by row in plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from leavescreen import jobs
from leavescreen.plans import screening
from leavescreen.policy import DEFAULT_POLICY
from leavescreen.sources import load_tables

AS_OF = dt.date(2024, 1, 15)
RULES = [f"R{i:02d}" for i in range(1, 17)]


def contains(lo, hi, day):
    return None not in (lo, hi, day) and lo <= day <= hi


def months(start, end):
    return (end.year - start.year) * 12 + end.month - start.month


class Screening:
    """All candidates of a table folder, each with the rules it passes."""

    def __init__(self, folder, as_of):
        t = {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in jobs.REPORT_INPUTS}
        self.as_of = as_of
        self.leaves = {x["leave_id"]: x for x in t["leaves"]}
        self.of_member = {n: defaultdict(list) for n in ("leaves", "contracts", "beneficiaries")}
        for name, rows in self.of_member.items():
            for x in t[name]:
                rows[x["member_id"]].append(x)
        self.reasons = Counter(x["reason_code"] for x in t["reasons"])
        self.caps = {x["diagnosis_code"]: x["max_days"] for x in t["day_caps"]}
        self.flagged = {x["member_id"] for x in t["member_actions"] if x["action_code"] in (27, 29, 42, 61, 62, 78)}
        requests = defaultdict(list)
        for q in t["requests"]:
            requests[f"{q['request_no']}{q['member_id']}"].append(q)
        self.rows = []
        for p in t["predictions"]:
            for q in requests.get(f"{p['request_no']}{p['member_id']}", [None]):
                self.rows += self.candidates(p, q)

    def candidates(self, p, q):
        leave = self.leaves.get(q and q["first_leave_id"])
        member = q and q["member_id"]
        passed = self.request_rules(p, q or {}) | self.leave_rules(leave)
        if member not in self.flagged:
            passed.add("R01")
        copies = max(1, self.reasons[leave["reason_code"]]) if leave and leave["reason_code"] is not None else 1
        out = []
        for c in self.of_member["contracts"].get(member) or [None]:
            for b in self.of_member["beneficiaries"].get(member) or [{"credited_months": 0}]:
                since = c and c["valid_from"]
                tenure = bool(since) and abs((b["credited_months"] or 0) + months(since, self.as_of)) > 2
                out += [(p, q, passed | ({"R10"} if tenure else set()))] * copies
        return out

    def request_rules(self, p, q):
        days, code, prescriber = q.get("days_requested"), q.get("diagnosis_code"), p["prescriber_id"]
        automatic = "autvis" in (q.get("reviewer") or "").lower()
        back = 3 if self.as_of.weekday() == 0 else 1
        received, group = q.get("received_at"), q.get("diagnosis_group")
        short = days is not None and days <= 15
        tests = {
            "R02": p["signal"] == "VERDE" and not automatic,
            "R04": received is not None and received.date() >= self.as_of - dt.timedelta(days=back),
            "R05": q.get("continuation") == "N",
            "R06": p["leave_type"] in (1, 7),
            "R07": days is not None and days < 21,
            "R08": p["channel_code"] == 3,
            "R09": q.get("practitioner_type") not in (None, "MATRONA"),
            "R11": None not in (prescriber, q.get("member_id")) and prescriber != q["member_id"],
            "R12": short or group not in (None, "PSIQUIATRICAS"),
            "R16": code is not None and (code not in self.caps or (days is not None and days <= self.caps[code])),
        }
        return {rule for rule, passes in tests.items() if passes}

    def leave_rules(self, leave):
        if leave is None:
            return {"R03", "R15"}
        passed = set()
        history = [x for x in self.of_member["leaves"][leave["member_id"]] if x is not leave]
        before = leave["start_on"] and leave["start_on"] - dt.timedelta(days=1)
        bad = [x for x in history if x["resolution_code"] in (2, 4) and x["leave_id"] < leave["leave_id"]]
        if before is None or all(x["approved_to"] != before for x in bad):
            passed.add("R03")
        if not any(self.overlaps(leave, x) for x in history):
            passed.add("R15")
        remarks = leave["remarks"]
        if remarks is not None and not remarks.upper().startswith(DEFAULT_POLICY.employer_rejection_prefixes):
            passed.add("R13")
        contracts = self.of_member["contracts"][leave["member_id"]]
        if any(contains(c["valid_from"], c["valid_to"], leave["issued_on"]) for c in contracts):
            passed.add("R14")
        return passed

    @staticmethod
    def overlaps(leave, other):
        policy = DEFAULT_POLICY
        if None in (other["resolution_code"], other["status_code"]) or other["issued_on"] > leave["issued_on"]:
            return False
        if other["resolution_code"] == policy.overlap_ignored_resolution or other["status_code"] in policy.overlap_ignored_statuses:
            return False
        mine, theirs = [(x["approved_from"], x["approved_to"]) for x in (leave, other)]
        return any(contains(*theirs, day) for day in mine) or any(contains(*mine, day) for day in theirs)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = str(data_dir / request.param)
    return folder, Screening(folder, AS_OF)


def report_rows(screening):
    for p, q, passed in screening.rows:
        if len(passed) == 16:
            prefix = q["folio_prefix"]
            folio = None if prefix is None else f"{prefix}-{q['request_no']}"
            yield p["member_id"], folio, q["operator_name"], q["first_leave_id"], prefix, "VERDE"


def test_report(spark, case):
    folder, screening = case
    assert Counter(map(tuple, jobs.eligibility_report(spark, folder).collect())) == Counter(report_rows(screening))


def test_report_by_operator(spark, case):
    folder, screening = case
    rows = defaultdict(list)
    for r in report_rows(screening):
        rows[r[2]].append(r)
    expected = {(k, len(v), len({r[1] for r in v} - {None}), len({r[0] for r in v})) for k, v in rows.items()}
    assert set(map(tuple, jobs.report_by_operator(spark, folder).collect())) == expected


def test_rejections_and_funnel(spark, case):
    folder, screening = case
    passed = [p for _, _, p in screening.rows]
    counts = {(r, sum(r not in p for p in passed), sum(len(p) == 15 and r not in p for p in passed)) for r in RULES}
    assert set(map(tuple, jobs.rule_rejection_counts(spark, folder).collect())) == counts
    remaining = [sum(set(RULES[:i]) <= p for p in passed) for i in range(17)]
    funnel = {(i, (["START"] + RULES)[i], n, remaining[max(i - 1, 0)] - n) for i, n in enumerate(remaining)}
    assert set(map(tuple, jobs.rule_funnel(spark, folder).collect())) == funnel


def test_decisions_and_fanout(spark, case, tmp_path):
    folder, screening = case
    rows = defaultdict(list)
    for p, _, passed in screening.rows:
        rows[p["request_no"], p["member_id"]].append(passed)
    fanout = {(*k, len(v), sum(len(p) == 16 for p in v)) for k, v in rows.items()}
    assert set(map(tuple, jobs.candidate_fanout(spark, folder).collect())) == fanout
    decided = {
        (AS_OF, *k, "report" if any(len(p) == 16 for p in v) else "rejected", tuple(r for r in RULES if not any(r in p for p in v)))
        for k, v in rows.items()
    }
    out = jobs.daily_screening_run(spark, folder, AS_OF, str(tmp_path)).collect()
    assert {(*r[:4], tuple(r[4])) for r in out} == decided
    (written,) = (p for p in tmp_path.glob("reporte_*") if not p.name.endswith(("_summary", "_message")))
    n_rows = len(list(report_rows(screening)))
    assert spark.read.parquet(str(written)).count() == n_rows
    message = spark.read.text(f"{written}_message").first()["value"]
    assert message.startswith(f"Run {written.name.removeprefix('reporte_')}: {n_rows} report rows")


def test_rule_history(spark, case):
    folder, _ = case
    expected = Counter()
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    for day in days:
        rows = defaultdict(list)
        for p, _, passed in Screening(folder, day).rows:
            rows[p["request_no"], p["member_id"]].append(passed)
        for (_, member), passed in rows.items():
            rejecting = set(RULES) - set.union(*passed)
            for rule in rejecting:
                expected[day, member, rule, "all"] += 1
                expected[day, member, rule, "only"] += len(rejecting) == 1
    out = jobs.member_rule_history(spark, folder, *days).collect()
    found = {(*r[:3], n): c for r in out for n, c in zip(("all", "only"), r[3:], strict=True)}
    assert found == dict(expected)


def test_backtest(spark, case):
    folder, screening = case
    leaves = defaultdict(set)
    for _, q, passed in screening.rows:
        if q and q["first_leave_id"] in screening.leaves:
            missing = set(RULES) - passed
            if len(missing) < 2:
                leaves[q["first_leave_id"]].add(missing.pop() if missing else "REPORT")
    codes = defaultdict(list)
    for leave, groups in leaves.items():
        for group in {"REPORT"} & groups or groups:
            codes[group].append(screening.leaves[leave]["resolution_code"])
    expected = set()
    for group in ["REPORT", *RULES]:
        known = [c for c in codes[group] if c is not None]
        bad = known.count(2), known.count(4)
        expected.add((group, len(codes[group]), len(known), *bad, sum(bad) / len(known) if known else None))
    assert set(map(tuple, jobs.screening_backtest(spark, folder).collect())) == expected


def test_audits_of_empty_tables_have_zeros(spark, data_dir):
    tables = load_tables(spark, str(data_dir / "sf0.001"))
    tables["predictions"] = tables["predictions"].where("false")
    assert {tuple(r[2:]) for r in screening.rule_funnel(tables, AS_OF).collect()} == {(0, 0)}
    assert {tuple(r[1:]) for r in screening.rule_rejection_counts(tables, AS_OF).collect()} == {(0, 0)}
