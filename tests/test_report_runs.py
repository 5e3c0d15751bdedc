"""Multi-day runs and the approximate dashboards, checked against exact
recomputation on the sf0.01 tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from leavescreen import jobs
from leavescreen.plans import intake, screening
from leavescreen.sources import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, str(data_dir / "sf0.01"))


def test_rule_audit_laws(spark, t):
    as_of = dt.date(2024, 1, 15)
    report_rows = screening.eligibility_report(t, as_of).count()
    funnel = {r["rule_id"]: r for r in screening.rule_funnel(t, as_of).collect()}
    remaining = [funnel["START"]["remaining"]] + [funnel[r]["remaining"] for r in screening.RULE_IDS]
    assert all(x >= y for x, y in zip(remaining, remaining[1:]))
    assert funnel["R16"]["remaining"] == report_rows
    assert funnel["START"]["remaining"] == screening.candidate_rows(t).count()
    counts = screening.rule_rejection_counts(t, as_of).collect()
    assert len(counts) == 16
    assert all(r["only_rule_rows"] <= r["failing_rows"] for r in counts)


def test_approx_distinct_members_within_five_percent(spark, t):
    got = {r["received_on"]: r for r in intake.approx_distinct_members_daily(t).collect()}
    exact = t["requests"].groupBy(F.to_date("received_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("member_id").alias("m")
    )
    for r in exact.collect():
        g = got[r["d"]]
        assert g["row_count"] == r["n"]
        assert abs(g["members_estimate"] - r["m"]) <= 0.05 * r["m"]


def test_quantiles_are_values_within_one_percent_rank(spark, t):
    groups = {}
    for r in t["requests"].where(F.col("days_requested").isNotNull()).select("diagnosis_code", "days_requested").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in intake.approx_days_quantiles_by_diagnosis(t).collect():
        values = sorted(groups[r["diagnosis_code"]])
        n = len(values)
        assert r["requests"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_diagnoses_are_the_most_frequent(spark, t):
    top = intake.approx_top_diagnoses(t, 20).collect()
    exact = {
        r[0]: r[1]
        for r in t["requests"].where(F.col("diagnosis_code").isNotNull()).groupBy("diagnosis_code").count().collect()
    }
    assert [r["rank_no"] for r in top] == list(range(1, len(top) + 1))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    chosen = {r["diagnosis_code"] for r in top}
    assert all(code in chosen for code, c in exact.items() if c > kth)
    assert all(exact[r["diagnosis_code"]] == r["rows_estimate"] for r in top)


def test_requests_current_state_is_one_row_per_key(spark, data_dir):
    df = jobs.requests_current_state(spark, str(data_dir / "sf0.01"))
    assert df.count() == df.select("request_no", "member_id").distinct().count()
