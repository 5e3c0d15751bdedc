"""Physical-plan checks: the report stays JVM-side, has no pairwise joins,
and pushes the reception window into the request scan."""

import re

import pytest

from leavescreen import jobs
from leavescreen.plans import screening
from leavescreen.plans.leave_history import flags_within_members, history_day_stats
from leavescreen.policy import DEFAULT_POLICY
from leavescreen.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _candidates_plan(spark, data_dir) -> str:
    """The plan of the report's first half, whose rows are stored."""
    tables = load_tables(spark, str(data_dir / "sf0.01"), None)
    return _plan(screening.report_candidates(tables, DEFAULT_POLICY, jobs.DEFAULT_AS_OF))


def test_report_plan_has_no_pairwise_join_or_python(spark, data_dir):
    plan = _plan(jobs.eligibility_report(spark, str(data_dir / "sf0.01"))) + _candidates_plan(spark, data_dir)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_reception_window_reaches_the_request_scan(spark, data_dir):
    # Plan strings shorten scan metadata unless told otherwise.
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _candidates_plan(spark, data_dir)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scans = [line for line in plan.split("\n") if "requests.parquet" in line and "PushedFilters" in line]
    assert any(re.search(r"GreaterThanOrEqual\(received_at", s) for s in scans)


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    plan = _candidates_plan(spark, data_dir)
    assert "leaves.parquet" in plan
    for line in plan.split("\n"):
        if "leaves.parquet" in line and "ReadSchema" in line:
            assert "employer_id" not in line.split("ReadSchema")[1]


def test_leave_flags_plan_has_no_pairwise_join(spark, data_dir):
    for name in ("leave_history_flags", "interval_overlap_pairs", "rule_funnel"):
        plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_reads_each_table_few_times(spark, data_dir, monkeypatch):
    plans = []
    stored = screening.checkpointed
    monkeypatch.setattr(screening, "checkpointed", lambda rows: plans.append(_plan(rows)) or stored(rows))
    plans.append(_plan(jobs.eligibility_report(spark, str(data_dir / "sf0.01"))))
    assert len(re.findall("FileScan parquet", "".join(plans))) <= 12


def test_history_of_one_member_can_be_split_between_tasks(spark, data_dir):
    # Leaves must have become distinct periods before a shuffle brings a member's rows together.
    tables = load_tables(spark, str(data_dir / "sf0.01"), None)
    rows = screening.report_candidates(tables, DEFAULT_POLICY, jobs.DEFAULT_AS_OF).checkpoint()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        members = rows.select(rows["l_member_id"].alias("member_id"))
        history = screening._history_in_reach(rows, tables["leaves"])
        plan = _plan(history_day_stats(history, DEFAULT_POLICY, members))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    by_member = re.findall(r"Exchange hashpartitioning\(member_id#\d+, \d+\)((?:(?!Exchange).)*)", plan, re.DOTALL)
    assert "SortMergeJoin" in plan and by_member
    assert all(re.search(r"Aggregate\(keys=\[member_id#\d+, approved_from", below) for below in by_member)


def test_periods_are_compared_in_as_many_tasks_as_configured(spark, data_dir):
    # Adaptive execution merges the parts of any other shuffle into few large tasks.
    history = load_tables(spark, str(data_dir / "sf0.01"), ["leaves"])["leaves"]
    members = history.select("member_id").where("leave_id % 2 = 0")
    plan = _plan(history_day_stats(history, DEFAULT_POLICY, members))
    assert re.search(r"Exchange hashpartitioning\(member_id#\d+, \d+\), REPARTITION_BY_NUM", plan)


def test_leaves_of_most_members_are_shuffled_once(spark, data_dir):
    history = load_tables(spark, str(data_dir / "sf0.01"), ["leaves"])["leaves"]
    assert _plan(flags_within_members(history)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["rule_rejection_counts", "screening_backtest", "member_rule_history"])
def test_audits_broadcast_no_scan_of_a_growing_table(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    # Above a shuffle, adaptive execution decides by the real size.
    scanned = r"BroadcastExchange(?:(?!Exchange).)*?FileScan parquet \[(\w+)#"
    first_columns = re.findall(scanned, plan, re.DOTALL)
    assert "diagnosis_code" in first_columns and set(first_columns) <= {"reason_code", "diagnosis_code"}


def test_contract_at_issue_does_not_group_the_leaves(spark, data_dir):
    plan = _plan(jobs.contract_at_issue(spark, str(data_dir / "sf0.01")))
    assert not re.search(r"Aggregate\(keys=\[leave_id", plan)
