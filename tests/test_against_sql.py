"""Spark jobs compared with declarative DuckDB statements at sf0.01."""

import datetime as dt

import pytest

from leavescreen import jobs
from leavescreen.plans.statements import PRESCRIBERS_BY_EMPLOYER
from tests.oracle import assert_same_bag, duck

AS_OF = dt.date(2024, 1, 15)

CHECKED = [
    "model_monitoring",
    "prescriber_employer_rings",
    "request_version_history",
    "score_threshold_curve",
    "prescriber_case_mix",
    "orphan_id_repair",
    "candidate_rows",
    "concat_key_join",
    "key_collision_audit",
    "adjacent_predecessor_pairs",
    "contract_in_force_pairs",
    "leave_admin_flags",
    "member_tenure",
    "first_review",
    "member_leave_summary",
    "diagnosis_cap_violations",
    "daily_active_leaves",
    "member_covered_days",
    "rolling_leave_counts",
    "employer_leave_stats",
    "reception_lag_distribution",
    "review_reasons",
    "dedupe_reviews",
    "rank_reviews",
    "reason_label_frequency",
    "requests_current_state",
    "flagged_members",
    "orphan_references",
    "duplicate_rows_report",
    "signal_changes",
    "contract_at_issue",
    "diagnosis_code_anomalies",
    "prescriber_volume",
    "leave_days_by_month",
    "cap_calibration",
    "leave_duration_by_diagnosis",
    "member_profile",
    "concurrent_leave_peak",
    "top_members_by_leaves",
    "pending_leaves_aging",
    "resolution_mix_by_diagnosis",
    "autovis_daily_share",
    "signal_daily_counts",
    "recent_green_requests",
    "request_rule_flags",
    "clinical_rule_flags",
    "review_turnaround",
    "leave_episodes",
    "first_review_report",
    "prescriber_outliers",
    "approx_top_diagnoses",
    "overlapping_contracts",
    "contract_coverage_gaps",
    "approx_distinct_members_daily",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analyst_statement_matches_sql(spark, data_dir, folder):
    df = jobs.prescribers_by_employer(spark, str(data_dir / folder))
    assert_same_bag(df.collect(), duck(data_dir / folder, PRESCRIBERS_BY_EMPLOYER))
