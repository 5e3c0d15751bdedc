"""Runnable jobs: one function per query, taking (spark, tables_dir).

Each job loads the inputs it needs from ``<tables_dir>/<table>.parquet``
with their declared schemas and returns a lazy DataFrame. Run-date
parameters default to :data:`DEFAULT_AS_OF`; schedulers pass their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leavescreen.plans import (
    contracts,
    id_repair,
    intake,
    leaves,
    outcomes,
    quality,
    report_runs,
    request_history,
    reviews,
    rings,
    screening,
)
from leavescreen.plans.statements import PRESCRIBERS_BY_EMPLOYER
from leavescreen.sources.sql import run_sql
from leavescreen.sources.tables import load_tables
from leavescreen.streaming.common import new_run_root

# Run date used when a caller gives none (a Monday, so the look-back window
# spans the weekend).
DEFAULT_AS_OF = dt.date(2024, 1, 15)
# Default range for multi-day runs: the two weeks starting on the default run date.
DEFAULT_RANGE = (dt.date(2024, 1, 15), dt.date(2024, 1, 28))

REPORT_INPUTS = (
    "predictions",
    "requests",
    "leaves",
    "reasons",
    "beneficiaries",
    "contracts",
    "member_actions",
    "day_caps",
)


def _t(spark: SparkSession, tables_dir: str, *names: str):
    return load_tables(spark, tables_dir, names or None)


# Screening report and its audits.


def eligibility_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return screening.eligibility_report(_t(spark, tables_dir, *REPORT_INPUTS), as_of)


def daily_screening_run(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """Write the day's report and decisions (by default to a new folder under
    the shared checkpoint folder) with a message that announces them, and return the decisions."""
    out_root = out_root or new_run_root(spark, "daily_screening_run")
    _, decisions = report_runs.run_daily_screening(_t(spark, tables_dir, *REPORT_INPUTS), as_of, out_root)
    return decisions


def backfill_reports(spark: SparkSession, tables_dir: str, from_date: dt.date, to_date: dt.date, path: str) -> None:
    """Recompute and write the reports of a range of run dates."""
    report_runs.write_backfill(_t(spark, tables_dir, *REPORT_INPUTS), from_date, to_date, path)


def sql_query(spark: SparkSession, tables_dir: str, statement: str) -> DataFrame:
    """The result of any SELECT statement over the nine tables."""
    return run_sql(spark, _t(spark, tables_dir), statement)


def prescribers_by_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_query(spark, tables_dir, PRESCRIBERS_BY_EMPLOYER)


def candidate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.candidate_rows(
        _t(spark, tables_dir, "predictions", "requests", "leaves", "reasons", "beneficiaries", "contracts")
    )


def rule_rejection_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return screening.rule_rejection_counts(_t(spark, tables_dir, *REPORT_INPUTS), as_of)


def rule_funnel(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return screening.rule_funnel(_t(spark, tables_dir, *REPORT_INPUTS), as_of)


def report_by_operator(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return report_runs.report_by_operator(_t(spark, tables_dir, *REPORT_INPUTS), as_of)


def candidate_fanout(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return report_runs.candidate_fanout(_t(spark, tables_dir, *REPORT_INPUTS), as_of)


def report_run_summary(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime | None = None
) -> DataFrame:
    return report_runs.report_run_summary(_t(spark, tables_dir, *REPORT_INPUTS), as_of, run_ts)


def audit_sample(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, fraction: float = 0.05, seed: int = 17
) -> DataFrame:
    return report_runs.audit_sample(_t(spark, tables_dir, *REPORT_INPUTS), as_of, fraction, seed)


def eligibility_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    from_date: dt.date = DEFAULT_RANGE[0],
    to_date: dt.date = DEFAULT_RANGE[1],
) -> DataFrame:
    return report_runs.eligibility_report_backfill(_t(spark, tables_dir, *REPORT_INPUTS), from_date, to_date)


def report_repeats_across_days(
    spark: SparkSession,
    tables_dir: str,
    from_date: dt.date = DEFAULT_RANGE[0],
    to_date: dt.date = DEFAULT_RANGE[1],
) -> DataFrame:
    return report_runs.report_repeats_across_days(_t(spark, tables_dir, *REPORT_INPUTS), from_date, to_date)


def member_rule_history(
    spark: SparkSession,
    tables_dir: str,
    from_date: dt.date = DEFAULT_AS_OF,
    to_date: dt.date = DEFAULT_AS_OF + dt.timedelta(days=6),
) -> DataFrame:
    return report_runs.member_rule_history(_t(spark, tables_dir, *REPORT_INPUTS), from_date, to_date)


def screening_backtest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return report_runs.screening_backtest(_t(spark, tables_dir, *REPORT_INPUTS), as_of)


# Prediction and request intake.


def concat_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.concat_key_join(_t(spark, tables_dir, "predictions", "requests"))


def key_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.key_collision_audit(_t(spark, tables_dir, "predictions", "requests"))


def recent_green_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return intake.recent_green_requests(_t(spark, tables_dir, "predictions", "requests"), as_of)


def request_rule_flags(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return intake.request_rule_flags(_t(spark, tables_dir, "predictions", "requests"), as_of)


def clinical_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.clinical_rule_flags(_t(spark, tables_dir, "predictions", "requests", "day_caps"))


def flagged_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.flagged_members(_t(spark, tables_dir, "member_actions"))


def diagnosis_cap_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.diagnosis_cap_violations(_t(spark, tables_dir, "requests", "day_caps"))


def requests_current_state(spark: SparkSession, tables_dir: str, table: str | None = None, load: int = 0) -> DataFrame:
    """Merge the requests as load number ``load`` into the current-state table
    at ``table`` (a fresh one under spark.checkpoint.dir by default), and
    return that table."""
    table = table or new_run_root(spark, "current_requests")
    intake.upsert_requests(spark, _t(spark, tables_dir, "requests")["requests"], table, load)
    return intake.current_requests(spark, table)


def request_version_history(spark: SparkSession, tables_dir: str, table: str | None = None, load: int = 0) -> DataFrame:
    """Add the requests as load number ``load`` to the history at ``table`` (a
    fresh one under spark.checkpoint.dir by default), and return every version
    of each request."""
    table = table or new_run_root(spark, "request_history")
    request_history.add_request_load(spark, _t(spark, tables_dir, "requests")["requests"], table, load)
    return request_history.request_history(spark, table)


def member_profile(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return intake.member_profile(
        _t(spark, tables_dir, "requests", "leaves", "contracts", "beneficiaries", "member_actions"), as_of
    )


def approx_distinct_members_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.approx_distinct_members_daily(_t(spark, tables_dir, "requests"))


def approx_days_quantiles_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.approx_days_quantiles_by_diagnosis(_t(spark, tables_dir, "requests"))


def approx_top_diagnoses(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return intake.approx_top_diagnoses(_t(spark, tables_dir, "requests"), k)


def autovis_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.autovis_daily_share(_t(spark, tables_dir, "requests"))


def signal_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.signal_daily_counts(_t(spark, tables_dir, "predictions"))


def signal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.signal_changes(_t(spark, tables_dir, "predictions"))


def prescriber_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.prescriber_volume(_t(spark, tables_dir, "predictions"))


def prescriber_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.prescriber_outliers(_t(spark, tables_dir, "predictions", "requests"))


# Reviews.


def review_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_reasons(_t(spark, tables_dir, "reviews", "reasons"))


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.dedupe_reviews(_t(spark, tables_dir, "reviews", "reasons"))


def rank_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.rank_reviews(_t(spark, tables_dir, "reviews", "reasons"))


def first_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.first_review(_t(spark, tables_dir, "reviews", "reasons"))


def first_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.first_review_report(_t(spark, tables_dir, "requests", "reviews", "reasons"))


def review_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_turnaround(_t(spark, tables_dir, "requests", "reviews"))


def reason_label_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.reason_label_frequency(_t(spark, tables_dir, "reviews", "reasons"))


# Leave history.


def adjacent_predecessor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.plans.leave_history import adjacent_predecessor_pairs as pairs

    return pairs(_t(spark, tables_dir, "leaves")["leaves"])


def interval_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.plans.leave_history import interval_overlap_pairs as pairs

    return pairs(_t(spark, tables_dir, "leaves")["leaves"])


def leave_history_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.leave_history_flags(_t(spark, tables_dir, "leaves"))


def leave_admin_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.leave_admin_flags(_t(spark, tables_dir, "leaves", "contracts"))


def member_leave_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.member_leave_summary(_t(spark, tables_dir, "leaves"))


def top_members_by_leaves(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return leaves.top_members_by_leaves(_t(spark, tables_dir, "leaves"), k)


def leave_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.leave_episodes(_t(spark, tables_dir, "leaves"))


def member_covered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.member_covered_days(_t(spark, tables_dir, "leaves"))


def daily_active_leaves(
    spark: SparkSession,
    tables_dir: str,
    from_date: dt.date = dt.date(2022, 1, 1),
    to_date: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    return leaves.daily_active_leaves(_t(spark, tables_dir, "leaves"), from_date, to_date)


def concurrent_leave_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.concurrent_leave_peak(_t(spark, tables_dir, "leaves"))


def leave_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.leave_chain_depth(_t(spark, tables_dir, "leaves"))


def leave_days_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.leave_days_by_month(_t(spark, tables_dir, "leaves"))


def employer_leave_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.employer_leave_stats(_t(spark, tables_dir, "leaves"))


def rolling_leave_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.rolling_leave_counts(_t(spark, tables_dir, "leaves"))


def pending_leaves_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return leaves.pending_leaves_aging(_t(spark, tables_dir, "leaves"), as_of)


def reception_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.reception_lag_distribution(_t(spark, tables_dir, "requests", "leaves"))


def resolution_mix_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaves.resolution_mix_by_diagnosis(_t(spark, tables_dir, "requests", "leaves"))


# Contracts.


def contract_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.contract_coverage_gaps(_t(spark, tables_dir, "contracts"))


def contract_at_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.contract_at_issue(_t(spark, tables_dir, "leaves", "contracts"))


def overlapping_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.overlapping_contracts(_t(spark, tables_dir, "contracts"))


def contract_in_force_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.contract_in_force_pairs(_t(spark, tables_dir, "leaves", "contracts"))


def member_tenure(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return contracts.member_tenure(_t(spark, tables_dir, "contracts", "beneficiaries"), as_of)


# Input quality.


def input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.input_quality_report(_t(spark, tables_dir))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_t(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_references(
        _t(spark, tables_dir, "predictions", "requests", "leaves", "reviews", "reasons", "contracts")
    )


def member_id_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.member_id_format_check(
        _t(spark, tables_dir, "predictions", "requests", "leaves", "beneficiaries", "contracts", "member_actions")
    )


def diagnosis_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.diagnosis_code_anomalies(_t(spark, tables_dir, "requests"))


# Streaming: each job processes everything available in the input folder,
# keeps its progress and state under spark.checkpoint.dir, and returns the
# resulting table.


def streaming_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.streaming.jobs import run_request_ingest

    return run_request_ingest(spark, tables_dir)


def streaming_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.streaming.jobs import run_intake_counts

    return run_intake_counts(spark, tables_dir)


def streaming_prediction_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.streaming.jobs import run_prediction_matching

    return run_prediction_matching(spark, tables_dir)


def streaming_prescreen_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.streaming.jobs import run_prescreen_alerts

    return run_prescreen_alerts(spark, tables_dir)


def streaming_overlap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.streaming.jobs import run_overlap_alerts

    return run_overlap_alerts(spark, tables_dir)


def rejection_model_training(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Train the rejection model, save it with its held-out AUC under
    ``model_root`` (a fresh folder under spark.checkpoint.dir by default),
    and return the scores of the held-out requests."""
    from leavescreen.plans import rejection_model
    from leavescreen.streaming.common import new_run_root

    root = model_root or new_run_root(spark, "rejection_model")
    trained = rejection_model.train_and_score(
        _t(spark, tables_dir, "requests", "predictions", "leaves"), model_path=f"{root}/model"
    )
    spark.createDataFrame([(float(trained.auc),)], "held_out_auc double").write.mode("overwrite").parquet(
        f"{root}/metrics"
    )
    return trained.scored


# Policy review.


def cap_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.plans.policy_review import cap_calibration as run

    return run(_t(spark, tables_dir, "requests", "leaves", "day_caps"))


def leave_duration_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leavescreen.plans.policy_review import leave_duration_by_diagnosis as run

    return run(_t(spark, tables_dir, "requests", "leaves"))


# Outcomes of leaves, and repair of member ids.


def score_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.score_threshold_curve(_t(spark, tables_dir, "predictions", "requests", "leaves"))


def prescriber_case_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.prescriber_case_mix(_t(spark, tables_dir, "predictions", "requests", "leaves"))


def model_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.model_monitoring(_t(spark, tables_dir, "predictions", "requests", "leaves"))


def prescriber_employer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rings.prescriber_employer_rings(_t(spark, tables_dir, "predictions", "requests", "leaves"))


def orphan_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_repair.orphan_id_repair(_t(spark, tables_dir, *id_repair.KNOWING, *id_repair.ASKING))
