"""Test scorecards, incidents and anomaly detection on small hand-written check histories."""

from datetime import date, datetime

import pytest

from loanlens.history.audit import audit_runs
from loanlens.history.scorecards import (
    build_dashboard_summary,
    build_run_health,
    build_monthly_scorecard,
    get_latest_run,
    get_open_issues,
    regrade,
    get_max_id_run,
    trend,
)
from loanlens.history.series import find_incidents, detect_rate_anomalies
from loanlens.quality.standard import DEFAULT_PD_CHECK, NULL_CHECKS
from tests.support import NAN, results, collect_rows, collect_sorted_rows


def test_max_id_run_can_differ_from_latest_run(spark):
    history_df = results(
        spark,
        {"run_id": "A1"},
        {"run_id": "F2"},
        {"run_id": "03"},
        {"run_id": "B4", "table_name": "x"},
    )
    assert collect_rows(get_max_id_run(history_df), "run_id") == [("F2",)]
    assert collect_rows(get_latest_run(history_df), "run_id") == [("03",)]


def test_dashboard_summary_rounds_half_up_and_sorts_by_descending_severity(spark):
    check_results = [("PASS", 0.00115), ("warn", NAN), ("FAIL", 0.5), ("WARN", 0.01005)]
    history_df = results(
        spark,
        *({"status": status, "failure_rate": rate} for status, rate in check_results)
    )
    actual = collect_rows(
        build_dashboard_summary(build_run_health(history_df)), "failure_pct", "severity"
    )
    assert actual == [(50.0, 3), (1.01, 2), (0.12, 1), (None, None)]


def test_run_spanning_midnight_has_two_trend_rows_and_one_monthly_row(spark):
    before_midnight = {"run_id": "R", "checked_at": datetime(2025, 1, 31, 23, 59, 59)}
    after_midnight = {
        "run_id": "R",
        "checked_at": datetime(2025, 2, 1),
        "status": "WARN",
        "records_failed": 20,
    }
    history_df = results(spark, before_midnight, after_midnight, after_midnight)
    assert collect_rows(
        trend(history_df), "pass_count", "warn_count", "total_checks"
    ) == [(1, 0, 1), (0, 2, 2)]
    assert collect_rows(build_monthly_scorecard(history_df)) == [
        ("raw_loans", date(2025, 1, 1), 1, 0, 1, 0, 0.01)
    ]


def test_open_issues_use_only_latest_run_per_table(spark):
    history_df = results(
        spark, {"status": "FAIL"}, {"status": "WARN", "table_name": "other"}, {}
    )
    assert collect_rows(get_open_issues(history_df), "table_name", "run_id") == [
        ("other", "R02")
    ]


def test_regrade_applies_new_thresholds_and_detects_rate_mismatches(spark):
    history_df = results(
        spark, {"records_failed": 10, "failure_rate": 0.01}, {"records_failed": 10}
    )
    assert collect_rows(regrade(history_df)) == [("raw_loans", "PASS", "WARN", 2, 1)]
    assert collect_rows(regrade(history_df, warn_rate=0.02), "new_status") == [
        ("PASS",)
    ]


def test_incident_stays_open_until_next_pass(spark):
    statuses = ["PASS", "WARN", "ERROR", "FAIL", "WARN", "PASS", "WARN"]
    incidents_df = find_incidents(
        results(spark, *({"status": status} for status in statuses))
    )
    assert collect_sorted_rows(
        incidents_df, "first_run_id", "resolved_at", "run_count", "worst_status"
    ) == [
        ("R02", datetime(2025, 1, 6), 3, "FAIL"),
        ("R07", None, 1, "WARN"),
    ]


def test_rate_anomaly_detection_requires_sufficient_recent_baseline(spark):
    rates = [0.0, 0.0, 0.0, 0.0, 0.5, *[0.002] * 20, 0.0031, 0.0031]
    anomalies_df = detect_rate_anomalies(
        results(spark, *({"failure_rate": rate} for rate in rates))
    )
    assert collect_rows(anomalies_df, "run_id", "upper_limit") == [
        ("R26", pytest.approx(0.003))
    ]


def test_audit_flags_runs_with_missing_duplicate_or_ungraded_checks(spark):
    history_df = results(
        spark, {}, {"column_name": None}, {"status": "ERROR"}, {"run_id": "R03"}
    )
    audit_df = audit_runs(history_df, [NULL_CHECKS[0], DEFAULT_PD_CHECK]).drop(
        "table_name", "started_at"
    )
    assert collect_sorted_rows(audit_df) == [
        ("R01", 1, 0, 0, "", True),
        ("R02", 1, 0, 0, "NULL_COMPLETENESS:loan_id", False),
        ("R03", 2, 1, 1, "", False),
    ]
