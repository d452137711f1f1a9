"""Tests for month-end snapshot analytics, using small hand-written loan histories."""

import math
from datetime import date

import pytest

from loanlens.quality.standard import CURRENCY_CHECK
from loanlens.schemas import LOAN_SNAPSHOTS
from loanlens.snapshots.defaults import backtest_scores, compute_vintage_curves
from loanlens.snapshots.migration import (
    compute_cumulative_default_curve,
    compute_migration_matrix,
)
from loanlens.snapshots.movements import (
    compute_book_movements,
    compute_distribution_drift,
    find_stale_scores,
)
from loanlens.snapshots.remediation import compute_defect_turnover
from loanlens.sources.tables import read_table
from tests.support import (
    NAN,
    data_dir,
    create_dataframe,
    loan_rows,
    collect_rows,
    collect_sorted_rows,
)

UNCHANGED = {}
ABSENT = None
DEFAULTED = {"status": "DEFAULTED"}


def create_snapshots(spark, *histories: list[dict | None]):
    """Create snapshots with one loan per history, each listing overrides to a valid loan by month of 2024."""
    rows = (
        {"loan_id": f"L{loan_index}", "as_of_date": date(2024, month, 28), **overrides}
        for loan_index, history in enumerate(histories)
        for month, overrides in enumerate(history, 1)
        if overrides is not ABSENT
    )
    return create_dataframe(spark, loan_rows(*rows), LOAN_SNAPSHOTS)


def test_movements_use_first_row_per_loan_and_treat_nan_as_null(spark):
    duplicate_row = {"loan_id": "L0", "loan_amount": 7.0}
    histories = (
        [{"pd_score": NAN}, {"pd_score": None}],
        [UNCHANGED, {"loan_amount": 5.0}],
        [UNCHANGED, ABSENT],
        [ABSENT, UNCHANGED],
    )
    (movement,) = collect_rows(
        compute_book_movements(
            create_snapshots(spark, *histories, [ABSENT, duplicate_row])
        )
    )
    assert movement == (
        date(2024, 2, 28),
        date(2024, 1, 28),
        1,
        1,
        1,
        1,
        3000.0,
        1000.0,
        1000.0,
        2005.0,
    )


def test_movements_keep_first_row_of_hot_key_and_ignore_null_ids(spark):
    duplicates = [
        [{"loan_id": "STUCK", "loan_amount": float(amount)}] * 2
        for amount in range(1, 3001)
    ]
    null_row_id = [{"loan_id": "STUCK", "row_id": None}] * 2
    lowest_row_id = [ABSENT, {"loan_id": "STUCK", "row_id": 0, "loan_amount": 0.5}]
    null_loan_id = [{"loan_id": None}] * 3
    empty_loan_id = [
        {"loan_id": "", "pd_score": 0.0},
        {"loan_id": "", "pd_score": -0.0},
    ]
    null_to_empty = [{"sector": None}, {"sector": ""}]
    movements_df = compute_book_movements(
        create_snapshots(
            spark,
            *duplicates,
            null_row_id,
            lowest_row_id,
            null_loan_id,
            empty_loan_id,
            null_to_empty,
        )
    )
    assert collect_sorted_rows(movements_df) == [
        (date(2024, 2, 28), date(2024, 1, 28), 0, 0, 2, 1, 2001.0, 0.0, 0.0, 2000.5),
        (date(2024, 3, 28), date(2024, 2, 28), 0, 3, 0, 0, 2000.5, 0.0, 2000.5, 0.0),
    ]
    assert collect_rows(compute_book_movements(create_snapshots(spark))) == []


def test_drift_is_zero_for_equal_distributions_and_boundary_score_uses_upper_bin(spark):
    drift_df = compute_distribution_drift(
        create_snapshots(spark, [{"pd_score": 0.019}, {"pd_score": 0.02}]), ["status"]
    )
    assert collect_sorted_rows(drift_df, "column_name", "bin_count", "psi") == [
        ("pd_score", 2, pytest.approx(2 * 0.9999 * math.log(10_000))),
        ("status", 1, 0.0),
    ]


def test_stale_score_streak_ends_on_gap_or_default_but_not_watchlist(spark):
    histories = (
        [UNCHANGED, UNCHANGED, third_month, UNCHANGED]
        for third_month in (
            {"status": "WATCHLIST"},
            ABSENT,
            DEFAULTED,
            {"pd_score": 0.2},
        )
    )
    stale_df = find_stale_scores(create_snapshots(spark, *histories), min_snapshots=3)
    assert collect_rows(stale_df, "loan_id", "snapshot_count", "is_current") == [
        ("L0", 4, True)
    ]


def test_rating_migrations_do_not_span_gaps_and_compound_into_default_curve(spark):
    snapshots_df = create_snapshots(
        spark,
        [UNCHANGED, UNCHANGED, DEFAULTED, UNCHANGED],
        [UNCHANGED, ABSENT, {"risk_rating": "B"}],
    )
    assert collect_sorted_rows(compute_migration_matrix(snapshots_df)) == [
        ("BBB", "BBB", 1, 0.5),
        ("BBB", "DEFAULTED", 1, 0.5),
        ("DEFAULTED", "BBB", 1, 1.0),
    ]
    curve_df = compute_cumulative_default_curve(snapshots_df, months=3)
    assert curve_df.count() == 8 * 3
    assert collect_sorted_rows(curve_df.filter("cumulative_pd > 0")) == [
        ("BBB", 1, 0.5),
        ("BBB", 2, 0.75),
        ("BBB", 3, 0.875),
    ]


def test_vintage_curves_accumulate_defaults_and_use_first_valid_origination_date(spark):
    redated_history = [
        ABSENT,
        {"origination_date": "?"},
        UNCHANGED,
        {"origination_date": "2020-01-01"},
    ]
    curves_df = compute_vintage_curves(
        create_snapshots(spark, [UNCHANGED, DEFAULTED, UNCHANGED], redated_history)
    )
    assert {row.vintage for row in curves_df.collect()} == {date(2024, 1, 1)}
    assert [row[2:4] for row in collect_sorted_rows(curves_df)] == [
        (1, 0),
        (2, 1),
        (2, 1),
        (2, 1),
    ]


def test_backtest_includes_only_loans_performing_at_start(spark):
    high_pd = {"pd_score": 0.5}
    low_pd = {"pd_score": 0.25}
    histories = (
        [high_pd, DEFAULTED, UNCHANGED],
        [high_pd],
        [low_pd, low_pd],
        [low_pd],
        [DEFAULTED, DEFAULTED],
        [ABSENT, high_pd, DEFAULTED],
    )
    expected_metrics = (4, 1, 0.375, 0.25, 0.15625, pytest.approx(2.5 / 3))
    assert collect_sorted_rows(
        backtest_scores(create_snapshots(spark, *histories))
    ) == [("ALL", *expected_metrics), ("BBB", *expected_metrics)]


def test_turnover_distinguishes_new_persistent_and_fixed_defects(spark):
    invalid = {"currency": "x"}
    turnover_df = compute_defect_turnover(
        create_snapshots(
            spark,
            [invalid, invalid, UNCHANGED],
            [UNCHANGED, invalid],
            [invalid, ABSENT, invalid],
        ),
        [CURRENCY_CHECK],
    )
    assert [row[3:] for row in collect_sorted_rows(turnover_df)] == [
        (2, 0, 0, 0, 0),
        (0, 1, 1, 0, 1),
        (1, 0, 0, 1, 1),
    ]


def test_turnover_reconciles_from_month_to_month(spark):
    turnover_df = compute_defect_turnover(
        read_table(spark, data_dir("sf0.01"), "loan_snapshots")
    )
    open_defects, total_exited = {}, 0
    for (
        _,
        *check_key,
        entered,
        newly_failing,
        still_failing,
        fixed,
        exited,
    ) in collect_sorted_rows(turnover_df):
        assert still_failing + fixed + exited == open_defects.get(tuple(check_key), 0)
        open_defects[tuple(check_key)], total_exited = (
            entered + newly_failing + still_failing,
            total_exited + exited,
        )
    assert total_exited > 0
