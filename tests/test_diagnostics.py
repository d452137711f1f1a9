"""Tests for data quality failure diagnostics, using a dataset small enough to verify by hand."""

import pytest

from loanlens.quality.diagnostics import (
    compute_exposure_impact,
    find_failure_hotspots,
    find_failure_patterns,
    compare_clean_and_raw_risk_tiers,
)
from loanlens.quality.standard import CURRENCY_CHECK, DUPLICATE_CHECK, NEGATIVE_CHECKS
from tests.support import loans, collect_sorted_rows

CHECKS = [*NEGATIVE_CHECKS, DUPLICATE_CHECK, CURRENCY_CHECK]


@pytest.fixture(scope="module")
def book(spark):
    """Loans totaling 2,000 gross. Rows 1-4 have an invalid currency, 2 and 5 a negative amount, and 7 the ID of 6."""
    return loans(
        spark,
        {
            "region": "APAC",
            "sector": "RETAIL",
            "currency": "x",
            "loan_amount": 100.0,
            "customer_id": "C1",
        },
        {
            "region": "APAC",
            "sector": "RETAIL",
            "currency": "x",
            "loan_amount": -200.0,
            "customer_id": "C1",
        },
        {"region": None, "currency": "x", "loan_amount": 300.0, "customer_id": None},
        {
            "region": None,
            "currency": "x",
            "loan_amount": None,
            "customer_id": "C2",
            "risk_rating": "B",
        },
        {"loan_amount": -400.0, "customer_id": "C3", "status": "REPAID"},
        {"loan_id": "L", "loan_amount": 500.0, "pd_score": 0.02},
        {"loan_id": "L", "loan_amount": 300.0},
        {"loan_amount": 200.0, "pd_score": 0.06},
    )


def test_hotspots_break_ties_by_name_and_exclude_null_segments(book):
    hotspots = find_failure_hotspots(
        book, ["region", "sector"], top=5, checks=[CURRENCY_CHECK]
    )
    # The overall failure rate is 50%, so two failures in two rows is an excess of one. Null regions form no segment.
    assert [row[2:] for row in collect_sorted_rows(hotspots)] == [
        (1, None, "RETAIL", 2, 2, 1.0),
        (2, "APAC", None, 2, 2, 1.0),
        (3, "APAC", "RETAIL", 2, 2, 1.0),
    ]


def test_impact_reports_single_check_failures_non_null_customers_and_gross_amounts(
    book,
):
    assert collect_sorted_rows(compute_exposure_impact(book, CHECKS)) == [
        ("CURRENCY_WHITELIST", "currency", 4, 3, 2, 600.0, 0.3),
        ("DUPLICATE_ID", "loan_id", 1, 1, 1, 300.0, 0.15),
        ("NEGATIVE_VALUE", "exposure_at_default", 0, 0, 0, 0.0, 0.0),
        ("NEGATIVE_VALUE", "loan_amount", 2, 1, 2, 600.0, 0.3),
    ]


def test_patterns_count_each_failing_row_once(book):
    assert collect_sorted_rows(find_failure_patterns(book, CHECKS)) == [
        ("CURRENCY_WHITELIST:currency", 1, 3, 400.0, 1),
        ("CURRENCY_WHITELIST:currency,NEGATIVE_VALUE:loan_amount", 2, 1, 200.0, 2),
        ("DUPLICATE_ID:loan_id", 1, 1, 300.0, 7),
        ("NEGATIVE_VALUE:loan_amount", 1, 1, 400.0, 5),
    ]


def test_clean_tiers_include_only_active_rows_without_failures(book):
    assert collect_sorted_rows(compare_clean_and_raw_risk_tiers(book, CHECKS)) == [
        ("B", 1, 0, None, None, 0.01, None, 5.0, None),
        ("BBB", 6, 2, 1200.0, 700.0, pytest.approx(0.02), 0.04, 60.0, 40.0),
    ]
