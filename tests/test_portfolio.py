"""Test portfolio metrics on small hand-written loan datasets."""

from datetime import date, datetime

import pytest

from loanlens.portfolio.concentration import get_top_borrowers
from loanlens.portfolio.currency import with_usd_amounts
from loanlens.portfolio.stress import Scenario, run_stress_test
from loanlens.portfolio.summaries import (
    daily_originations,
    get_latest_days,
    build_loss_cube,
    risk_tiers,
    sector_concentration,
)
from loanlens.portfolio.timeline import compute_rolling_originations, compute_runoff
from loanlens.schemas import FX_RATES
from tests.support import (
    NAN,
    create_dataframe,
    loans,
    collect_rows,
    collect_sorted_rows,
)


@pytest.fixture
def euro_rates(spark):
    """Return EUR rates that include a later correction, an invalid rate and a multi-month gap."""
    rates = [
        (date(2024, 1, 10), 9.0),
        (date(2024, 1, 10), 2.0),
        (date(2024, 2, 1), 0.0),
        (date(2024, 5, 20), 3.0),
    ]
    rows = (
        {
            "currency": "EUR",
            "rate_date": day,
            "usd_per_unit": rate,
            "published_at": datetime(2024, 6, publish_day),
        }
        for publish_day, (day, rate) in enumerate(rates, 1)
    )
    return create_dataframe(spark, rows, FX_RATES)


def test_risk_tiers_include_invalid_active_rows_and_skip_missing_values(spark):
    loans_df = loans(
        spark,
        {"loan_amount": 100.0},
        {"loan_amount": -40.0, "pd_score": 1.5},
        {"loan_amount": None, "pd_score": NAN},
        {"status": "active"},
        {"risk_rating": None, "loan_amount": NAN, "pd_score": None},
    )
    assert collect_rows(risk_tiers(loans_df)) == [
        ("BBB", 3, 60.0, 0.755, 0.5, 377.5),
        (None, 1, None, None, 0.5, None),
    ]


def test_concentration_tiers_use_unrounded_sum(spark):
    tiers = {
        1_000_000.0: "LOW",
        1_000_000.001: "MEDIUM",
        5_000_000.0: "MEDIUM",
        5_000_000.01: "HIGH",
        None: "LOW",
    }
    loans_df = loans(
        spark, *({"sector": str(amount), "loan_amount": amount} for amount in tiers)
    )
    actual = dict(
        collect_rows(sector_concentration(loans_df), "sector", "concentration_tier")
    )
    assert actual == {str(amount): tier for amount, tier in tiers.items()}


def test_unparseable_dates_group_under_null_and_sort_as_oldest(spark):
    days = ["2024-01-16", "2024-01-15", None, "2024-02-30", "2024-01-15 "]
    daily_df = daily_originations(
        loans(spark, *({"origination_date": day} for day in days))
    )
    expected = [(None, 3), (date(2024, 1, 15), 1), (date(2024, 1, 16), 1)]
    assert collect_rows(daily_df, "snapshot_date", "new_loans") == expected
    assert (
        collect_rows(get_latest_days(daily_df, 2), "snapshot_date", "new_loans")
        == expected[:0:-1]
    )


def test_loss_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_customers(
    spark,
):
    cube_df = build_loss_cube(loans(spark, {}, {"region": None}), ["region"])
    assert collect_sorted_rows(cube_df) == [
        ("region", None, 1, 1, 1000.0, 5.0),
        ("region", "EMEA", 1, 1, 1000.0, 5.0),
        ("total", None, 2, 1, 2000.0, 10.0),
    ]


def test_loss_cube_counts_distinct_customers_per_group_and_keeps_null_customer_loans(
    spark,
):
    duplicate = {"loan_id": "TWICE"}
    other_group = {"region": None, "sector": "RETAIL"}
    null_customer = {
        "customer_id": None,
        "region": "",
        "loan_amount": NAN,
        "pd_score": None,
    }
    loans_df = loans(
        spark,
        duplicate,
        duplicate,
        other_group,
        {"customer_id": "", "sector": "RETAIL"},
        null_customer,
    )
    assert collect_sorted_rows(build_loss_cube(loans_df, ["region", "sector"])) == [
        ("region", None, None, 1, 1, 1000.0, 5.0),
        ("region", "", None, 1, 0, None, None),
        ("region", "EMEA", None, 3, 2, 3000.0, 15.0),
        ("region,sector", None, "RETAIL", 1, 1, 1000.0, 5.0),
        ("region,sector", "", "ENERGY", 1, 0, None, None),
        ("region,sector", "EMEA", "ENERGY", 2, 1, 2000.0, 10.0),
        ("region,sector", "EMEA", "RETAIL", 1, 1, 1000.0, 5.0),
        ("sector", None, "ENERGY", 3, 1, 2000.0, 10.0),
        ("sector", None, "RETAIL", 2, 2, 2000.0, 10.0),
        ("total", None, None, 5, 2, 4000.0, 20.0),
    ]
    assert collect_rows(build_loss_cube(loans(spark, {"status": "REPAID"}))) == []


def test_concentration_index_includes_borrowers_outside_top_k(spark):
    loans_df = loans(
        spark,
        *({"customer_id": customer_id} for customer_id in ["c", "b", "c", "a", None]),
    )
    assert collect_sorted_rows(get_top_borrowers(loans_df, top=2)) == [
        ("EMEA", 1, "c", 2, 2000.0, 0.5, 0.375),
        ("EMEA", 2, "a", 1, 1000.0, 0.25, 0.375),
    ]


def test_usd_conversion_uses_corrected_as_of_rate_regardless_of_age(spark, euro_rates):
    rates = {
        "2024-01-09": None,
        "2024-01-10": 2.0,
        "2024-05-19": 2.0,
        "2024-05-20": 3.0,
        "9999-12-31": 3.0,
        "x": None,
    }
    loans_df = loans(
        spark,
        *({"currency": "EUR", "origination_date": day} for day in rates),
        {"origination_date": None},
    )
    assert dict(
        collect_rows(
            with_usd_amounts(loans_df, euro_rates), "origination_date", "usd_per_unit"
        )
    ) == rates | {None: 1.0}


def test_stress_test_caps_loss_at_exposure_and_counts_unpriced_loans(spark, euro_rates):
    unpriced = {"currency": "CAD"}, {"pd_score": 2.0}
    loans_df = loans(
        spark, {"pd_score": 0.125}, {"currency": "EUR", "pd_score": 0.75}, *unpriced
    )
    stressed_df = run_stress_test(
        loans_df, euro_rates, [Scenario("crash", pd_factor=2.0, lgd_shift=0.75)]
    )
    assert collect_rows(stressed_df) == [
        ("ENERGY", "crash", 4, 2, 3000.0, 2250.0, 0.75)
    ]


def test_rolling_originations_fill_date_gaps_and_average_over_loans(spark):
    originations = [
        ("2024-01-01", 0.25),
        ("2024-01-01", 0.25),
        ("2024-01-02", 1.0),
        ("2024-01-05", None),
    ]
    loans_df = loans(
        spark,
        *({"origination_date": day, "pd_score": score} for day, score in originations),
    )
    actual = collect_sorted_rows(
        compute_rolling_originations(loans_df, days=2),
        "snapshot_date",
        "new_loans",
        "loans_2d",
        "avg_pd_2d",
    )
    assert [row[1:] for row in actual] == [
        (2, 2, 0.25),
        (1, 3, 0.5),
        (0, 1, 1.0),
        (0, 0, None),
        (1, 1, None),
    ]


def test_runoff_includes_origination_date_and_excludes_maturity_date(spark):
    terms = {
        "2025-07-31": "2025-09-30",
        "2020-01-01": "2025-07-01",
        "2025-08-02": "2025-06-01",
        "2020-01-02": "",
    }
    loans_df = loans(
        spark,
        *(
            {"origination_date": start, "maturity_date": end}
            for start, end in terms.items()
        ),
    )
    assert collect_sorted_rows(
        compute_runoff(loans_df, date(2025, 6, 30), months=3), "month_end", "loan_count"
    ) == [
        (date(2025, 6, 30), 1),
        (date(2025, 7, 31), 1),
        (date(2025, 8, 31), 1),
        (date(2025, 9, 30), 0),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e13, *[100.01] * 1000], 10000000100010.0),
        ([1e13, 1.015, 0.01, 0.01, 0.01, -1e13], 1.05),
    ],
)
def test_summaries_stay_exact_with_extreme_amounts(spark, amounts, total, partitions):
    loans_df = loans(
        spark, *({"loan_amount": amount} for amount in amounts)
    ).repartition(partitions)
    assert (
        risk_tiers(loans_df).first().total_exposure
        == sector_concentration(loans_df).first().total_exposure
        == total
    )
    assert get_latest_days(daily_originations(loans_df)).first().new_volume == total
