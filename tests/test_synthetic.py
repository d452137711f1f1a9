"""Tests for synthetic loan generation and defect injection."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from loanlens.codes import RATINGS, STANDARD_CODES
from loanlens.profiling.columns import count_malformed_values
from loanlens.quality.grading import count_by_status
from loanlens.quality.suite import run_checks
from loanlens.schemas import RAW_LOANS
from loanlens.sources.tables import read_table
from loanlens.synthetic import queries
from loanlens.synthetic.defects import (
    evaluate_defect_detection,
    inject_duplicates,
    inject_negatives,
)
from loanlens.synthetic.portfolio import BOOKING_CURRENCIES, generate_loans
from tests.support import (
    NAN,
    to_pandas_by_row_id,
    data_dir,
    loans,
    collect_rows,
    collect_sorted_rows,
)

AS_OF = date(2025, 6, 30)


def assert_mean(values: pd.Series, expected_mean: float, stddev: float) -> None:
    assert values.mean() == pytest.approx(
        expected_mean, abs=5 * stddev / math.sqrt(len(values))
    )


@pytest.fixture(scope="module")
def book(spark):
    return to_pandas_by_row_id(read_table(spark, data_dir("sf0.01"), "raw_loans"))


@pytest.fixture(scope="module")
def made(spark):
    return to_pandas_by_row_id(queries.gen_loans(spark, data_dir("sf0.1")))


def test_generated_loans_are_complete_well_formed_and_match_source_row_count(
    spark, made
):
    assert list(made.index) == list(
        range(1, read_table(spark, data_dir("sf0.1"), "raw_loans").count() + 1)
    )
    assert made.notna().all(axis=None) and set(made.loaded_at) == {
        "2025-06-30 00:00:00"
    }
    small_df = generate_loans(spark, 5000, AS_OF)
    assert small_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in RAW_LOANS
    ]
    assert count_malformed_values(small_df).isEmpty()


def test_codes_are_uniformly_distributed(made):
    for column, codes in (STANDARD_CODES | {"currency": BOOKING_CURRENCIES}).items():
        assert set(made[column]) == set(codes)
        for code in codes:
            assert_mean(
                made[column] == code,
                1 / len(codes),
                math.sqrt(len(codes) - 1) / len(codes),
            )


def test_numbers_and_dates_follow_expected_distributions(made):
    assert_mean(made.lgd_score, 0.5, 0.6 / math.sqrt(12))
    assert_mean(np.log(made.loan_amount), 12, 1.5)
    for notch, rating in enumerate(RATINGS):
        scores = made.pd_score[made.risk_rating == rating] / 2**notch
        assert_mean(scores, 0.001, 0.0002)
        assert scores.std() == pytest.approx(0.0002, rel=0.05)
    for column, decimals in {
        "loan_amount": 2,
        "exposure_at_default": 2,
        "lgd_score": 4,
        "pd_score": 6,
    }.items():
        assert made[column].equals(made[column].round(decimals))
    assert (made.exposure_at_default / made.loan_amount).between(0.7999, 1.2001).all()

    origination_dates = pd.to_datetime(made.origination_date)
    maturity_dates = pd.to_datetime(made.maturity_date)
    assert tuple(
        (pd.Timestamp(AS_OF) - origination_dates).dt.days.agg(["min", "max"])
    ) == (30, 730)
    assert tuple((maturity_dates - origination_dates).dt.days.agg(["min", "max"])) == (
        365,
        3650,
    )
    assert (made.customer_id.min(), made.customer_id.max()) == ("CUST1000", "CUST9999")


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    baseline_rows = collect_sorted_rows(generate_loans(spark, 50, AS_OF))
    assert baseline_rows == collect_sorted_rows(generate_loans(spark, 999, AS_OF))[:50]
    assert baseline_rows != collect_sorted_rows(
        generate_loans(spark, 50, AS_OF, seed=7)
    )


def test_exact_sample_is_uniformly_distributed(spark, book):
    sample = to_pandas_by_row_id(queries.gen_exact_sample(spark, data_dir("sf0.01")))
    assert sample.loan_id.equals(book.loan_id[sample.index])
    for _, part in sample.groupby("sample_part"):
        assert len(part) == 0.02 * len(book)
        assert_mean(pd.Series(part.index < np.median(book.index)), 0.5, 0.5)


def test_inject_nulls_affects_one_column_per_sample_part(spark, book):
    actual = to_pandas_by_row_id(queries.gen_inject_nulls(spark, data_dir("sf0.01")))
    expected = book.copy()
    nulled_column = actual.pop("nulled_column")
    for column in ("pd_score", "risk_rating", "loan_amount"):
        assert (nulled_column == column).sum() == 0.02 * len(book)
        expected.loc[nulled_column == column, column] = None
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)


def test_inject_negatives_negates_amounts_in_sampled_rows(spark, book):
    actual = to_pandas_by_row_id(
        queries.gen_inject_negatives(spark, data_dir("sf0.01"))
    )
    is_sampled = actual.pop("picked")
    assert is_sampled.sum() == 0.02 * len(book)
    assert actual.equals(
        book.assign(loan_amount=book.loan_amount.mask(is_sampled, -book.loan_amount))
    )


def test_inject_duplicates_copies_first_loan_id_to_sampled_rows(spark, book):
    actual = to_pandas_by_row_id(
        queries.gen_inject_duplicates(spark, data_dir("sf0.01"))
    )
    is_sampled = actual.pop("picked")
    assert is_sampled.sum() == 30
    assert actual.equals(
        book.assign(loan_id=book.loan_id.mask(is_sampled, book.loan_id.iloc[0]))
    )


def test_inject_out_of_range_assigns_distinct_invalid_scores_to_sampled_rows(
    spark, book
):
    actual = to_pandas_by_row_id(
        queries.gen_inject_out_of_range(spark, data_dir("sf0.01"))
    )
    is_sampled = actual.pop("picked")
    assert is_sampled.sum() == actual.pd_score[is_sampled].nunique() == 0.01 * len(book)
    assert actual.pd_score[is_sampled].between(1.1, 2.0).all()
    assert actual.equals(
        book.assign(pd_score=book.pd_score.mask(is_sampled, actual.pd_score))
    )


def test_defect_injection_handles_small_table_with_edge_case_values(spark):
    df = loans(
        spark,
        {"loan_id": None, "loan_amount": -5.0},
        {"loan_amount": 0.0},
        {"loan_amount": NAN},
    )
    assert (
        repr(collect_rows(inject_negatives(df, 1, share=1).rows, "loan_amount"))
        == "[(5.0,), (0.0,), (None,)]"
    )
    assert collect_rows(inject_duplicates(df, 1).rows, "loan_id") == [(None,)] * 3


def test_default_defects_trigger_targeted_checks(spark):
    status_counts = count_by_status(
        run_checks(queries.gen_defective_loans(spark, data_dir("sf0.001")))
    )
    assert dict(collect_rows(status_counts)) == {"PASS": 11, "WARN": 6, "FAIL": 1}


def test_defect_detection_finds_injected_defects_without_false_positives(spark):
    loans_df = loans(spark, *[{}] * 3000, {"loan_amount": -1.0}, {"currency": "x"})
    metrics = {
        f"{name}:{column}": counts
        for name, column, *counts in evaluate_defect_detection(loans_df).collect()
    }
    assert (
        metrics.pop("NULL_COMPLETENESS:risk_rating")
        == metrics.pop("NULL_COMPLETENESS:loan_amount")
        == [3000, 60, 60]
    )
    assert metrics.pop("RANGE_VALIDATION:pd_score") == [3000, 30, 30]
    assert metrics.pop("DUPLICATE_ID:loan_id") in ([3000, 30, 30], [3000, 30, 29])
    for partially_masked_check in (
        "NULL_COMPLETENESS:pd_score",
        "NEGATIVE_VALUE:loan_amount",
    ):
        _, injected_count, detected_count = metrics.pop(partially_masked_check)
        assert 54 <= detected_count <= injected_count == 60
    assert all(counts == [3000, 0, 0] for counts in metrics.values())
