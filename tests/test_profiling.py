"""Test column profiles and learned thresholds on hand-written rows, and sketches against exact counts."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanlens.profiling import queries
from loanlens.profiling.columns import count_malformed_values, profile_columns
from loanlens.profiling.outliers import compute_score_bands, find_amount_outliers
from loanlens.profiling.sketches import (
    PERCENTILES,
    DistinctSketches,
    find_frequent_values,
)
from loanlens.profiling.suggestions import suggest_rules, evaluate_suggestions
from loanlens.schemas import LOAN_COLUMNS, NUMERIC_LOAN_COLUMNS
from loanlens.sources.tables import read_table, create_small_dataframe
from loanlens.synthetic.portfolio import generate_loans
from tests.support import NAN, data_dir, loans, collect_rows, collect_sorted_rows


def test_profile_reports_statistics_by_column_type(spark):
    rows = [
        ("b", 0.0, None),
        ("", -0.0, None),
        ("b", 3.0, None),
        ("", NAN, None),
        ("é\U0001f600", None, None),
    ]
    df = create_small_dataframe(spark, rows, "text string, number double, void string")
    assert collect_sorted_rows(profile_columns(df, df.columns)) == [
        (
            "number",
            5,
            2,
            2,
            None,
            None,
            None,
            None,
            None,
            0.0,
            3.0,
            1.0,
            pytest.approx(math.sqrt(3)),
        ),
        ("text", 5, 0, 3, 2, 0, 2, "", 2, None, None, None, None),
        ("void", 5, 5, 0, 0, None, None, None, None, None, None, None, None),
    ]


def test_malformed_values_are_grouped_by_format_mask(spark):
    loans_df = loans(
        spark,
        *(
            {"maturity_date": day}
            for day in ["2024-13-01", "2024-02-30", "On call", "", None]
        ),
    )
    actual = collect_sorted_rows(
        count_malformed_values(loans_df), "shape", "row_count", "example"
    )
    assert actual == [
        ("", 1, ""),
        ("9999-99-99", 2, "2024-02-30"),
        ("Aa aaaa", 1, "On call"),
    ]


@pytest.mark.parametrize("unit", [1, 1024])
def test_amount_outliers_are_strictly_outside_iqr_fences_at_any_scale(spark, unit):
    amounts = [12, 12.5, *[100] * 5, *[400] * 5, 3200, 3201, 0, -5, NAN]
    loans_df = loans(
        spark,
        *(
            {"loan_type": None, "loan_amount": float(unit * amount)}
            for amount in amounts
        ),
    )
    assert collect_sorted_rows(find_amount_outliers(loans_df), "row_id", "side") == [
        (1, "LOW"),
        (14, "HIGH"),
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    scores = [*[0.01, 0.03] * 20, *(10.0**power for power in range(12)), math.inf, NAN]
    loans_df = loans(
        spark,
        *({"pd_score": score} for score in scores),
        *[{"risk_rating": "A", "pd_score": 0.1}] * 3,
    )
    constant_band, clipped_band = collect_sorted_rows(compute_score_bands(loans_df))
    assert constant_band == ("A", 3, 3, 0.1, 0.1, 0.1)
    assert clipped_band == pytest.approx(("BBB", 53, 40, 0.02, -0.01, 0.05))


def test_distinct_estimates_are_close_to_exact_counts(spark):
    snapshots_pdf = (
        read_table(spark, data_dir("sf0.1"), "loan_snapshots").toArrow().to_pandas()
    )
    estimates = queries.approx_distinct_keys(spark, data_dir("sf0.1")).collect()
    assert len(estimates) == 2 * snapshots_pdf.as_of_date.nunique()
    for day, column, value_count, distinct_in_load, distinct_to_date in estimates:
        assert (
            value_count
            == snapshots_pdf[column][snapshots_pdf.as_of_date == day].count()
        )
        assert distinct_in_load == pytest.approx(
            snapshots_pdf[column][snapshots_pdf.as_of_date == day].nunique(), rel=0.04
        )
        assert distinct_to_date == pytest.approx(
            snapshots_pdf[column][snapshots_pdf.as_of_date <= day].nunique(), rel=0.04
        )


def test_distinct_sketches_update_incrementally(spark, folder):
    def create_load(day, *loan_ids):
        return create_small_dataframe(
            spark,
            [(date(2025, 1, day), loan_id) for loan_id in loan_ids],
            "as_of_date date, loan_id string",
        )

    sketches = DistinctSketches(spark, folder, ["loan_id"])
    for load_df in (
        create_load(1, None),
        create_load(2, "a", "a", ""),
        create_load(3, "a", "A"),
        create_load(2, "already sketched"),
    ):
        sketches.add_loads(load_df)
    assert [row[2:] for row in collect_sorted_rows(sketches.estimates())] == [
        (0, 0, 0),
        (3, 2, 2),
        (2, 2, 3),
    ]


def test_percentile_estimates_are_within_rank_error_tolerance(spark):
    loan_rows = read_table(spark, data_dir("sf0.01"), "raw_loans").collect()
    groups = {}
    for loan in loan_rows:
        for column in NUMERIC_LOAN_COLUMNS:
            if loan[column] is not None and not math.isnan(loan[column]):
                groups.setdefault((loan.loan_type, column), []).append(loan[column])
    estimates = queries.approx_loan_quantiles(spark, data_dir("sf0.01")).collect()
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for loan_type, column, percentile, value_count, estimate in estimates:
        values = groups[loan_type, column]
        assert value_count == len(values)
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.002) * value_count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.002) * value_count - 1
        )


@pytest.mark.parametrize(
    "position",
    ["id", "99999 - id", "id * 7919 % 100000"],
    ids=["first", "last", "scattered"],
)
def test_value_at_frequency_threshold_is_found_regardless_of_row_order(spark, position):
    key_sql = "CASE WHEN n < 500 THEN '' WHEN n < 999 THEN 'rarer' WHEN n > 9999 THEN hex(n) END AS key"
    df = (
        spark.range(100_000, numPartitions=13)
        .selectExpr(f"{position} AS n")
        .selectExpr(key_sql)
    )
    assert collect_rows(find_frequent_values(df, ["key"], 0.005)) == [
        ("key", "", 500, 100_000)
    ]


def test_suggested_rules_pass_similar_load_and_detect_drift(spark):
    snapshots_df = generate_loans(spark, 20_000, date(2025, 1, 31)).withColumn(
        "as_of_date", F.col("row_id") % 4
    )
    suggestions = suggest_rules(snapshots_df, LOAN_COLUMNS)
    rule_counts = Counter(suggestion.check.name for suggestion in suggestions)
    assert rule_counts >= Counter(
        NOT_NULL=15,
        UNIQUE=1,
        CODE_LIST=6,
        FORMAT=4,
        DATE_ORDER=1,
        RANGE_BY_CODE=8,
        RATIO=1,
    )

    similar_df = generate_loans(spark, 20_000, date(2025, 1, 31), seed=1)
    assert (
        evaluate_suggestions(similar_df, suggestions)
        .where("status != 'PASS'")
        .isEmpty()
    )

    drift_exprs = {
        "lgd_score": "lgd_score * 100",
        "loan_id": "lower(loan_id)",
        "loan_amount": "loan_amount * 2",
    }
    drifted_df = similar_df.withColumns(
        {name: F.expr(expression) for name, expression in drift_exprs.items()}
    )
    failed = collect_rows(
        evaluate_suggestions(drifted_df, suggestions).where("status = 'FAIL'"),
        "rule_kind",
        "column_name",
    )
    assert set(failed) >= {
        ("FRACTION", "lgd_score"),
        ("FORMAT", "loan_id"),
        ("RATIO", "exposure_at_default"),
    }


def test_rule_suggestion_handles_adversarial_data(spark, hostile_dir):
    rules = queries.suggest_dq_rules(spark, hostile_dir).collect()
    assert rules and all(
        rule.archive_rate < rule.warn_rate < rule.fail_rate for rule in rules
    )


@pytest.mark.parametrize(
    ("n_codes", "share", "listed"),
    [(21, 0.005, True), (300, 0.005, False), (300, 0.001, True)],
)
def test_min_value_share_limits_code_list_cardinality(spark, n_codes, share, listed):
    snapshots_df = spark.range(2_100).selectExpr(
        "DATE '2025-01-31' AS as_of_date", f"concat('C', id % {n_codes}) AS code"
    )
    suggestions = suggest_rules(snapshots_df, ["code"], min_value_share=share)
    assert (
        any(suggestion.check.name == "CODE_LIST" for suggestion in suggestions)
        == listed
    )
