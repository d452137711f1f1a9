"""Tests for data quality checks on hand-written boundary cases, and for the random sampling jobs."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta, timezone

import pytest

from loanlens.quality import queries, standard
from loanlens.quality.catalogue import load_catalogue, run_catalogue
from loanlens.quality.checks import (
    Check,
    MissingColumnError,
    in_range,
    in_set,
    matches_regex,
    unique,
)
from loanlens.quality.diagnostics import (
    sample_failed_rows,
    estimate_failure_rates,
    build_segment_scorecard,
)
from loanlens.quality.grading import (
    compute_failure_rate,
    grade,
    compute_run_status,
    rounded_failure_rate,
)
from loanlens.quality.rows import flag_failures
from loanlens.quality.suite import MAX_LISTED_VALUES, Run, run_checks
from loanlens.schemas import DQ_RULES
from loanlens.sources.tables import read_table, create_small_dataframe
from tests.support import (
    NAN,
    data_dir,
    create_dataframe,
    loans,
    results,
    collect_rows,
    collect_sorted_rows,
)


def outcome(spark, check: Check, *rows: dict) -> list[tuple]:
    return collect_rows(
        run_checks(loans(spark, *rows), [check]),
        "records_checked",
        "records_failed",
        "details",
    )


def rows_with_values(column: str, *values) -> list[dict]:
    return [{column: value} for value in values]


@pytest.mark.parametrize(
    ("check", "values", "failed", "details"),
    [
        (standard.NULL_CHECKS[0], [None, "", " "], 1, "1 null values found"),
        (standard.NULL_CHECKS[4], [None, NAN, 0.0], 2, "2 null values found"),
        (
            standard.NEGATIVE_CHECKS[0],
            [-0.01, 0.0, 5.0, None],
            1,
            "1 negative amounts detected",
        ),
        (standard.NEGATIVE_CHECKS[1], [-0.0, NAN], 0, "All values positive"),
        (
            standard.RANGE_CHECKS[0],
            [0.0, 1.0, -0.1, 1.1, None, NAN],
            2,
            "2 out-of-range scores [0,1]",
        ),
        (
            standard.DUPLICATE_CHECK,
            ["a", "a", None, None, "", "A", "a "],
            2,
            "2 duplicate loan_ids",
        ),
        (
            standard.RATING_CHECK,
            ["aaa", "NR", "NR", "AAA", None],
            3,
            "3 unknown risk ratings: ['aaa', 'NR']",
        ),
        (
            standard.CURRENCY_CHECK,
            ["HKD", "{n}", "", "it's"],
            3,
            "3 unapproved currencies: ['{n}', '', 'it's']",
        ),
        (
            standard.DATE_CHECK,
            ["2024-01-14", "2024-01-15", "2024-01-16", "2023-13-01", None],
            2,
            "2 records where maturity <= origination",
        ),
    ],
    ids=lambda value: value.label if isinstance(value, Check) else "",
)
def test_standard_checks_handle_boundary_values(spark, check, values, failed, details):
    assert outcome(spark, check, *rows_with_values(check.column, *values)) == [
        (len(values), failed, details)
    ]


def test_default_pd_check_applies_only_to_defaulted_loans(spark):
    defaulted = [
        {"status": "DEFAULTED", "pd_score": score} for score in (0.049, 0.05, None)
    ]
    non_defaulted = rows_with_values("status", "ACTIVE", "defaulted", None)
    details = "1 defaulted loans with PD < 0.05 (possible stale scores)"
    assert outcome(spark, standard.DEFAULT_PD_CHECK, *defaulted, *non_defaulted) == [
        (3, 1, details)
    ]
    assert outcome(spark, standard.DEFAULT_PD_CHECK, *non_defaulted) == []


def test_invalid_value_list_is_truncated_but_count_is_exact(spark):
    codes = [f"X{number}" for number in range(MAX_LISTED_VALUES + 50, 0, -1)]
    listed_codes = ", ".join(f"'{code}'" for code in codes[:MAX_LISTED_VALUES])
    details = f"150 unapproved currencies: [{listed_codes}, ...]"
    assert outcome(
        spark, standard.CURRENCY_CHECK, *rows_with_values("currency", *codes)
    ) == [(150, 150, details)]


def test_grades_use_unrounded_rate_and_stored_rates_round_half_up(spark):
    cases = [
        (0, 0, "PASS", 0.0),
        (9, 1000, "PASS", 0.009),
        (10, 1000, "WARN", 0.01),
        (49, 1000, "WARN", 0.049),
        (50, 1000, "FAIL", 0.05),
        (99_996, 10_000_000, "PASS", 0.01),
        (1, 128, "PASS", 0.007813),
        (10**12, 3 * 10**12, "FAIL", 0.333333),
    ]
    counts_df = create_small_dataframe(
        spark,
        [case[:2] for case in cases],
        "records_failed bigint, records_checked bigint",
    )
    assert (
        collect_rows(
            counts_df.select("*", grade(compute_failure_rate()), rounded_failure_rate())
        )
        == cases
    )


def test_empty_table_passes_seventeen_checks_in_order(spark):
    expected = [
        (check.name, check.column, "PASS")
        for check in standard.STANDARD_CHECKS
        if not check.skip_if_unused
    ]
    assert (
        collect_rows(run_checks(loans(spark)), "check_name", "column_name", "status")
        == expected
    )
    assert len(expected) == 17


@pytest.mark.parametrize(
    ("statuses", "overall"),
    [([], "PASS"), (["PASS", "WARN"], "WARN"), (["FAIL", "WARN"], "FAIL")],
)
def test_run_status_is_worst_check_status(spark, statuses, overall):
    assert (
        compute_run_status(results(spark, *rows_with_values("status", *statuses)))
        .first()
        .overall
        == overall
    )


def test_missing_column_skips_or_raises_depending_on_check(spark):
    loans_df = loans(spark, {})
    assert run_checks(loans_df.drop("lgd_score", "exposure_at_default")).count() == 13
    assert (
        run_checks(loans_df.select("row_id"), standard.RANGE_CHECKS).dtypes
        == run_checks(loans_df).dtypes
    )
    for column in ("loan_id", "risk_rating", "maturity_date", "status", "currency"):
        with pytest.raises(MissingColumnError, match=column):
            run_checks(loans_df.drop(column))


def test_custom_checks_run_on_arbitrary_schema(spark):
    df = create_small_dataframe(
        spark,
        [("b1", 1, 5), ("it's", 2, 1), ("a1", 2, 9)],
        "`the code` string, low int, high int",
    )
    checks = [
        Check("ORDER", "high", "high < low", also_reads=("low",), warn_rate=0.5),
        matches_regex("FORMAT", "the code", r"[a-z]\d"),
        matches_regex("NO_QUOTE", "the code", r"[^']+"),
        in_set("LIST", "the code", ["it's"], failed_text="{values}"),
        unique("ONCE", "low", scope="high > 1"),
    ]
    assert collect_rows(run_checks(df, checks), "status", "details") == [
        ("PASS", "1 records failed"),
        ("FAIL", "1 records failed"),
        ("FAIL", "1 records failed"),
        ("FAIL", "['a1', 'b1']"),
        ("PASS", "All records pass"),
    ]


def test_runs_all_checks_when_they_exceed_one_scan(spark):
    checks = [in_range(f"FROM_{low}", "id", low) for low in range(120)]
    assert collect_rows(run_checks(spark.range(200), checks), "records_failed") == [
        (low,) for low in range(120)
    ]


def test_failed_checks_are_sorted_with_multiple_uniqueness_checks(spark):
    loans_df = loans(
        spark,
        {"loan_id": "a"},
        {"loan_id": "a", "currency": "x", "status": None},
        {"customer_id": "CUST2"},
    )
    flagged_df = flag_failures(
        loans_df, [unique("ONE_LOAN", "customer_id"), *standard.STANDARD_CHECKS]
    )
    assert collect_sorted_rows(
        flagged_df, "row_id", "failure_count", "failed_checks"
    ) == [
        (1, 0, ""),
        (
            2,
            4,
            "CURRENCY_WHITELIST:currency,DUPLICATE_ID:loan_id,NULL_COMPLETENESS:status,ONE_LOAN:customer_id",
        ),
        (3, 0, ""),
    ]


def test_duplicate_id_counts_against_segment_of_later_row(spark):
    loans_df = loans(
        spark, {"loan_id": "a", "region": "APAC"}, {"loan_id": "a", "region": None}
    )
    scorecard_df = build_segment_scorecard(
        loans_df, ["region"], [standard.DUPLICATE_CHECK]
    )
    assert dict(collect_rows(scorecard_df, "region", "records_failed")) == {
        "APAC": 0,
        None: 1,
    }


def test_run_ids_sort_chronologically_and_timestamps_are_utc():
    first = Run.starting_now()
    second = Run.starting_now()
    assert "FFFFFFFF" < first.run_id < second.run_id
    assert abs(first.checked_at - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=1
    )
    assert Run(
        "x", datetime(2025, 7, 1, 8, tzinfo=timezone(timedelta(hours=2)))
    ).checked_at == datetime(2025, 7, 1, 6)


def test_catalogue_skips_and_reports_invalid_rules(spark, caplog):
    rule_configs = [
        {
            "rule_kind": "RANGE",
            "column_name": "loan_amount",
            "max_value": 999.0,
            "fail_rate": 2.0,
        },
        {"rule_kind": "MANUAL", "column_name": "status"},
        {"rule_kind": "NOT_NULL", "column_name": "collateral"},
        {"rule_kind": "RANGE", "column_name": "status"},
    ]
    rules_df = create_dataframe(
        spark,
        [
            {"rule_id": n, "check_name": "OWN", **rule}
            for n, rule in enumerate(rule_configs)
        ],
        DQ_RULES,
    )
    loans_df = loans(spark, {})
    catalogue = load_catalogue(rules_df, loans_df.schema)
    assert catalogue.skipped == {
        1: "unknown kind MANUAL",
        2: "no column collateral",
        3: "column status is of type string",
    }
    assert caplog.text.count("Skipping rule") == 3
    assert collect_rows(run_catalogue(loans_df, catalogue)) == [
        (0, "OWN", "loan_amount", "WARN", 1, 1, 1.0)
    ]


def test_catalogue_runs_all_rules_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr("loanlens.quality.catalogue.RULES_PER_PLAN", 3)
    base_rule = {
        "check_name": "OWN",
        "rule_kind": "RANGE",
        "column_name": "loan_amount",
    }
    rules_df = create_dataframe(
        spark,
        [{"rule_id": n, "max_value": float(n), **base_rule} for n in range(7)],
        DQ_RULES,
    )
    loans_df = loans(spark, *({"loan_amount": amount + 0.5} for amount in range(7)))
    results_df = run_catalogue(loans_df, load_catalogue(rules_df, loans_df.schema))
    assert collect_sorted_rows(results_df, "rule_id", "records_failed") == [
        (n, 7 - n) for n in range(7)
    ]


def test_audit_sample_is_uniform_over_failures_of_each_check(spark):
    loans_df = read_table(spark, data_dir("sf0.01"), "raw_loans")
    failures_by_check = {}
    for row_id, labels in collect_sorted_rows(
        flag_failures(loans_df).filter("failure_count > 0"), "row_id", "failed_checks"
    ):
        for label in labels.split(","):
            failures_by_check.setdefault(label, []).append(row_id)

    sample = collect_sorted_rows(
        queries.failure_audit_sample(spark, data_dir("sf0.01"))
    )
    assert sample == collect_sorted_rows(sample_failed_rows(loans_df.repartition(5)))
    assert Counter(f"{row[0]}:{row[1]}" for row in set(sample)) == {
        k: min(len(v), 25) for k, v in failures_by_check.items()
    }
    in_lower_half = []
    for name, column, row_id, _, records_failed in sample:
        failed_row_ids = failures_by_check[f"{name}:{column}"]
        assert records_failed == len(failed_row_ids)
        in_lower_half.append(failed_row_ids.index(row_id) < len(failed_row_ids) / 2)
    assert sum(in_lower_half) / len(sample) == pytest.approx(
        0.5, abs=2.5 / math.sqrt(len(sample))
    )


def test_estimated_failure_rates_are_close_to_exact_rates(spark):
    loans_df = read_table(spark, data_dir("sf0.1"), "raw_loans")
    exact_results = sorted(run_checks(loans_df, standard.SINGLE_ROW_CHECKS).collect())
    estimates = sorted(queries.sampled_dq_estimate(spark, data_dir("sf0.1")).collect())
    assert estimates == sorted(
        estimate_failure_rates(loans_df.repartition(5)).collect()
    )
    for exact, estimate in zip(exact_results, estimates, strict=True):
        sample_size = estimate.sample_checked
        rate = exact.failure_rate
        assert sample_size == pytest.approx(
            exact.records_checked / 10, abs=1.5 * math.sqrt(exact.records_checked)
        )
        assert estimate.estimated_rate == pytest.approx(
            rate, abs=5 * math.sqrt(rate * (1 - rate) / sample_size)
        )


def test_failure_rate_estimation_rejects_uniqueness_checks(spark):
    with pytest.raises(ValueError, match="uniqueness"):
        estimate_failure_rates(loans(spark), checks=standard.STANDARD_CHECKS)
