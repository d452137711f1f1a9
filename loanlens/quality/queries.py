"""Data quality queries over the current load in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanlens.quality import standard
from loanlens.quality.catalogue import load_catalogue, run_catalogue
from loanlens.quality.checks import Check
from loanlens.quality.diagnostics import (
    sample_failed_rows,
    estimate_failure_rates,
    compute_exposure_impact,
    find_failure_hotspots,
    find_failure_patterns,
    compare_clean_and_raw_risk_tiers,
    build_segment_scorecard,
)
from loanlens.quality.grading import issues, compute_run_status, count_by_status
from loanlens.quality.suite import grade_checks, run_checks
from loanlens.sources.tables import read_with_inferred_schema, read_table


def dq_null_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the nine critical columns for missing values."""
    return _check_loans(spark, data_dir, standard.NULL_CHECKS)


def dq_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for negative loan amounts and exposures."""
    return _check_loans(spark, data_dir, standard.NEGATIVE_CHECKS)


def dq_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that PD and LGD scores are between 0 and 1."""
    return _check_loans(spark, data_dir, standard.RANGE_CHECKS)


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate loan IDs, using an exact count of occurrences after the first."""
    return _check_loans(spark, data_dir, [standard.DUPLICATE_CHECK])


def dq_rating_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check risk ratings against the rating scale and list invalid values."""
    return _check_loans(spark, data_dir, [standard.RATING_CHECK])


def dq_date_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each loan's maturity date is after its origination date."""
    return _check_loans(spark, data_dir, [standard.DATE_CHECK])


def dq_default_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for defaulted loans that still have a low PD score."""
    return _check_loans(spark, data_dir, [standard.DEFAULT_PD_CHECK])


def dq_currency_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check currencies against the whitelist and list unapproved values."""
    return _check_loans(spark, data_dir, [standard.CURRENCY_CHECK])


def dq_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 18 standard checks as a dry run, without logging the results."""
    return _check_loans(spark, data_dir, standard.STANDARD_CHECKS)


def dq_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the standard checks by status for the current load."""
    return count_by_status(
        grade_checks(read_with_inferred_schema(spark, data_dir, "raw_loans"))
    )


def dq_overall_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current load's overall status in one row, for use as a scheduler's quality gate."""
    return compute_run_status(
        grade_checks(read_with_inferred_schema(spark, data_dir, "raw_loans"))
    )


def dq_load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard checks that warn or fail on the current load, with their details."""
    return issues(dq_check_table(spark, data_dir)).select(
        "status", "check_name", "column_name", "details"
    )


def dq_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the dq_rules table against its own thresholds, logging skipped rules."""
    loans = read_with_inferred_schema(spark, data_dir, "raw_loans")
    return run_catalogue(
        loans, load_catalogue(read_table(spark, data_dir, "dq_rules"), loans.schema)
    )


def dq_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of all checks by region and loan type."""
    return build_segment_scorecard(read_table(spark, data_dir, "raw_loans"))


def dq_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three portfolio slices with the most excess failures for each check."""
    return find_failure_hotspots(read_table(spark, data_dir, "raw_loans"))


def dq_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of checks that fail on the same rows, for root cause analysis."""
    return find_failure_patterns(read_table(spark, data_dir, "raw_loans"))


def dq_exposure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan amount and number of customers affected by each check's failures."""
    return compute_exposure_impact(read_table(spark, data_dir, "raw_loans"))


def failure_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Randomly sample up to 25 failed rows per check for a data steward to review."""
    return sample_failed_rows(read_table(spark, data_dir, "raw_loans"), seed=seed)


def sampled_dq_estimate(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Estimate failure rates from a 10 percent random sample of the load."""
    return estimate_failure_rates(read_table(spark, data_dir, "raw_loans"), seed=seed)


def clean_vs_raw_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk metrics per rating with and without the rows that fail a check."""
    return compare_clean_and_raw_risk_tiers(read_table(spark, data_dir, "raw_loans"))


def _check_loans(
    spark: SparkSession, data_dir: str, checks: Iterable[Check]
) -> DataFrame:
    return run_checks(read_with_inferred_schema(spark, data_dir, "raw_loans"), checks)
