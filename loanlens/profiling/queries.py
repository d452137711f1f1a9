"""Profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.profiling.columns import count_malformed_values, profile_columns
from loanlens.profiling.outliers import compute_score_bands, find_amount_outliers
from loanlens.profiling.sketches import (
    DistinctSketches,
    find_frequent_values,
    estimate_percentiles,
)
from loanlens.profiling.suggestions import suggest_rules, evaluate_suggestions
from loanlens.schemas import LOAN_COLUMNS, NUMERIC_LOAN_COLUMNS
from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each of the 15 loan columns."""
    return profile_columns(read_table(spark, data_dir, "raw_loans"), LOAN_COLUMNS)


def format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed IDs, dates and timestamps by format mask."""
    return count_malformed_values(read_table(spark, data_dir, "raw_loans"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose amount is an outlier for their product, e.g. because it was entered in the wrong unit."""
    return find_amount_outliers(read_table(spark, data_dir, "raw_loans"))


def pd_bands_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected range of default probabilities for each rating, excluding outliers."""
    return compute_score_bands(read_table(spark, data_dir, "raw_loans"))


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct loan and customer counts from persisted sketches."""
    sketches = DistinctSketches(
        spark, folder or new_scratch_path(spark, "distinct-keys")
    )
    sketches.add_loads(read_table(spark, data_dir, "loan_snapshots"))
    return sketches.estimates()


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount and score percentiles for each product."""
    return estimate_percentiles(
        read_table(spark, data_dir, "raw_loans"), ["loan_type"], NUMERIC_LOAN_COLUMNS
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan and customer IDs that occur in at least 0.5% of rows, using bounded memory."""
    frequent = find_frequent_values(
        read_table(spark, data_dir, "raw_loans"), ["loan_id", "customer_id"], 0.005
    )
    return frequent.withColumnsRenamed(
        {"value": "key_value", "row_count": "estimated_count"}
    )


def suggest_dq_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer quality rules and thresholds from historical snapshots and evaluate them on the current load."""
    suggestions = suggest_rules(
        read_table(spark, data_dir, "loan_snapshots"), LOAN_COLUMNS
    )
    return evaluate_suggestions(read_table(spark, data_dir, "raw_loans"), suggestions)
