"""Diagnostics for data quality failures: affected segments, customers and exposure."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.draws import SeededRandom
from loanlens.operators.groups import top_k_per_key
from loanlens.quality.checks import Check, get_applicable_checks
from loanlens.quality.counting import (
    RESULT_COLUMNS,
    sum_partial_counts,
    check_name_columns,
    graded,
    compute_partial_counts,
    count_aggregates,
)
from loanlens.quality.rows import flag_failures, explode_failures
from loanlens.quality.standard import SINGLE_ROW_CHECKS, STANDARD_CHECKS
from loanlens.sources.scratch import checkpoint

_GROSS_AMOUNT = "coalesce(sum(abs(nanvl(loan_amount, NULL))), 0)"


def build_segment_scorecard(
    loans: DataFrame,
    by: Sequence[str] = ("region", "loan_type"),
    checks: Iterable[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Grade every check per segment. A duplicate ID counts against the segments of its later occurrences."""
    checks = get_applicable_checks(checks, loans.columns)
    totals = sum_partial_counts(
        compute_partial_counts(loans, checks, by, first_by="row_id"), by
    )
    return graded(totals, checks).select(*by, *RESULT_COLUMNS)


def find_failure_hotspots(
    loans: DataFrame,
    dimensions: Sequence[str] = ("loan_type", "region", "sector"),
    top: int = 3,
    checks: Iterable[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Return the ``top`` slices per check, ranked by failures in excess of those expected at the overall rate.

    A slice groups by one or two of the ``dimensions``; the others are null. Counts are pre-aggregated once
    by all dimensions and then rolled up into slices.
    """
    checks = get_applicable_checks(checks, loans.columns)
    partial_counts = checkpoint(
        compute_partial_counts(loans, checks, dimensions, first_by="row_id")
    )
    # Safe to broadcast: one row per check.
    overall_counts = F.broadcast(
        sum_partial_counts(partial_counts).toDF("check_no", "all_checked", "all_failed")
    )

    grouping_sets = [
        ["check_no", *columns]
        for size in (1, 2)
        for columns in combinations(dimensions, size)
    ]
    has_null_group_key = " OR ".join(
        f"(grouping({name}) = 0 AND {name} IS NULL)" for name in dimensions
    )
    slices = partial_counts.groupingSets(grouping_sets, "check_no", *dimensions).agg(
        *count_aggregates(), F.expr(has_null_group_key).alias("skip")
    )

    # Scaling the excess by the total rows checked makes it an integer, so ties compare exactly.
    scaled_excess = "CAST(records_failed AS DECIMAL(16)) * all_checked - CAST(records_checked AS DECIMAL(16)) * all_failed"
    hotspots = (
        slices.filter("NOT skip")
        .join(overall_counts, "check_no")
        .withColumn("scaled", F.expr(scaled_excess))
        .filter("scaled > 0")
    )
    return top_k_per_key(
        hotspots,
        ["check_no"],
        [F.desc("scaled"), *dimensions],
        top,
        rank="hotspot_rank",
    ).select(
        *check_name_columns(checks),
        "hotspot_rank",
        *dimensions,
        "records_checked",
        "records_failed",
        F.expr("DOUBLE(scaled) / all_checked AS excess"),
    )


def compute_exposure_impact(
    loans: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Compute the row count, customer count and gross loan amount affected by each check's failures.

    ``sole_failures`` counts the rows that fail only this check.
    """
    checks = get_applicable_checks(checks, loans.columns)
    gross_amount = F.expr(_GROSS_AMOUNT)
    patterns = (
        flag_failures(loans, checks)
        .filter("failure_count > 0")
        .groupBy("failed_checks", "failure_count", "customer_id")
        .agg(F.count("*").alias("rows"), gross_amount.alias("gross"))
    )
    by_check = explode_failures(patterns, checks).groupBy("check_no")
    impact = by_check.agg(
        F.sum("rows").alias("records_failed"),
        F.expr("sum(IF(failure_count = 1, rows, 0)) AS sole_failures"),
        F.count_distinct("customer_id").alias("customers_affected"),
        F.sum("gross").alias("gross_amount"),
    )
    metric_columns = impact.columns[1:]

    is_reported = [
        F.expr(f"any({check.scope})" if check.skip_if_unused else "true")
        for check in checks
    ]
    reported_checks = (
        loans.agg(
            gross_amount.alias("book_amount"), F.array(*is_reported).alias("reported")
        )
        .select(
            "book_amount", F.posexplode("reported").alias("check_no", "is_reported")
        )
        .filter("is_reported")
    )
    return (
        reported_checks.join(impact, "check_no", "left")
        .fillna(0, metric_columns)
        .select(
            *check_name_columns(checks),
            *metric_columns,
            F.try_divide("gross_amount", "book_amount").alias("amount_share"),
        )
    )


def find_failure_patterns(
    loans: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return the row count, gross amount and first row ID for each combination of failed checks.

    Checks that often fail together usually share a root cause.
    """
    failed_rows = flag_failures(loans, checks).filter("failure_count > 0")
    return failed_rows.groupBy("failed_checks", "failure_count").agg(
        F.count("*").alias("row_count"),
        F.expr(_GROSS_AMOUNT).alias("gross_amount"),
        F.min("row_id").alias("first_row_id"),
    )


def sample_failed_rows(
    loans: DataFrame,
    sample_size: int = 25,
    seed: int = 42,
    checks: Iterable[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Randomly sample up to ``sample_size`` failed rows per check, along with the check's total failure count."""
    checks = get_applicable_checks(checks, loans.columns)
    failed_rows = (
        flag_failures(loans, checks)
        .filter("failure_count > 0")
        .select("row_id", "loan_id", "failed_checks")
    )
    failures = explode_failures(checkpoint(failed_rows), checks)
    # Safe to broadcast: one row per check.
    failure_counts = F.broadcast(
        failures.groupBy("check_no").agg(F.count("*").alias("records_failed"))
    )
    random_sort_key = SeededRandom(seed, ["check_no", "row_id"]).bits("audit")
    sample = top_k_per_key(
        failures, ["check_no"], [random_sort_key], sample_size, rank="place"
    )
    return sample.join(failure_counts, "check_no").select(
        *check_name_columns(checks), "row_id", "loan_id", "records_failed"
    )


def estimate_failure_rates(
    loans: DataFrame,
    fraction: float = 0.1,
    seed: int = 42,
    checks: Iterable[Check] = SINGLE_ROW_CHECKS,
) -> DataFrame:
    """Estimate failure rates from a random ``fraction`` of the rows, in a single scan."""
    checks = get_applicable_checks(checks, loans.columns)
    if any(check.is_uniqueness for check in checks):
        raise ValueError(
            "a sample of rows misses most repeats, so it cannot estimate a uniqueness check"
        )
    sample = loans.filter(SeededRandom(seed).uniform("estimate") < fraction)
    return compute_partial_counts(sample, checks).select(
        *check_name_columns(checks),
        F.col("records_checked").alias("sample_checked"),
        F.col("records_failed").alias("sample_failed"),
        F.try_divide("records_failed", "records_checked").alias("estimated_rate"),
    )


def compare_clean_and_raw_risk_tiers(
    loans: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Compare risk metrics per rating between all active loans and those that pass every check."""
    metrics = {
        "count": ("count", "1"),
        "exposure": ("sum", "loan_amount"),
        "avg_pd": ("avg", "pd_score"),
        "expected_loss": ("sum", "pd_score * lgd_score * exposure_at_default"),
    }
    agg_exprs = []
    for name, (agg_func, value_sql) in metrics.items():
        agg_exprs.append(F.expr(f"{agg_func}({value_sql}) AS raw_{name}"))
        agg_exprs.append(
            F.expr(
                f"{agg_func}(IF(failure_count = 0, {value_sql}, NULL)) AS clean_{name}"
            )
        )
    return (
        flag_failures(loans, checks)
        .filter("status = 'ACTIVE'")
        .groupBy("risk_rating")
        .agg(*agg_exprs)
    )
