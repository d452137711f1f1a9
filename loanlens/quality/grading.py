"""Compute failure rates and grades from failure counts, and roll grades up into an overall run status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sql import format_literals

# Ordered by increasing severity.
GRADES = ("PASS", "WARN", "FAIL")
WARN_RATE = 0.01
FAIL_RATE = 0.05


def compute_failure_rate(
    failed: Column | str = "records_failed", checked: Column | str = "records_checked"
) -> Column:
    """Return the unrounded failure rate, or 0 if no records were checked."""
    return F.coalesce(F.try_divide(failed, checked), F.lit(0.0))


def rounded_failure_rate() -> Column:
    """Return the failure rate as logged: the exact ratio, rounded half up to 6 decimal places."""
    return F.expr(
        "DOUBLE(coalesce(round(try_divide(CAST(records_failed AS DECIMAL(16, 0)), records_checked), 6), 0))"
    )


def grade(
    rate: Column,
    warn_rate: Column | float = WARN_RATE,
    fail_rate: Column | float = FAIL_RATE,
) -> Column:
    """Return PASS below ``warn_rate``, WARN below ``fail_rate`` and FAIL otherwise, or null for a null rate."""
    return (
        F.when(rate < warn_rate, "PASS")
        .when(rate < fail_rate, "WARN")
        .when(rate.isNotNull(), "FAIL")
    )


def severity() -> Column:
    """Map ``status`` to a severity level: 1 for PASS, 2 for WARN, 3 for FAIL and null otherwise."""
    return F.expr(
        f"INT(nullif(array_position(array({format_literals(GRADES)}), status), 0))"
    )


def severity_to_grade(severity_level: Column) -> Column:
    """Map a :func:`severity` level back to its grade."""
    return F.get(F.lit(list(GRADES)), severity_level - 1)


def grade_count_columns() -> list[Column]:
    """Return aggregate expressions that count check results per grade and in total."""
    grade_counts = [
        F.expr(f"count_if(status = '{name}') AS {name.lower()}_count")
        for name in GRADES
    ]
    return [*grade_counts, F.count("*").alias("total_checks")]


def worst_grade() -> Column:
    """Return an aggregate expression for the worst grade in a group of results, defaulting to PASS."""
    return severity_to_grade(F.coalesce(F.max(severity()), F.lit(1)))


def compute_run_status(results: DataFrame) -> DataFrame:
    """Summarise a run in one row: the ``overall`` status and the check counts per grade and in total."""
    return results.agg(worst_grade().alias("overall"), *grade_count_columns())


def count_by_status(results: DataFrame) -> DataFrame:
    """Count the checks for each status present in a run."""
    return (
        results.groupBy("status")
        .agg(F.count("*").alias("check_count"))
        .orderBy("status")
    )


def issues(results: DataFrame) -> DataFrame:
    """Return the results with status WARN or FAIL."""
    return results.filter("status IN ('WARN', 'FAIL')")
