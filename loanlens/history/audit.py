"""Audit the run history for missing, duplicate and ungraded results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sql import literal
from loanlens.functions.text import concat_matching_names
from loanlens.quality.checks import Check
from loanlens.quality.grading import severity
from loanlens.quality.standard import STANDARD_CHECKS


def audit_runs(
    history: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return one row per table and run, with ``is_sound`` true if each of the ``checks`` was logged once, with a grade.

    An incomplete run can look like a pass, and a run that was logged twice is double-counted in the
    trend. Checks that emit no result when no rows are in scope are never reported as missing.
    """
    per_check = (
        history.dropna(subset=["table_name", "run_id"])
        .groupBy("table_name", "run_id", "check_name", "column_name")
        .agg(
            F.min("checked_at").alias("checked_at"),
            F.count("*").alias("rows"),
            F.count(severity()).alias("graded"),
        )
    )
    missing_conditions = {
        check.label: f"NOT any(check_name <=> {literal(check.name)} AND column_name <=> {literal(check.column)})"
        for check in checks
        if not check.skip_if_unused
    }
    runs = per_check.groupBy("table_name", "run_id").agg(
        F.min("checked_at").alias("started_at"),
        F.sum("rows").alias("result_count"),
        F.expr("sum(rows - 1) AS repeated_results"),
        F.expr("sum(rows - graded) AS ungraded_results"),
        concat_matching_names(missing_conditions).alias("missing_checks"),
    )
    return runs.withColumn(
        "is_sound",
        F.expr("repeated_results = 0 AND ungraded_results = 0 AND missing_checks = ''"),
    )
