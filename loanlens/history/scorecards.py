"""Per-run scorecards and trends across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import FAILURE_RATE, exact_sum, nan_to_null
from loanlens.operators.groups import last_per_key
from loanlens.operators.lookup import lookup
from loanlens.quality.grading import (
    FAIL_RATE,
    GRADES,
    WARN_RATE,
    grade,
    grade_count_columns,
    issues,
    severity,
    worst_grade,
)

# Stored rates have six decimal places, so rounding error can be up to half of this tolerance.
RATE_TOLERANCE = 1e-6


def get_max_id_run(history: DataFrame) -> DataFrame:
    """Return the rows of the run with the highest ID. This is the latest run only if IDs increase over time."""
    return history.filter(F.col("run_id") == history.agg(F.max("run_id")).scalar())


def get_latest_run(history: DataFrame, table_name: str = "raw_loans") -> DataFrame:
    """Return the rows of a table's latest run, by timestamp rather than by ID."""
    table_history = history.filter(F.col("table_name") == table_name)
    return table_history.filter(
        F.col("run_id") == get_latest_run_ids(table_history).select("run_id").scalar()
    )


def get_latest_run_ids(history: DataFrame) -> DataFrame:
    """Return the latest ``run_id`` for each ``table_name``."""
    run_timestamps = history.select("table_name", "checked_at", "run_id").dropna()
    return last_per_key(run_timestamps, ["table_name"], ["checked_at", "run_id"]).drop(
        "checked_at"
    )


def build_run_health(results: DataFrame) -> DataFrame:
    """Return a run's results with the failure rate as a percentage."""
    return results.select(
        "check_name",
        "table_name",
        "column_name",
        "status",
        "records_checked",
        "records_failed",
        _failure_pct().alias("failure_pct"),
        "details",
        "checked_at",
    )


def build_dashboard_summary(run_health: DataFrame) -> DataFrame:
    """Add a numeric ``severity`` for colour coding to :func:`build_run_health` output, highest failure rate first."""
    return (
        run_health.drop("table_name")
        .withColumn("severity", severity())
        .orderBy(F.desc("failure_pct"), "check_name", "column_name")
    )


def trend(history: DataFrame) -> DataFrame:
    """Return check counts by grade and the unweighted mean failure rate per run and calendar day, oldest first."""
    return (
        nan_to_null(history)
        .groupBy("run_id", F.col("checked_at").cast("date").alias("day"))
        .agg(
            F.min("checked_at").alias("checked_at"),
            *grade_count_columns(),
            exact_sum(FAILURE_RATE).mean(4, percent=True).alias("avg_failure_pct"),
        )
        .drop("day")
        .orderBy("checked_at", "run_id")
    )


def get_open_issues(history: DataFrame) -> DataFrame:
    """Return the warnings and failures from each table's latest run."""
    all_issues = issues(history).select(
        "table_name", "run_id", "status", "check_name", "column_name", "details"
    )
    return lookup(
        all_issues, get_latest_run_ids(history), ["table_name", "run_id"], "left_semi"
    )


def build_monthly_scorecard(history: DataFrame) -> DataFrame:
    """Return run counts by verdict and the record-weighted failure rate for each table and month.

    Each run is assigned to the month in which it started. Identical rows are deduplicated first.
    """
    runs = (
        history.dropna(subset=["run_id", "table_name", "checked_at"])
        .distinct()
        .groupBy("table_name", "run_id")
        .agg(
            F.trunc(F.min("checked_at").cast("date"), "month").alias("month_start"),
            worst_grade().alias("verdict"),
            F.expr("sum(IF(records_checked IS NULL, NULL, records_failed)) AS failed"),
            F.expr("sum(IF(records_failed IS NULL, NULL, records_checked)) AS checked"),
        )
    )
    return runs.groupBy("table_name", "month_start").agg(
        F.count("*").alias("run_count"),
        *(
            F.count_if(F.col("verdict") == name).alias(f"{name.lower()}_runs")
            for name in GRADES
        ),
        F.try_divide(F.sum("failed"), F.sum("checked")).alias("weighted_failure_rate"),
    )


def regrade(
    history: DataFrame, warn_rate: float = WARN_RATE, fail_rate: float = FAIL_RATE
) -> DataFrame:
    """Compare each table's stored grades with grades recomputed from the record counts under the given thresholds.

    ``rate_mismatches`` counts the results whose stored rate is inconsistent with their record counts.
    """
    rate = F.expr(
        "CASE WHEN records_checked > 0 THEN records_failed / records_checked"
        " WHEN records_checked IS NOT NULL AND records_failed IS NOT NULL THEN 0 END"
    )
    stored_rate = F.col("failure_rate")
    mismatch = rate.isNotNull() & (
        stored_rate.isNull() | (F.abs(stored_rate - rate) > RATE_TOLERANCE)
    )
    new_status = grade(rate, warn_rate, fail_rate)
    return (
        nan_to_null(history)
        .groupBy(
            "table_name",
            F.col("status").alias("stored_status"),
            new_status.alias("new_status"),
        )
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(mismatch).alias("rate_mismatches"),
        )
    )


def _failure_pct() -> Column:
    """Return the stored rate as a percentage rounded to 2 places, using decimal arithmetic unless it overflows."""
    exact = "DOUBLE(round(try_cast(failure_rate AS DECIMAL(38, 24)), 4) * 100)"
    return F.expr(f"coalesce({exact}, round(nanvl(failure_rate, NULL) * 100, 2))")
