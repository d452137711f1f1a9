"""Queries over the data quality history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.history.audit import audit_runs
from loanlens.history.scorecards import (
    build_dashboard_summary,
    build_run_health,
    build_monthly_scorecard,
    get_latest_run,
    get_open_issues,
    regrade,
    get_max_id_run,
    trend,
)
from loanlens.history.series import find_incidents, detect_rate_anomalies
from loanlens.sources.tables import read_table


def dq_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the run with the highest ID, with failure rates as percentages."""
    return build_run_health(get_max_id_run(read_table(spark, data_dir, "dq_results")))


def dq_newest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the loan table's latest run by timestamp, for histories with random run IDs."""
    return build_run_health(get_latest_run(read_table(spark, data_dir, "dq_results")))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard scorecard for the run with the highest ID, sorted by descending failure rate."""
    return build_dashboard_summary(dq_health(spark, data_dir))


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check counts by grade and the mean failure rate for each run and day."""
    return trend(read_table(spark, data_dir, "dq_results"))


def dq_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warnings and failures from each monitored table's latest run."""
    return get_open_issues(read_table(spark, data_dir, "dq_results"))


def dq_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by verdict and the record-weighted failure rate for each table and month."""
    return build_monthly_scorecard(read_table(spark, data_dir, "dq_results"))


def dq_regrade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored grades and rates with those recomputed under the current thresholds."""
    return regrade(read_table(spark, data_dir, "dq_results"))


def dq_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents (consecutive runs in which a check warned or failed) and their resolution times."""
    return find_incidents(read_table(spark, data_dir, "dq_results"))


def dq_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which a check's failure rate spiked above its rolling baseline."""
    return detect_rate_anomalies(read_table(spark, data_dir, "dq_results"))


def dq_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every logged run for missing, duplicate and ungraded checks."""
    return audit_runs(read_table(spark, data_dir, "dq_results"))
