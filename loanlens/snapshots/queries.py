"""Queries over the archived month-end snapshots in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.snapshots.defaults import backtest_scores, compute_vintage_curves
from loanlens.snapshots.migration import (
    compute_cumulative_default_curve,
    compute_migration_matrix,
)
from loanlens.snapshots.movements import (
    compute_book_movements,
    compute_distribution_drift,
    find_stale_scores,
)
from loanlens.snapshots.remediation import compute_defect_turnover
from loanlens.sources.tables import read_table


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loans and amounts added, removed or changed between month-ends."""
    return compute_book_movements(read_table(spark, data_dir, "loan_snapshots"))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of five core columns between month-ends."""
    return compute_distribution_drift(read_table(spark, data_dir, "loan_snapshots"))


def stale_pd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open loans whose PD score was unchanged for at least six consecutive month-ends."""
    return find_stale_scores(read_table(spark, data_dir, "loan_snapshots"))


def dq_defect_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing loans that are new, still failing, fixed or removed from the book, per check and month-end."""
    return compute_defect_turnover(read_table(spark, data_dir, "loan_snapshots"))


def rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly transition matrix between ratings, default and repayment."""
    return compute_migration_matrix(read_table(spark, data_dir, "loan_snapshots"))


def default_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each rating's cumulative default probability over five years from the monthly transition matrix."""
    return compute_cumulative_default_curve(
        read_table(spark, data_dir, "loan_snapshots")
    )


def vintage_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative defaults per origination quarter and month-end."""
    return compute_vintage_curves(read_table(spark, data_dir, "loan_snapshots"))


def pd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the first snapshot's PD scores against the defaults observed later."""
    return backtest_scores(read_table(spark, data_dir, "loan_snapshots"))
