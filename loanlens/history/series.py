"""Time series analysis of check results.

A series is one check on one column of one table. Its rows within a run are aggregated into one observation, so
duplicate appends have no effect. Series are processed in blocks, because a table that is checked far more often
than the others would otherwise skew the work onto a few tasks.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loanlens.operators.sequences import collapse_consecutive_states, with_lookback
from loanlens.quality.grading import GRADES, severity_to_grade, severity

SERIES_KEY = ("table_name", "check_name", "column_name")
_TIME_ORDER = ("checked_at", "run_id")


def find_incidents(history: DataFrame) -> DataFrame:
    """Return one row per incident: a sequence of consecutive runs in which a check warned or failed.

    ``resolved_at`` is the timestamp of the next pass, or null while the incident is open. A run that lacks the
    check neither extends nor resolves an incident.
    """
    results = _filter_valid_series_rows(history).filter(F.col("status").isin(*GRADES))
    observations = _aggregate_observations(
        results, F.max(severity()).alias("severity")
    ).withColumns({"passed": F.col("severity") == 1, "run_count": F.lit(1)})
    aggregations = {"run_count": F.sum, "severity": F.max}
    return (
        collapse_consecutive_states(
            observations,
            SERIES_KEY,
            _TIME_ORDER,
            ["passed"],
            aggregations,
            sample_from=results,
        )
        .filter("NOT passed")
        .select(
            *SERIES_KEY,
            F.col("run_id").alias("first_run_id"),
            F.col("checked_at").alias("opened_at"),
            F.col("ended_at").alias("resolved_at"),
            "run_count",
            severity_to_grade(F.col("severity")).alias("worst_status"),
        )
    )


def detect_rate_anomalies(
    history: DataFrame,
    baseline_runs: int = 20,
    min_runs: int = 5,
    num_stddevs: float = 3.0,
    margin: float = 0.001,
) -> DataFrame:
    """Return the observations whose failure rate exceeds a threshold based on the preceding ``baseline_runs`` runs.

    The threshold is the baseline mean plus ``num_stddevs`` sample standard deviations plus ``margin``, which keeps a
    zero-variance series from being flagged for a single bad row. A baseline requires at least ``min_runs`` runs.
    """

    def compute_baseline_stats(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline_runs, -1)
        return {
            "baseline_size": F.count("*").over(baseline_window),
            "baseline_mean": F.avg("failure_rate").over(baseline_window),
            "baseline_spread": F.stddev_samp("failure_rate").over(baseline_window),
        }

    results = _filter_valid_series_rows(history).dropna(subset="failure_rate")
    observations = _aggregate_observations(
        results, F.max("failure_rate").alias("failure_rate")
    )
    return (
        with_lookback(
            observations,
            SERIES_KEY,
            _TIME_ORDER,
            baseline_runs,
            compute_baseline_stats,
            sample_from=results,
        )
        .withColumn(
            "upper_limit",
            F.col("baseline_mean") + num_stddevs * F.col("baseline_spread") + margin,
        )
        .filter(
            (F.col("baseline_size") >= min_runs)
            & (F.col("failure_rate") > F.col("upper_limit"))
        )
        .select(
            *SERIES_KEY,
            "run_id",
            "checked_at",
            "failure_rate",
            "baseline_mean",
            "upper_limit",
        )
    )


def _filter_valid_series_rows(history: DataFrame) -> DataFrame:
    return history.dropna(subset=[*SERIES_KEY, *_TIME_ORDER])


def _aggregate_observations(results: DataFrame, agg_expr: Column) -> DataFrame:
    return results.groupBy(*SERIES_KEY, "run_id").agg(
        F.min("checked_at").alias("checked_at"), agg_expr
    )
