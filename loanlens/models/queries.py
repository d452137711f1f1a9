"""Train and apply the models on the current load of a data directory.

Supervised models are also evaluated on the holdout set. Their metrics are logged and saved as the table
``<model>_metrics`` under ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.models.anomalies import AnomalyModel
from loanlens.models.default_risk import challenge_default_risk, evaluate_on_holdout
from loanlens.models.imputation import (
    impute_ratings,
    impute_scores,
    evaluate_rating_accuracy,
    evaluate_score_error,
)
from loanlens.quality.rows import flag_failures
from loanlens.quality.standard import SINGLE_ROW_CHECKS
from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import read_table, replace_table

logger = logging.getLogger(__name__)


def default_risk_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict every loan's default probability with the challenger model."""
    scored = challenge_default_risk(read_table(spark, data_dir, "raw_loans"))
    _save_and_log_metrics("default_risk", evaluate_on_holdout(scored), folder)
    return scored


def impute_risk_rating(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a rating for every loan, imputing missing or invalid ones from the rated loans."""
    imputed = impute_ratings(read_table(spark, data_dir, "raw_loans"))
    _save_and_log_metrics(
        "rating_imputation", evaluate_rating_accuracy(imputed), folder
    )
    return imputed


def impute_pd_score(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a default probability for every loan, imputing missing or invalid ones from similar loans."""
    imputed = impute_scores(read_table(spark, data_dir, "raw_loans"))
    _save_and_log_metrics("score_imputation", evaluate_score_error(imputed), folder)
    return imputed


def loan_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's anomaly score, top contributing feature, and whether it passes all row-level checks."""
    loans = read_table(spark, data_dir, "raw_loans")
    scored = AnomalyModel.fit(loans).score(flag_failures(loans, SINGLE_ROW_CHECKS))
    return scored.selectExpr(
        "row_id",
        "loan_id",
        "loan_type",
        "anomaly_score",
        "main_reason",
        "is_anomaly",
        "failure_count = 0 AS passes_checks",
    )


def _save_and_log_metrics(
    model_name: str, metrics: DataFrame, folder: str | None
) -> None:
    folder = folder or new_scratch_path(metrics.sparkSession, model_name)
    for row in replace_table(metrics, folder, f"{model_name}_metrics").take(1):
        logger.info(
            "The %s model on held-out rows: %s; saved under %s",
            model_name,
            row.asDict(),
            folder,
        )
