"""Build the dashboard datasets and export them as CSV."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.history.scorecards import build_dashboard_summary, build_run_health, trend
from loanlens.portfolio.summaries import (
    preaggregate_active_loans,
    daily_originations,
    risk_tiers_of_cells,
    sector_concentration_of_cells,
)
from loanlens.reporting.views import PORTFOLIO_VIEWS, read_view
from loanlens.session import run_concurrently
from loanlens.sources.csv_files import write_csv
from loanlens.sources.scratch import checkpoint

logger = logging.getLogger(__name__)


def get_portfolio_datasets(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the session's portfolio views, keyed by dataset name."""
    return {name.removeprefix("v_"): read_view(spark, name) for name in PORTFOLIO_VIEWS}


def compute_portfolio(loans: DataFrame) -> dict[str, DataFrame]:
    """Materialize the three portfolio datasets. The two active loan summaries share one scan."""
    spark = loans.sparkSession

    def compute_active_loan_summaries() -> dict[str, DataFrame]:
        preaggregated = checkpoint(preaggregate_active_loans(loans))
        summary_builders = {
            "risk_tier_summary": risk_tiers_of_cells,
            "sector_exposure": sector_concentration_of_cells,
        }
        return materialize_datasets(
            spark,
            {
                name: build_summary(preaggregated)
                for name, build_summary in summary_builders.items()
            },
        )

    results = run_concurrently(
        spark,
        {
            "active": compute_active_loan_summaries,
            "daily": partial(checkpoint, daily_originations(loans)),
        },
    )
    return {**results["active"], "daily_portfolio": results["daily"]}


def compute_dashboard(
    loans: DataFrame, history: DataFrame, run_results: DataFrame
) -> dict[str, DataFrame]:
    """Materialize the five standard datasets, each in display order. The scorecard is built from ``run_results``."""
    jobs = {
        "summary": partial(
            checkpoint, build_dashboard_summary(build_run_health(run_results))
        ),
        "portfolio": partial(compute_portfolio, loans),
        "trend": partial(checkpoint, trend(history)),
    }
    results = run_concurrently(loans.sparkSession, jobs)
    return {
        "dq_summary": results["summary"],
        **results["portfolio"],
        "dq_trend": results["trend"],
    }


def materialize_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Eagerly checkpoint the datasets so that downstream outputs are consistent and don't rescan the loans."""
    return run_concurrently(
        spark,
        {name: partial(checkpoint, dataset) for name, dataset in datasets.items()},
    )


def export_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, str]:
    """Write each dataset to ``<folder>/<name>`` and return the paths written.

    Empty datasets are skipped, so dashboards keep showing the previous export. The emptiness check evaluates
    each dataset a second time; pass expensive ones through :func:`materialize_datasets` first.
    """
    jobs = {
        name: partial(_export_dataset, dataset, folder, name)
        for name, dataset in datasets.items()
    }
    return {
        name: path
        for name, path in run_concurrently(spark, jobs).items()
        if path is not None
    }


def _export_dataset(dataset: DataFrame, folder: str, name: str) -> str | None:
    if dataset.isEmpty():
        logger.warning("Not exporting %s, which is empty", name)
        return None
    path = write_csv(dataset, folder, name)
    logger.info("Exported %s to %s", name, path)
    return path
