"""The four temp views over the stored tables, used by SQL users, the report and the exports."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanlens.history.scorecards import build_run_health, get_max_id_run
from loanlens.portfolio.summaries import (
    daily_originations,
    risk_tiers,
    sector_concentration,
)
from loanlens.quality.suite import Run
from loanlens.schemas import DQ_RESULTS, RAW_LOANS
from loanlens.sources.store import QualityStore
from loanlens.sources.tables import empty_table

logger = logging.getLogger(__name__)

PORTFOLIO_VIEWS = {
    "v_risk_tier_summary": risk_tiers,
    "v_sector_exposure": sector_concentration,
    "v_daily_portfolio": daily_originations,
}
HEALTH_VIEW = "v_dq_health"
VIEW_NAMES = (*PORTFOLIO_VIEWS, HEALTH_VIEW)


def define_portfolio_views(loans: DataFrame) -> None:
    """Create or replace the three portfolio summary views over ``loans``."""
    for name, summarise in PORTFOLIO_VIEWS.items():
        summarise(loans).createOrReplaceTempView(name)


def define_health_view(results: DataFrame) -> None:
    """Create or replace the health view from the results of a single run."""
    build_run_health(results).createOrReplaceTempView(HEALTH_VIEW)


def define_views(store: QualityStore, run: Run | None = None) -> None:
    """Create or replace the session's temp views over a store.

    A view only reads the files that existed when it was created, so call this again after writing to the store.
    The health view shows ``run``, defaulting to the run with the highest id.
    """
    define_portfolio_views(store.loans())
    if run is None:
        define_health_view(get_max_id_run(store.history()))
    else:
        define_health_view(store.history(run.checked_at).filter(run.owns_row()))


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a view by name. If it isn't defined, log a warning and return an empty DataFrame."""
    if name not in VIEW_NAMES:
        raise ValueError(f"{name} is not one of {', '.join(VIEW_NAMES)}")
    try:
        return spark.table(name)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
    logger.warning("The view %s is not defined and reads as empty", name)
    if name == HEALTH_VIEW:
        return build_run_health(empty_table(spark, DQ_RESULTS))
    return PORTFOLIO_VIEWS[name](empty_table(spark, RAW_LOANS))


def read_views(spark: SparkSession) -> dict[str, DataFrame]:
    """Return all four views keyed by name; see :func:`read_view`."""
    return {name: read_view(spark, name) for name in VIEW_NAMES}
