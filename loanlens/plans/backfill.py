"""Backfill quality runs for archived snapshots that were never checked."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.quality.checks import Check
from loanlens.quality.standard import STANDARD_CHECKS
from loanlens.quality.suite import run_checks
from loanlens.snapshots.panel import count_snapshot_rows
from loanlens.sources.store import QualityStore

logger = logging.getLogger(__name__)

TABLE_NAME = "loan_snapshots"


def backfill(
    store: QualityStore, snapshots: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Log one run for each ``as_of_date`` missing from the history and return the appended results.

    All missing dates are checked in the same scans. Dates that were already processed are not read again.
    """
    store.create_tables()
    processed_dates = count_snapshot_rows(_read_backfilled_results(store))
    is_missing = F.col("as_of_date").isin(
        [day for day in count_snapshot_rows(snapshots) if day not in processed_dates]
    )
    results = run_checks(snapshots.filter(is_missing), checks, per=["as_of_date"])
    run_metadata = {
        "run_id": _backfill_run_id(),
        "table_name": F.lit(TABLE_NAME),
        "checked_at": F.col("as_of_date").cast("timestamp_ntz"),
    }
    store.append_runs(results.withColumns(run_metadata))
    logger.info(
        "Backfilled the history; %d loads had been checked before", len(processed_dates)
    )
    return _read_backfilled_results(store).filter(is_missing).drop("as_of_date")


def _read_backfilled_results(store: QualityStore) -> DataFrame:
    history = store.history().withColumn("as_of_date", F.col("checked_at").cast("date"))
    return history.filter(
        (F.col("table_name") == TABLE_NAME) & (F.col("run_id") == _backfill_run_id())
    )


def _backfill_run_id() -> Column:
    return F.expr("concat('B', replace(STRING(as_of_date), '-', ''))")
