"""The daily job: ingest the loans, run the checks, log the results, then report and export.

All job state lives in the store. A run counts as recorded once its results are in the history, so rerunning it
skips straight to publishing. Publishing can be repeated until another load overwrites the run's loans.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from loanlens.quality.checks import Check, get_applicable_checks
from loanlens.quality.grading import issues, count_by_status
from loanlens.quality.standard import STANDARD_CHECKS
from loanlens.quality.suite import Run, run_checks
from loanlens.reporting.dashboard import compute_dashboard, export_datasets
from loanlens.reporting.report import Report, write_report
from loanlens.reporting.views import define_views
from loanlens.session import run_concurrently
from loanlens.sources.store import QualityStore

logger = logging.getLogger(__name__)


class SupersededRunError(RuntimeError):
    """Raised when a run cannot be published because the store no longer holds the loans it checked."""


@dataclass(frozen=True)
class LoggedRun:
    """A run's history rows, its check count for each status that occurs, and its warnings and failures."""

    results: DataFrame
    grade_counts: dict[str, int]
    issues: list[Row]


@dataclass(frozen=True)
class PublishedRun:
    """The outputs of a run: its results, report, dashboard datasets and export paths."""

    logged: LoggedRun
    report: Report
    datasets: dict[str, DataFrame]
    exports: dict[str, str]


def run_quality_job(
    loans: DataFrame,
    folder: str,
    run: Run | None = None,
    checks: Iterable[Check] = STANDARD_CHECKS,
) -> PublishedRun:
    """Run or resume the quality job on ``loans``. Warnings and failed checks are recorded and do not abort the job.

    Writes ``store/`` (loans and history), ``reports/`` and ``dashboard/`` under ``folder``.
    """
    run = run or Run.starting_now()
    store = open_store(loans.sparkSession, folder)
    record_run(store, loans, run, checks)
    return publish_run(store, run, folder)


def open_store(spark: SparkSession, folder: str) -> QualityStore:
    """Return the store that :func:`run_quality_job` maintains under ``folder``."""
    return QualityStore(spark, f"{folder}/store")


def record_run(
    store: QualityStore,
    loans: DataFrame,
    run: Run,
    checks: Iterable[Check] = STANDARD_CHECKS,
) -> None:
    """Ingest the loans, run the checks and log the results, unless the run is already recorded.

    The checks are resolved against the input columns before any data is overwritten.
    """
    store.create_tables()
    if not read_logged_results(store, run).isEmpty():
        logger.info("Run %s is already recorded", run.run_id)
        return
    checks = get_applicable_checks(checks, [*loans.columns, "row_id"])
    ingest(store, loans, run)
    store.append_runs(run.stamp(run_checks(store.loans(), checks)))


def publish_run(store: QualityStore, run: Run, folder: str) -> PublishedRun:
    """Publish a recorded run from the store: define the views, write the report and export the datasets."""
    spark = store.spark
    if not store.holds_load(_make_load_id(run)):
        raise SupersededRunError(
            f"the loans that run {run.run_id} checked are not those under {store.root}"
        )
    define_views(store, run)
    datasets = compute_dashboard(
        store.loans(), store.history(), read_logged_results(store, run)
    )
    jobs = {
        "logged": partial(logged_run, store, run),
        "report": partial(
            write_report,
            read_logged_results(store, run),
            datasets,
            run,
            f"{folder}/reports",
        ),
        "exports": partial(export_datasets, spark, datasets, f"{folder}/dashboard"),
    }
    return PublishedRun(datasets=datasets, **run_concurrently(spark, jobs))


def ingest(store: QualityStore, loans: DataFrame, run: Run | None = None) -> int:
    """Create any missing tables, overwrite the stored loans and return the new row count."""
    store.create_tables()
    row_count = store.replace_loans(loans, run and _make_load_id(run))
    logger.info("Stored %d loans under %s", row_count, store.root)
    return row_count


def check_and_log(
    store: QualityStore,
    df: DataFrame,
    run: Run,
    checks: Iterable[Check] = STANDARD_CHECKS,
) -> LoggedRun:
    """Check any DataFrame and append the results to the history unless already recorded. Return the logged run."""
    store.create_tables()
    if read_logged_results(store, run).isEmpty():
        store.append_runs(run.stamp(run_checks(df, checks)))
    return logged_run(store, run)


def read_logged_results(store: QualityStore, run: Run) -> DataFrame:
    """Read a run's results from the history, scanning only the partition for its month."""
    return store.history(run.checked_at).filter(run.owns_row())


def logged_run(store: QualityStore, run: Run) -> LoggedRun:
    """Read a run from the history and summarize it. The collected rows are bounded by the number of checks."""
    results = read_logged_results(store, run)
    coalesced = results.coalesce(1)
    collected = run_concurrently(
        store.spark,
        {
            "grades": count_by_status(coalesced).collect,
            "issues": issues(coalesced).collect,
        },
    )
    summary = LoggedRun(results, dict(collected["grades"]), collected["issues"])
    logger.info("Run %s: %s", run.run_id, summary.grade_counts)
    for issue in summary.issues:
        logger.info(
            "%s %s on %s: %s",
            issue.status,
            issue.check_name,
            issue.column_name,
            issue.details,
        )
    return summary


def _make_load_id(run: Run) -> str:
    return json.dumps(astuple(run), default=str)
