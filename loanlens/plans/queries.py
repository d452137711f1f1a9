"""End-to-end jobs over the tables in a data directory. Each job reads back and returns its output.

Jobs write under ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``. A new store is
seeded with history from the dq_results table; an existing store is reused.
"""

from dataclasses import astuple
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.history.scorecards import get_max_id_run
from loanlens.plans.backfill import backfill
from loanlens.plans.quality_run import (
    check_and_log,
    ingest,
    open_store,
    record_run,
    run_quality_job,
)
from loanlens.quality.suite import Run, run_checks
from loanlens.reporting.dashboard import (
    compute_dashboard,
    compute_portfolio,
    export_datasets,
)
from loanlens.reporting.report import write_report
from loanlens.reporting.views import define_views, read_views
from loanlens.session import run_concurrently
from loanlens.sources.csv_files import read_csv, read_header
from loanlens.sources.scratch import checkpoint, new_scratch_path
from loanlens.sources.store import QualityStore
from loanlens.sources.tables import (
    read_with_inferred_schema,
    read_table_or_empty,
    read_table,
    create_small_dataframe,
)

FIRST_RUN = Run("RUN00001", datetime(2025, 7, 1, 6))
SECOND_RUN = Run("RUN00002", datetime(2025, 7, 2, 6))


def full_quality_run(
    spark: SparkSession, data_dir: str, folder: str | None = None, run: Run = FIRST_RUN
) -> DataFrame:
    """Run the full job (ingest, check, log, report, export) and return the exported scorecard."""
    folder = folder or new_scratch_path(spark, "quality-run")
    _prepare_store(spark, data_dir, folder)
    published = run_quality_job(
        read_with_inferred_schema(spark, data_dir, "raw_loans"), folder, run
    )
    return read_csv(
        spark, published.exports["dq_summary"], published.datasets["dq_summary"].schema
    )


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted before publishing, resume it, execute the next run and return the history."""
    folder = new_scratch_path(spark, "recovery")
    store = _prepare_store(spark, data_dir, folder)
    loans = read_with_inferred_schema(spark, data_dir, "raw_loans")
    record_run(store, loans, FIRST_RUN)
    run_quality_job(loans, folder, FIRST_RUN)
    run_quality_job(loans, folder, SECOND_RUN)
    return store.history()


def ingest_full_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the loans twice, so the second load overwrites the first, and return the stored loans."""
    store = _prepare_store(spark, data_dir, folder or new_scratch_path(spark, "ingest"))
    loans = read_table(spark, data_dir, "raw_loans")
    ingest(store, loans)
    ingest(store, loans)
    return store.loans()


def dq_suite(
    spark: SparkSession, data_dir: str, folder: str | None = None, run: Run = FIRST_RUN
) -> DataFrame:
    """Run the 18 standard checks, append to the history, log a summary and return the appended results."""
    store = _prepare_store(spark, data_dir, folder or new_scratch_path(spark, "suite"))
    return check_and_log(
        store, read_with_inferred_schema(spark, data_dir, "raw_loans"), run
    ).results


def backfill_dq_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check every archived month-end snapshot missing from the history and return the appended results."""
    store = _prepare_store(
        spark, data_dir, folder or new_scratch_path(spark, "backfill")
    )
    return backfill(store, read_with_inferred_schema(spark, data_dir, "loan_snapshots"))


def compact_dq_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the history, rewrite it partitioned by month and return the compacted table."""
    store = _prepare_store(
        spark, data_dir, folder or new_scratch_path(spark, "compaction")
    )
    store.compact_history()
    return store.history_by_month()


def build_business_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the four views before and after importing the history, and return their columns and row counts."""
    store = open_store(spark, new_scratch_path(spark, "views"))
    ingest(store, read_table(spark, data_dir, "raw_loans"))
    before = _define_and_describe_views(store, "before")
    store.import_history(read_table(spark, data_dir, "dq_results"))
    after = _define_and_describe_views(store, "after")
    schema = "stage string, view_name string, column_names string, row_count bigint"
    return create_small_dataframe(spark, before + after, schema)


def governance_report(
    spark: SparkSession, data_dir: str, folder: str | None = None, run: Run = FIRST_RUN
) -> DataFrame:
    """Check the loans, write the HTML report and return its summary metrics."""
    jobs = {
        "results": partial(
            checkpoint,
            run_checks(read_with_inferred_schema(spark, data_dir, "raw_loans")),
        ),
        "portfolio": partial(
            compute_portfolio, read_table(spark, data_dir, "raw_loans")
        ),
    }
    report = write_report(
        **run_concurrently(spark, jobs),
        run=run,
        folder=folder or new_scratch_path(spark, "report")
    )
    schema = (
        "path string, overall string, pass_count bigint, warn_count bigint, fail_count bigint,"
        " total_checks bigint, risk_tier_rows bigint, sector_rows bigint, recent_day_rows bigint"
    )
    return create_small_dataframe(spark, [astuple(report)], schema).drop("path")


def dashboard_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the five dashboard datasets as CSV and return the header and row count read back from each."""
    loans, history = (
        read_table_or_empty(spark, data_dir, name)
        for name in ("raw_loans", "dq_results")
    )
    datasets = compute_dashboard(loans, history, get_max_id_run(history))
    paths = export_datasets(
        spark, datasets, folder or new_scratch_path(spark, "dashboard")
    )

    def describe_export(name: str) -> tuple[str, str, int]:
        return (
            name,
            read_header(spark, paths[name]),
            read_csv(spark, paths[name], datasets[name].schema).count(),
        )

    metadata = run_concurrently(
        spark, {name: partial(describe_export, name) for name in paths}
    )
    return create_small_dataframe(
        spark, metadata.values(), "dataset string, header string, row_count bigint"
    )


def _prepare_store(spark: SparkSession, data_dir: str, folder: str) -> QualityStore:
    store = open_store(spark, folder)
    store.create_tables(
        opening_history=read_table_or_empty(spark, data_dir, "dq_results")
    )
    return store


def _define_and_describe_views(
    store: QualityStore, stage: str
) -> list[tuple[str, str, str, int]]:
    define_views(store)
    views = read_views(store.spark)
    row_counts = run_concurrently(
        store.spark, {name: view.count for name, view in views.items()}
    )
    return [
        (stage, name, ",".join(view.columns), row_counts[name])
        for name, view in views.items()
    ]
