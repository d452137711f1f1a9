"""Queries that run each streaming job to completion by replaying the tables in a data directory.

Each job stores its state under ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
Pass the same folder again to resume from the checkpoint. For a live feed, see ``loanlens watch``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import read_table
from loanlens.streaming.alerts import DowngradeAlerts, StaleDefaultAlerts
from loanlens.streaming.exposure import LiveSectorExposure
from loanlens.streaming.feeds import replay_table
from loanlens.streaming.job import StreamJob
from loanlens.streaming.quality import ChangeValidator, HourlyChecks, RunningSuite
from loanlens.streaming.timeliness import FeedSessions


def stream_ingest_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate and validate the change feed, returning each change with its verdict."""
    return _replay(
        ChangeValidator(spark, folder or new_scratch_path(spark, "change-validation")),
        data_dir,
    )


def stream_dq_suite(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the scorecard for the 18 checks, updated incrementally as the load arrives in batches."""
    return _replay(
        RunningSuite(spark, folder or new_scratch_path(spark, "running-suite")),
        data_dir,
    )


def stream_hourly_checks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return hourly check results for each source system's changes."""
    return _replay(
        HourlyChecks(spark, folder or new_scratch_path(spark, "hourly-checks")),
        data_dir,
    )


def stream_sector_exposure(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the change feed to the current load and return the sector concentration view."""
    job = LiveSectorExposure(spark, folder or new_scratch_path(spark, "live-exposure"))
    job.open_with(read_table(spark, data_dir, "raw_loans"))
    return _replay(job, data_dir)


def stream_rating_downgrades(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return alerts for rating downgrades of two or more notches in a single change."""
    return _replay(
        DowngradeAlerts(spark, folder or new_scratch_path(spark, "downgrades")),
        data_dir,
    )


def stream_stale_default_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return alerts for defaulted loans with a low PD score, marked as corrected in time, overdue or pending."""
    return _replay(
        StaleDefaultAlerts(spark, folder or new_scratch_path(spark, "stale-defaults")),
        data_dir,
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each source system's activity sessions with late-arrival metrics."""
    return _replay(
        FeedSessions(spark, folder or new_scratch_path(spark, "feed-sessions")),
        data_dir,
    )


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(replay_table(job.spark, data_dir, job.input_table, job.folder))
