"""Registry of queries and streaming jobs, used by the CLI and schedulers to look up jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from loanlens.streaming.alerts import DowngradeAlerts, StaleDefaultAlerts
from loanlens.streaming.exposure import LiveSectorExposure
from loanlens.streaming.job import StreamJob
from loanlens.streaming.quality import ChangeValidator, HourlyChecks, RunningSuite
from loanlens.streaming.timeliness import FeedSessions

type Query = Callable[..., DataFrame]

# Packages with a `queries` module, whose public functions each take a SparkSession and a data directory.
AREAS = (
    "plans",
    "quality",
    "history",
    "portfolio",
    "cleansing",
    "profiling",
    "extracts",
    "changes",
    "snapshots",
    "borrowers",
    "models",
    "synthetic",
    "streaming",
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream_ingest_changes": ChangeValidator,
    "stream_dq_suite": RunningSuite,
    "stream_hourly_checks": HourlyChecks,
    "stream_sector_exposure": LiveSectorExposure,
    "stream_rating_downgrades": DowngradeAlerts,
    "stream_stale_default_alerts": StaleDefaultAlerts,
    "stream_feed_sessions": FeedSessions,
}


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the queries for one of the ``AREAS``, keyed by name in definition order."""
    module = import_module(f"loanlens.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query for area in AREAS for name, query in get_area_queries(area).items()
}
