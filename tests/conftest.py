"""Shared pytest fixtures for the Spark session and input tables."""

import pytest

from loanlens.session import session_settings, start_session
from tests.hostile_tables import write_empty_tables, write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, tiny_thresholds

_UNUSED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_folder):
    session = start_session(
        "loanlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes jobs that apply the session time zone to timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The data skew tests read per-task metrics from the event log.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_UNUSED_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Lower size thresholds and disable broadcast joins so that small tables use the large-table code paths."""
    with tiny_thresholds(), session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
