"""Tests for streaming jobs: late-arriving changes and recovery from a crash between batch write and commit."""

import math
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanlens.registry import QUERIES, STREAM_JOBS
from loanlens.schemas import LOAN_CHANGES
from loanlens.sources import parts, revisions
from loanlens.streaming.alerts import DowngradeAlerts, StaleDefaultAlerts
from loanlens.streaming.exposure import LiveSectorExposure
from loanlens.streaming.feeds import read_parquet_stream
from loanlens.streaming.quality import ChangeValidator, HourlyChecks
from loanlens.streaming.timeliness import FeedSessions
from tests.statements import STATEMENTS
from tests.support import (
    FEED_START,
    arrow_table,
    assert_same_rows,
    make_change,
    loans,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes changes to a new landing file, restarts a job and returns its result."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_process(job, *changes):
        pq.write_table(
            arrow_table(changes, LOAN_CHANGES),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        return job.catch_up(
            read_parquet_stream(
                spark, str(landing_dir), LOAN_CHANGES, files_per_batch=1
            )
        )

    return write_and_process


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_replaying_stored_but_uncommitted_batch_is_idempotent(
    spark, hostile_dir, folder, monkeypatch, name
):
    job_type, query = STREAM_JOBS[name], QUERIES[name]
    store_batch = job_type.store_batch
    stored_batch_ids = []

    def store_then_fail_once(job, batch_df, batch_id):
        store_batch(job, batch_df, batch_id)
        stored_batch_ids.append(batch_id)
        if stored_batch_ids == [0, 1]:
            raise RuntimeError("made-up stop")

    monkeypatch.setattr(job_type, "store_batch", store_then_fail_once)
    # Lower the thresholds so the batch is already compacted into a new base when it is replayed.
    monkeypatch.setattr(revisions, "MAX_PENDING", 2)
    monkeypatch.setattr(parts, "PARTS_PER_MERGE", 2)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        query(spark, hostile_dir, folder)
    assert_same_rows(
        query(spark, hostile_dir, folder).toArrow(),
        run_sql(STATEMENTS[query], hostile_dir),
    )
    assert stored_batch_ids == [0, 1, 1, 2]


def test_changes_are_stored_intact_exactly_once_despite_late_redelivery(
    spark, folder, deliver
):
    job = ChangeValidator(spark, folder)
    valid = make_change(1, 0)
    invalid = make_change(2, 0, currency="x")
    deliver(job, valid, valid, invalid)
    deliver(
        job, valid, invalid, make_change(3, 9000, change_type="DELETE", currency="x")
    )
    assert collect_sorted_rows(job.accepted(), "change_id") == [(1,), (3,)]
    assert collect_rows(job.quarantine()) == [
        (*map(invalid.get, LOAN_CHANGES.names), "CURRENCY_WHITELIST:currency")
    ]
    assert {Path(file).parts[-3] for file in job.accepted().inputFiles()} == {
        "part=0",
        "part=1",
    }


def test_late_change_updates_its_hourly_event_time_window(spark, folder, deliver):
    def run_currency_checks(*changes):
        hourly_df = deliver(HourlyChecks(spark, folder), *changes).filter(
            "column_name = 'currency'"
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                hourly_df, "hour_start", "records_checked", "status"
            )
        ]

    assert run_currency_checks(make_change(1, 0), make_change(2, 500)) == [
        (1, "PASS"),
        (1, "PASS"),
    ]
    assert run_currency_checks(
        make_change(3, 0.99, currency="x"), make_change(1, 0)
    ) == [(2, "FAIL"), (1, "PASS")]


def test_late_changes_retract_one_downgrade_alert_and_emit_another(
    spark, folder, deliver
):
    def run_alerts(*changes):
        return collect_rows(
            deliver(DowngradeAlerts(spark, folder), *changes),
            "change_id",
            "from_rating",
            "notches",
        )

    assert run_alerts(
        make_change(1, 1, risk_rating="A"), make_change(2, 3, risk_rating="BB")
    ) == [(2, "A", 2)]
    assert run_alerts(
        make_change(3, 2, risk_rating="BBB"), make_change(4, 0, risk_rating="AAA")
    ) == [(1, "AAA", 2)]


def test_overdue_alert_is_corrected_by_late_change_made_within_deadline(
    spark, folder, deliver
):
    def run_alerts(*changes):
        return collect_rows(
            deliver(StaleDefaultAlerts(spark, folder), *changes),
            "change_id",
            "alert_state",
        )

    assert run_alerts(
        make_change(1, 10, status="DEFAULTED"), make_change(2, 34, loan_id=None)
    ) == [(1, "PENDING")]
    assert run_alerts(make_change(3, 34.001, pd_score=0.5)) == [(1, "OVERDUE")]
    assert run_alerts(make_change(4, 34, pd_score=0.05)) == [(1, "CORRECTED")]
    assert run_alerts(make_change(5, 9, status="DEFAULTED")) == [(5, "OVERDUE")]


def test_late_change_merges_two_sessions(spark, folder, deliver):
    assert (
        deliver(
            FeedSessions(spark, folder), make_change(1, 0), make_change(2, 1)
        ).count()
        == 2
    )
    merged_df = deliver(
        FeedSessions(spark, folder),
        make_change(3, 0.5, arrived_at=FEED_START + timedelta(hours=2.5)),
    )
    assert collect_rows(merged_df) == [
        ("ledger", FEED_START, FEED_START + timedelta(hours=1), 3, 1, 7200)
    ]


def test_exposure_tracks_sector_changes_and_deletes_and_recovers_from_infinity(
    spark, folder, deliver
):
    job = LiveSectorExposure(spark, folder)
    job.open_with(
        loans(
            spark,
            {"loan_id": "L1", "loan_amount": math.inf},
            {"loan_id": "L2"},
            {"loan_id": "L2"},
        )
    )

    def collect_exposure(df):
        return collect_sorted_rows(
            df, "sector", "loan_count", "total_exposure", "concentration_tier"
        )

    assert collect_exposure(job.result()) == [("ENERGY", 2, math.inf, "HIGH")]
    updated_df = deliver(job, make_change(1, 5, sector="RETAIL", loan_amount=2e6))
    assert collect_exposure(updated_df) == [
        ("ENERGY", 1, 1000.0, "LOW"),
        ("RETAIL", 1, 2e6, "MEDIUM"),
    ]
    assert collect_exposure(
        deliver(job, make_change(2, 7, change_type="DELETE"), make_change(3, 6))
    ) == [("ENERGY", 1, 1000.0, "LOW")]


def test_exposure_keeps_precision_when_large_amounts_are_added_and_removed(
    spark, folder, deliver
):
    job = LiveSectorExposure(spark, folder)
    job.open_with(
        loans(
            spark,
            *(
                {"loan_amount": amount}
                for amount in (1e13, 1.015, 0.01, 0.01, 0.01, -1e13)
            ),
        )
    )

    def update_exposure(*changes):
        return deliver(job, *changes).first().total_exposure

    assert job.result().first().total_exposure == 1.05
    assert (
        update_exposure(
            make_change(1, 1, loan_amount=3e18),
            make_change(2, 1, loan_id="L2", loan_amount=1e30),
        )
        == 1e30 + 3e18
    )
    assert update_exposure(make_change(3, 2, loan_amount=-1e30)) == 1.05
