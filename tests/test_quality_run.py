"""Tests for the end-to-end quality run and its outputs: store, views, report and exports."""

from datetime import date, datetime
from pathlib import Path

import pytest

from loanlens.plans import quality_run, queries
from loanlens.plans.backfill import backfill
from loanlens.plans.quality_run import (
    SupersededRunError,
    check_and_log,
    open_store,
    run_quality_job,
)
from loanlens.quality.checks import MissingColumnError
from loanlens.quality.standard import DUPLICATE_CHECK, NEGATIVE_CHECKS
from loanlens.quality.suite import Run, run_checks
from loanlens.reporting.dashboard import export_datasets, get_portfolio_datasets
from loanlens.reporting.report import write_report
from loanlens.reporting.views import (
    HEALTH_VIEW,
    VIEW_NAMES,
    define_views,
    read_view,
    read_views,
)
from loanlens.schemas import LOAN_SNAPSHOTS
from tests.support import (
    create_dataframe,
    loan_rows,
    loans,
    results,
    collect_rows,
    collect_sorted_rows,
)

RUN = Run("A1", datetime(2025, 7, 1, 6))


def read_exported_lines(folder: str) -> dict[str, list[str]]:
    """Return the CSV lines of each exported dataset, reading its files in name order."""
    return {
        dataset.name: [
            line
            for part in sorted(dataset.glob("*.csv"))
            for line in part.read_text("utf-8").splitlines()
        ]
        for dataset in Path(folder).iterdir()
    }


def drop_views(spark):
    for name in VIEW_NAMES:
        spark.catalog.dropTempView(name)


@pytest.fixture(scope="module")
def book(spark):
    # The synthetic markup verifies that the report HTML-escapes data values.
    return loans(
        spark,
        {},
        {
            "risk_rating": "CCC",
            "pd_score": 0.06,
            "origination_date": "2024-03-01",
            "sector": "<script>é",
        },
        {"risk_rating": None, "pd_score": None, "origination_date": "soon"},
    )


@pytest.fixture(scope="module")
def finished(spark, book, tmp_path_factory):
    """Run the job to completion against a history that already contains a higher run ID."""
    folder = str(tmp_path_factory.mktemp("finished"))
    open_store(spark, folder).create_tables(results(spark, {"run_id": "ZZZ"}))
    return folder, run_quality_job(book, folder, RUN)


def test_run_with_failed_checks_exports_five_sorted_datasets(finished):
    folder, published = finished
    datasets = read_exported_lines(f"{folder}/dashboard")
    assert published.report.overall == "FAIL"
    assert published.exports == {
        name: f"{folder}/dashboard/{name}" for name in datasets
    }
    assert len(datasets) == 5 and len(datasets["dq_summary"]) == 1 + 17
    worst_check = datasets["dq_summary"][1]
    assert (
        worst_check
        == "NULL_COMPLETENESS,pd_score,FAIL,3,1,33.33,1 null values found,2025-07-01 06:00:00,3"
    )
    assert datasets["risk_tier_summary"] == [
        "risk_rating,loan_count,total_exposure,avg_pd,avg_lgd,avg_expected_loss",
        "CCC,1,1000.0,0.06,0.5,30.0",
        "BBB,1,1000.0,0.01,0.5,5.0",
        ",1,1000.0,,0.5,",
    ]
    assert [line.split(",")[0] for line in datasets["daily_portfolio"][1:]] == [
        "",
        "2024-01-15",
        "2024-03-01",
    ]
    assert [line.split(",")[0] for line in datasets["dq_trend"][1:]] == ["ZZZ", "A1"]


def test_report_is_single_file_with_status_summary_and_all_tables(finished):
    folder, published = finished
    (path,) = Path(folder, "reports").glob("*.html")
    html = path.read_text("utf-8")
    assert (path.name, str(path)) == (
        "dq_report_20250701_060000.html",
        published.report.path,
    )
    assert "17 checks: 15 passed, 0 warned, 2 failed" in html and ">0.333333<" in html
    assert "&lt;script&gt;é" in html and "<script>" not in html
    assert html.count("<tr><td") == 17 + 3 + 2 + 3


def test_interrupted_run_resumes_using_only_stored_data(
    spark, book, finished, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = open_store(spark, folder)
    store.create_tables(results(spark, {"run_id": "ZZZ"}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quality_run, "publish_run", raise_interrupted)
        run_quality_job(book, folder, RUN)
    assert not Path(folder, "reports").exists()

    drop_views(spark)
    resumed = run_quality_job(loans(spark), folder, RUN)
    baseline_folder, baseline = finished
    assert collect_sorted_rows(store.history()) == collect_sorted_rows(
        open_store(spark, baseline_folder).history()
    )
    assert collect_sorted_rows(store.loans()) == collect_sorted_rows(book)
    assert read_exported_lines(f"{folder}/dashboard") == read_exported_lines(
        f"{baseline_folder}/dashboard"
    )
    assert (
        Path(resumed.report.path).read_bytes()
        == Path(baseline.report.path).read_bytes()
    )
    assert spark.sql("SELECT count(*) FROM v_dq_health").first()[0] == 17


def test_check_and_log_is_idempotent_and_logs_issues(spark, folder, caplog):
    caplog.set_level("INFO", "loanlens")
    store = open_store(spark, folder)
    for _ in range(2):
        check_and_log(store, loans(spark, {"loan_amount": -1.0}), RUN, NEGATIVE_CHECKS)
    assert store.history().count() == 2
    assert "{'FAIL': 1, 'PASS': 1}" in caplog.text
    assert (
        "FAIL NEGATIVE_VALUE on loan_amount: 1 negative amounts detected" in caplog.text
    )


def test_run_summary_is_returned_with_logging_disabled(spark, folder, caplog, finished):
    caplog.set_level("ERROR", "loanlens")
    summary = check_and_log(
        open_store(spark, folder),
        loans(spark, {"loan_amount": -1.0}),
        RUN,
        NEGATIVE_CHECKS,
    )
    assert summary.grade_counts == {"FAIL": 1, "PASS": 1}
    assert [(issue.column_name, issue.details) for issue in summary.issues] == [
        ("loan_amount", "1 negative amounts detected")
    ]
    assert finished[1].logged.grade_counts == {"FAIL": 2, "PASS": 15}


def test_exported_files_are_named_after_their_dataset(finished):
    files = list(Path(finished[0], "dashboard").glob("*/*.csv"))
    assert len(files) == 5 and all(file.stem == file.parent.name for file in files)


@pytest.mark.parametrize(
    ("lost", "compacted"),
    [("_SUCCESS", False), ("_SUCCESS", True), ("*.complete", True)],
)
def test_history_is_preserved_when_either_marker_type_is_missing(
    spark, folder, lost, compacted
):
    store = open_store(spark, folder)
    store.create_tables(results(spark, {}, {}))
    store.append_runs(results(spark, {"run_id": "R03"}))
    if compacted:
        store.compact_history()
        store.append_runs(results(spark, {"run_id": "R04"}))
    existing_runs = collect_sorted_rows(store.history(), "run_id")
    for marker in Path(folder, "store", "dq_results").rglob(lost):
        marker.unlink()

    for _ in range(2):
        check_and_log(
            open_store(spark, folder), loans(spark, {}), RUN, [DUPLICATE_CHECK]
        )
    assert collect_sorted_rows(store.history(), "run_id") == [("A1",), *existing_runs]
    store.compact_history()
    assert collect_sorted_rows(store.history(), "run_id") == [("A1",), *existing_runs]


def test_history_without_markers_is_not_overwritten(spark, folder, caplog):
    store = open_store(spark, folder)
    store.create_tables(results(spark, {}, {}))
    history_df = store.history()
    for marker in (
        *Path(folder).rglob("generation=0/_SUCCESS"),
        *Path(folder).rglob("*.complete"),
    ):
        marker.unlink()
    store.create_tables()
    assert history_df.count() == 2 and "a new one starts" in caplog.text


def test_retrying_superseded_run_leaves_report_and_exports_unchanged(
    spark, book, folder
):
    def read_published_files():
        files = (
            *Path(folder).glob("reports/*.html"),
            *Path(folder).glob("dashboard/*/*.csv"),
        )
        return {file: file.read_bytes() for file in files}

    run_quality_job(book, folder, RUN)
    run_quality_job(loans(spark, {}), folder, Run("A2", datetime(2025, 7, 2)))
    files_before = read_published_files()
    with pytest.raises(SupersededRunError):
        run_quality_job(book, folder, RUN)
    assert len(files_before) == 7 and read_published_files() == files_before


@pytest.mark.parametrize(
    "query",
    [queries.full_quality_run, queries.governance_report, queries.backfill_dq_history],
)
def test_entry_points_skip_checks_or_raise_on_missing_column(spark, tmp_path, query):
    source_df = create_dataframe(
        spark, loan_rows({"as_of_date": date(2025, 1, 31)}), LOAN_SNAPSHOTS
    )
    folder = str(tmp_path / "work")
    store = open_store(spark, folder)
    store.replace_loans(loans(spark, {}, {}))

    def run_without(column):
        for table in ("raw_loans", "loan_snapshots"):
            source_df.drop(column).write.parquet(
                str(tmp_path / column / f"{table}.parquet")
            )
        return query(spark, str(tmp_path / column), folder)

    with pytest.raises(MissingColumnError, match="currency"):
        run_without("currency")
    assert (store.loans().count(), store.history().count()) == (2, 0)
    result_df = run_without("lgd_score")
    assert (
        result_df.first().total_checks
        if query is queries.governance_report
        else result_df.count()
    ) == 17 - 2


def test_redefined_views_reflect_latest_writes(spark, folder):
    store = open_store(spark, folder)
    store.create_tables()
    define_views(store)
    store.replace_loans(loans(spark, {}))
    store.append_runs(results(spark, {}, {"status": "WARN"}))
    define_views(store)
    assert {
        name: view.count() for name, view in read_views(spark).items()
    } == dict.fromkeys(VIEW_NAMES, 1)
    assert collect_rows(read_view(spark, HEALTH_VIEW), "status") == [("WARN",)]


def test_missing_views_read_as_empty_and_render_as_no_data(spark, folder, caplog):
    drop_views(spark)
    assert all(view.isEmpty() and view.columns for view in read_views(spark).values())
    assert caplog.text.count("is not defined") == len(VIEW_NAMES)
    report = write_report(
        run_checks(loans(spark)), get_portfolio_datasets(spark), RUN, folder
    )
    assert (report.overall, report.pass_count, report.sector_rows) == ("PASS", 17, 0)
    assert Path(report.path).read_text("utf-8").count("No data.") == 3


def test_export_overwrites_previous_output_unless_dataset_is_empty(spark, folder):
    export_datasets(
        spark, {"a": spark.range(0, 1, 1, 1), "b": spark.range(0, 1, 1, 1)}, folder
    )
    assert export_datasets(
        spark, {"a": spark.range(7, 8, 1, 1), "b": spark.range(0)}, folder
    ) == {"a": f"{folder}/a"}
    assert read_exported_lines(folder) == {"a": ["id", "7"], "b": ["id", "0"]}


def test_exports_only_portfolio_datasets_without_history(spark, book, folder):
    book.write.parquet(f"{folder}/raw_loans.parquet")
    names = collect_sorted_rows(queries.dashboard_export(spark, folder), "dataset")
    assert names == [("daily_portfolio",), ("risk_tier_summary",), ("sector_exposure",)]


def test_backfill_adds_only_missing_dates_and_checks_each_independently(spark, folder):
    days = [date(2025, 1, 31), date(2025, 2, 28), date(2025, 2, 28)]
    snapshots_df = create_dataframe(
        spark,
        loan_rows(*({"as_of_date": day, "loan_id": "a"} for day in days)),
        LOAN_SNAPSHOTS,
    )
    store = open_store(spark, folder)
    store.create_tables(results(spark, {}))

    def run_backfill(df):
        return collect_rows(
            backfill(store, df, [DUPLICATE_CHECK]),
            "run_id",
            "records_failed",
            "checked_at",
        )

    assert run_backfill(snapshots_df.filter("row_id = 1")) == [
        ("B20250131", 0, datetime(2025, 1, 31))
    ]
    assert run_backfill(snapshots_df) == [("B20250228", 1, datetime(2025, 2, 28))]
    assert run_backfill(snapshots_df) == []
    assert store.history().count() == 3
