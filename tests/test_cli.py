"""Tests for the command-line interface."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from loanlens.cli import EXIT_CHECKS_FAILED, main
from loanlens.plans.quality_run import open_store
from loanlens.registry import QUERIES
from loanlens.schemas import LOAN_CHANGES
from tests.support import make_change, data_dir, create_dataframe, loans, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert dict(descriptions).keys() == QUERIES.keys()


def test_second_run_overwrites_loans_and_appends_results(spark, folder, capsys):
    assert (
        main(["run", "--folder", folder, "--records", "2000", "--fail-on", "FAIL"])
        == EXIT_CHECKS_FAILED
    )

    loans(spark, {}).write.parquet(f"{folder}/load")
    options = [
        "--loans",
        f"{folder}/load",
        "--rules",
        f"{data_dir('sf0.001')}/dq_rules.parquet",
    ]
    assert (
        main(
            [
                "run",
                "--folder",
                folder,
                *options,
                "--run-id",
                "OWN",
                "--at",
                "2025-07-01T08:00+02:00",
            ]
        )
        == 0
    )

    assert f"{folder}/reports/dq_report_20250701_060000.html" in capsys.readouterr().out
    store = open_store(spark, folder)
    assert store.loans().count() == 1
    assert (
        store.history().filter("run_id != 'OWN'").count()
        == 18
        < store.history().filter("run_id = 'OWN'").count()
    )


def test_query_prints_or_saves_result_without_overwriting(spark, folder, capsys):
    command = ["query", "dq_duplicate_ids", "--data", data_dir("sf0.001")]
    main(command)
    assert "duplicate loan_ids" in capsys.readouterr().out
    main([*command, "--save", f"{folder}/result"])
    with pytest.raises(AnalysisException, match="already exists"):
        main([*command, "--save", f"{folder}/result"])
    assert collect_rows(spark.read.parquet(f"{folder}/result"), "check_name") == [
        ("DUPLICATE_ID",)
    ]


def test_watch_processes_available_files(spark, folder, capsys):
    loans(spark, {}).write.parquet(f"{folder}/load")
    create_dataframe(
        spark, [make_change(1, 0, sector="RETAIL")], LOAN_CHANGES
    ).write.parquet(f"{folder}/feed")
    path_args = [
        "--source",
        f"{folder}/feed",
        "--folder",
        f"{folder}/job",
        "--loans",
        f"{folder}/load",
    ]
    main(["watch", "stream_sector_exposure", *path_args])
    stdout = capsys.readouterr().out
    assert "ENERGY" in stdout and "RETAIL" in stdout


def test_import_csv_reports_accepted_and_rejected_counts(folder, capsys):
    Path(folder, "day 1.csv").write_text("loan_amount,loan_id\n1.5,a\nn/a,b\n2,c\n")
    main(["import-csv", "--source", f"{folder}/*.csv", "--folder", folder])
    assert "2 lines accepted, 1 rejected" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query nonsense --data x", "invalid choice"),
        ("query dq_health --data x --seed 0", "takes no --seed"),
        ("query dq_health --data x --run-id A --at 2025-01-01", "takes no --run-id"),
        ("run --folder x --records 5 --run-id A", "both or neither"),
        ("watch stream_sector_exposure --source x --folder y", "needs --loans"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
