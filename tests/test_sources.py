"""Tests for readers and writers: round trips and table state after interrupted writes."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loanlens.schemas import DQ_RESULTS, RAW_LOANS, LONG, build_schema
from loanlens.session import get_broadcast_threshold, run_concurrently, session_settings
from loanlens.sources import parts as part_tables
from loanlens.sources import revisions
from loanlens.sources.csv_files import read_csv, read_header, write_csv
from loanlens.sources.parts import NumberedParts, TieredParts
from loanlens.sources.scratch import new_scratch_path, get_checkpoint_dir
from loanlens.sources.store import QualityStore
from loanlens.sources.tables import (
    replace_table,
    create_small_dataframe,
    write_partitioned_tables,
)
from loanlens.sources.text_lines import read_lines
from tests.support import NAN, loans, results, collect_rows, collect_sorted_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def with_runtime_failure(df):
    """Return a DataFrame with the same schema that raises on evaluation, simulating an interrupted job."""
    return df.filter(F.raise_error("made-up failure").isNull())


@pytest.fixture
def store(spark, folder):
    return QualityStore(spark, folder)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("32m", 2**25), ("1GB", 2**30)],
)
def test_broadcast_threshold_parses_size_units_and_settings_are_restored(
    spark, setting, limit
):
    original_threshold = get_broadcast_threshold(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
    assert get_broadcast_threshold(spark) == original_threshold


def test_run_concurrently_propagates_job_failure(spark):
    with pytest.raises(SPARK_ERRORS):
        run_concurrently(
            spark,
            {
                "good": spark.range(3).count,
                "bad": with_runtime_failure(spark.range(3)).count,
            },
        )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trips_special_characters_and_avoids_scientific_notation(
    spark, folder
):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "c\rr",
        " padded ",
        "é\U0001f600",
        "a\\",
        "#",
        "",
        None,
    ]
    numbers = [12345678.9, 0.00001, -0.5, 1e15, *[None] * 7]
    rows = [
        (text, number, datetime(2025, 3, 9, 2, 30))
        for text, number in zip(texts, numbers, strict=True)
    ]
    df = create_small_dataframe(
        spark, rows, "text string, number double, time timestamp_ntz"
    ).coalesce(1)
    path = write_csv(df, folder, "data")

    assert read_header(spark, path) == "text,number,time"
    assert collect_rows(read_csv(spark, path, df.schema)) == collect_rows(df)
    with Path(path, "data.csv").open(newline="", encoding="utf-8") as file:
        records = list(csv.DictReader(file))
    assert [record["text"] for record in records] == [text or "" for text in texts]
    assert [record["number"] for record in records[:5]] == [
        "12345678.9",
        "0.00001",
        "-0.5",
        "1000000000000000.0",
        "",
    ]
    assert records[0]["time"] == "2025-03-09 02:30:00"


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    files = {
        "large.csv": [
            f"line {number}" if number % 50 else "" for number in range(3000)
        ],
        "small.csv": ["é", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    assert [
        (Path(path).name, number, line) for path, number, line in actual
    ] == expected


def test_replace_table_rejects_overwriting_its_own_source(spark, folder):
    stored_df = replace_table(spark.range(3), folder, "t")
    with pytest.raises(ValueError, match="read from it"):
        replace_table(stored_df.filter("id > 0"), folder, "t")
    assert stored_df.count() == 3


def test_partitioned_overwrite_clears_tables_with_no_new_rows(spark, folder):
    destination = F.expr("IF(id < 2, 'low', 'high')")
    columns = {"low": ["id"], "high": ["id"]}
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_partitioned_tables(spark.range(4), folder, "t", destination, columns)
        tables = write_partitioned_tables(
            spark.range(1), folder, "t", destination, columns
        )
    assert (collect_rows(tables["low"]), collect_rows(tables["high"])) == ([(0,)], [])


def test_incomplete_parts_are_ignored_and_replay_is_idempotent(spark, folder):
    parts = NumberedParts(spark, folder, build_schema(id=LONG))
    assert parts.read().isEmpty()
    parts.append(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        parts.append(with_runtime_failure(spark.range(5, 9)))
    assert parts.numbers() == [0]
    for _ in range(2):
        parts.write(spark.range(1, 3), 1)
    assert collect_sorted_rows(parts.read()) == [(0,), (1,), (2,)]
    assert (
        collect_sorted_rows(parts.read([0])),
        collect_sorted_rows(parts.read_last()),
    ) == ([(0,)], [(1,), (2,)])


def test_compaction_limits_pending_parts_and_preserves_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(revisions, "MAX_PENDING", 3)
    table = revisions.MergeOnReadTable(
        spark, folder, build_schema(id=LONG), "id", lambda df: df.distinct()
    )
    table.add(spark.range(2))
    table.add(spark.range(3))
    assert (table.has_base(), table.pending().count(), table.read().count()) == (
        False,
        5,
        3,
    )
    table.add(spark.range(4))
    table.add(spark.range(1))
    assert (table.base().count(), table.pending().count(), table.read().count()) == (
        4,
        1,
        4,
    )


def test_compaction_rewrites_only_affected_buckets(spark, folder, monkeypatch):
    monkeypatch.setattr(revisions, "MAX_PENDING", 2)
    table = revisions.MergeOnReadTable(
        spark, folder, build_schema(id=LONG), "id", lambda df: df.distinct()
    )
    table.write_base(spark.range(10_000))
    old_files = set(table.base().inputFiles())
    table.add(spark.range(5, 6))
    table.add(spark.range(-1, 0))
    assert len(old_files) == revisions.MIN_BUCKETS and len(
        old_files - set(table.base().inputFiles())
    ) in (1, 2)
    assert table.pending().isEmpty() and collect_sorted_rows(table.base()) == [
        (number,) for number in range(-1, 10_000)
    ]


def test_tiered_merge_limits_active_parts_and_tolerates_replays_and_crashes(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(part_tables, "PARTS_PER_MERGE", 3)
    table = TieredParts(spark, folder, build_schema(id=LONG))

    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1, 1, 1)

    def get_active_parts():
        return {Path(file).parent for file in table.read().inputFiles()}

    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 7]:
        table.add(make_batch(batch_id), batch_id)
    # Simulate a crash after a batch is written but before it is merged.
    NumberedParts(spark, f"{folder}/tier_0", table.schema, "part").write(
        make_batch(8), 8
    )
    assert (len(get_active_parts()), table.read().count()) == (5, 9)
    table.add(make_batch(8), 8)
    assert len(get_active_parts()) == 1 and collect_sorted_rows(table.read()) == [
        (number,) for number in range(9)
    ]


def test_write_csv_names_multiple_files_sequentially(spark, folder):
    path = write_csv(spark.range(0, 3, 1, 3), folder, "ids")
    written = [
        (file.name, file.read_text()) for file in sorted(Path(path).glob("*.csv"))
    ]
    assert written == [
        ("ids.csv", "id\n0\n"),
        ("ids_00001.csv", "id\n1\n"),
        ("ids_00002.csv", "id\n2\n"),
    ]


def test_missing_tables_read_as_empty_with_a_warning(store, caplog):
    assert (store.loans().columns, store.history().columns) == (
        RAW_LOANS.names,
        DQ_RESULTS.names,
    )
    assert store.loans().isEmpty() and store.history().isEmpty()
    assert "no loan table" in caplog.text and "no history table" in caplog.text


def test_replace_loans_overwrites_and_create_tables_preserves_existing_data(
    spark, store
):
    store.create_tables(results(spark, {}, {}))
    store.replace_loans(loans(spark, {}, {}, {}))
    assert (
        store.replace_loans(loans(spark, {"pd_score": NAN, "sector": " two\nlines "}))
        == 1
    )
    store.create_tables(results(spark, {}))
    assert collect_rows(store.loans(), "pd_score", "sector") == [(None, " two\nlines ")]
    assert store.history().count() == 2


def test_reading_loans_after_interrupted_load_raises(spark, store):
    with pytest.raises(SPARK_ERRORS):
        store.replace_loans(with_runtime_failure(spark.range(3).toDF("row_id")))
    with pytest.raises(RuntimeError, match="did not finish"):
        store.loans()
    assert store.replace_loans(loans(spark, {})) == store.loans().count() == 1


def test_replace_loans_assigns_row_ids_and_fills_missing_columns_with_nulls(
    spark, store
):
    store.replace_loans(
        loans(spark, {}, {}, {}).drop("row_id", "region").withColumn("note", F.lit("x"))
    )
    stored_rows = collect_sorted_rows(store.loans(), "row_id", "loan_id", "region")
    assert len({row[0] for row in stored_rows}) == 3
    assert [row[1:] for row in stored_rows] == [
        (f"{number:08X}-000", None) for number in (1, 2, 3)
    ]


def test_history_compaction_deduplicates_and_allows_later_appends(spark, store):
    run_df = results(
        spark,
        {"run_id": "00123456"},
        {"run_id": "12345E10", "failure_rate": NAN},
        {"checked_at": None},
    )
    for _ in range(3):
        store.append_runs(run_df)
    for _ in range(2):
        store.compact_history()
        assert collect_sorted_rows(
            store.history_by_month(), "run_id", "failure_rate", "check_month"
        ) == [
            ("00123456", 0.0, date(2025, 1, 1)),
            ("12345E10", None, date(2025, 1, 1)),
            ("R03", 0.0, None),
        ]
    assert len(store.history().inputFiles()) == 2
    assert [Path(path).name for path in store.superseded_folders()] == [
        "generation=0",
        "generation=1",
        "appended_0",
    ]
    store.append_runs(results(spark, {"checked_at": datetime(2025, 5, 5)}))
    assert store.history().count() == 4
    assert collect_rows(store.history(date(2025, 5, 31)), "run_id") == [("R01",)]


def test_interrupted_history_compaction_loses_no_data(spark, store, monkeypatch):
    store.create_tables(results(spark, {}, {}))
    failing_df = with_runtime_failure(store.history_by_month())
    with monkeypatch.context() as patch, pytest.raises(SPARK_ERRORS):
        patch.setattr(store, "history_by_month", lambda: failing_df)
        store.compact_history()
    store.append_runs(results(spark, {"run_id": "later"}))
    store.compact_history()
    assert collect_sorted_rows(store.history(), "run_id") == [
        ("R01",),
        ("R02",),
        ("later",),
    ]
