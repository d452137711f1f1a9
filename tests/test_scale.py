"""Scalability tests: jobs need efficient query plans and balanced tasks to handle large, skewed loan data."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.cleansing.golden import build_golden_records
from loanlens.cleansing.quarantine import quarantine_failures
from loanlens.operators.graphs import connected_components
from loanlens.operators.lookup import lookup, sample_hot_key_hashes
from loanlens.portfolio.summaries import (
    build_loss_cube,
    risk_tiers,
    sector_concentration,
)
from loanlens.quality.counting import compute_partial_counts
from loanlens.quality.standard import SINGLE_ROW_CHECKS
from loanlens.registry import QUERIES
from loanlens.reporting.dashboard import compute_portfolio
from loanlens.schemas import LOAN_CHANGES, TABLES
from loanlens.session import session_settings
from loanlens.sources import revisions
from loanlens.sources.tables import read_table, table_path
from loanlens.streaming.alerts import DowngradeAlerts
from loanlens.streaming.exposure import LiveSectorExposure
from tests.support import (
    make_change,
    data_dir,
    final_plan,
    create_dataframe,
    loans,
    collect_sorted_rows,
)

# Values assigned to a third of each table's rows to simulate skew.
HOT_KEYS = {
    "raw_loans": {
        "loan_id": "STUCK",
        "customer_id": "CUST1000",
        "loan_type": "MORTGAGE",
        "region": "APAC",
    },
    "loan_snapshots": {"loan_id": "STUCK"},
    "loan_changes": {"loan_id": "STUCK", "source_system": "ledger"},
    "dq_results": {
        "table_name": "raw_loans",
        "check_name": "DATE_LOGIC",
        "column_name": "maturity_date",
    },
    "borrowers": {"parent_customer_id": "CUST1000", "legal_name": "n/a"},
}
KEYED_JOBS = (
    "dq_exposure_impact",
    "golden_loan_records",
    "amount_outliers",
    "expected_loss_cube",
    "borrower_concentration",
    "borrower_reference_check",
    "borrower_group_exposure",
    "duplicate_borrower_clusters",
    "extract_reconciliation",
    "dq_incidents",
    "dq_rate_anomalies",
    "loan_version_history",
    "snapshot_changes",
    "stream_rating_downgrades",
)
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Split input files by size only, regardless of the machine's core count.
SIZE_BASED_SCAN_CONF = {**CLUSTER_LIKE_CONF, "spark.sql.files.minPartitionNum": "1"}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name in TABLES:
        df = read_table(spark, data_dir("sf0.1"), name)
        is_hot = F.xxhash64(*df.columns[:4]) % 3 == 0
        hot_values = HOT_KEYS.get(name, {})
        skewed_columns = {
            column: F.when(is_hot, hot_values[column]).otherwise(df[column])
            for column in hot_values
        }
        if name == "dq_results":
            skewed_columns["run_id"] = F.when(
                is_hot, F.hex(F.xxhash64(*df.columns))
            ).otherwise(df.run_id)
        df.withColumns(skewed_columns).repartition(6).write.parquet(
            table_path(folder, name)
        )
    return folder


def task_metrics(spark, event_folder, action) -> list[list[dict]]:
    """Run an action and return its task metrics from the event log, grouped by stage."""
    (event_log,) = event_folder.glob("local-*")
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    stages = defaultdict(list)
    with event_log.open("rb") as events:
        events.seek(event_log.stat().st_size)
        action()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        for event in map(json.loads, events):
            if "Task Metrics" in event:
                stages[event["Stage ID"]].append(event["Task Metrics"])
    return list(stages.values())


def shuffled_rows_per_task(spark, event_folder, action) -> list[list[int]]:
    stages = task_metrics(spark, event_folder, action)
    return [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
        for stage in stages
    ]


def max_scan_tasks(stages: list[list[dict]]) -> int:
    """Return the highest task count among stages with no shuffle reads."""
    shuffle_reads = (
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
        for stage in stages
    )
    return max(len(row_counts) for row_counts in shuffle_reads if not any(row_counts))


def rows_scanned(stages: list[list[dict]]) -> int:
    return sum(
        task["Input Metrics"]["Records Read"] for stage in stages for task in stage
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", KEYED_JOBS)
def test_hot_key_does_not_cause_task_skew(spark, event_folder, skewed_dir, name):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        stages = shuffled_rows_per_task(
            spark, event_folder, lambda: QUERIES[name](spark, skewed_dir).toArrow()
        )
    assert 0 < max(map(max, stages)) < max(map(sum, stages)) / 6


def test_shuffle_metrics_detect_skew_in_naive_window(spark, event_folder, skewed_dir):
    windowed_df = read_table(spark, skewed_dir, "raw_loans").selectExpr(
        "min(row_id) OVER (PARTITION BY loan_id)"
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        stages = shuffled_rows_per_task(spark, event_folder, windowed_df.toArrow)
    assert max(map(max, stages)) > max(map(sum, stages)) / 4


def test_lookup_avoids_full_shuffle_when_batch_is_too_large_to_broadcast(
    spark, event_folder
):
    loans_df, batch_df = (
        spark.range(row_count).selectExpr("hex(id) AS loan_id")
        for row_count in (1_000_000, 20_000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}):
        matched_df = lookup(
            loans_df, batch_df, ["loan_id"], "left_semi", few_match=True
        )
        stages = shuffled_rows_per_task(spark, event_folder, matched_df.toArrow)
    assert matched_df.count() == 20_000
    assert sum(map(sum, stages)) < 100_000


def test_hot_key_sampling_does_not_launch_task_per_shuffle_partition(
    spark, event_folder
):
    facts_df = spark.range(0, 90_000, 1, 2).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    hot_hashes = []
    with session_settings(spark, CLUSTER_LIKE_CONF):
        stages = task_metrics(
            spark,
            event_folder,
            lambda: hot_hashes.extend(sample_hot_key_hashes(facts_df, ["key"])),
        )
    assert hot_hashes == list(
        facts_df.filter("key = 0").select(F.xxhash64("key")).first()
    )
    assert list(map(len, stages)) == [2, 1]


def test_connected_components_uses_few_scan_tasks_for_small_graph(spark, event_folder):
    edges_df = (
        spark.range(0, 400, 1, 2)
        .filter("id % 4 > 0")
        .selectExpr("id AS node", "id - 1 AS other")
    )
    components = []
    with session_settings(spark, SIZE_BASED_SCAN_CONF):
        stages = task_metrics(
            spark,
            event_folder,
            lambda: components.extend(connected_components(edges_df).collect()),
        )
    assert sorted(components) == [(node, node - node % 4) for node in range(400)]
    assert max_scan_tasks(stages) <= 2


def test_row_checks_share_one_scan_with_column_pruning(spark):
    plan = final_plan(
        compute_partial_counts(
            read_table(spark, data_dir("sf0.001"), "raw_loans"), SINGLE_ROW_CHECKS
        )
    )
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(columns.split(",")) == 11


def test_duplicate_check_shuffles_only_loan_id(spark):
    plan = final_plan(QUERIES["dq_duplicate_ids"](spark, data_dir("sf0.001")))
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == [
        "",
        "loan_id:string",
    ]


def test_golden_records_shuffle_loans_once(spark, skewed_dir):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        plan = final_plan(
            build_golden_records(read_table(spark, skewed_dir, "raw_loans"))
        )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_movements_shuffle_snapshots_once(spark, event_folder):
    folder = data_dir("sf0.1")
    stages = shuffled_rows_per_task(
        spark,
        event_folder,
        lambda: QUERIES["snapshot_changes"](spark, folder).collect(),
    )
    assert (
        sum(map(sum, stages))
        < 1.1 * read_table(spark, folder, "loan_snapshots").count()
    )


@pytest.mark.parametrize(
    "name",
    ["risk_tier_summary", "sector_exposure", "expected_loss_cube", "portfolio_runoff"],
)
def test_summaries_scan_once_with_status_filter_pushdown(spark, name):
    plan = final_plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and "EqualTo(status,ACTIVE)" in plan
    assert not re.search("Python|SortAggregate|Join", plan)


def test_loss_cube_does_not_shuffle_customers_once_per_subtotal(spark, event_folder):
    customer_count, cube_rows = 20_000, []
    customers_df = spark.range(customer_count).selectExpr("hex(id) AS customer_id")
    cube_df = build_loss_cube(
        customers_df.join(F.broadcast(loans(spark, {}).drop("customer_id")))
    )
    stages = shuffled_rows_per_task(
        spark, event_folder, lambda: cube_rows.extend(cube_df.collect())
    )
    assert [row.customer_count for row in cube_rows] == [customer_count] * 8
    assert sum(map(sum, stages)) < 3 * customer_count


@pytest.mark.parametrize("name", ["dq_overall_status", "dq_status_counts"])
def test_status_queries_do_not_scan_for_invalid_values(spark, name):
    assert final_plan(QUERIES[name](spark, data_dir("sf0.001"))).count("FileScan") == 2


def test_active_loan_summaries_share_one_scan(spark, event_folder):
    loans_df = read_table(spark, data_dir("sf0.1"), "raw_loans")
    datasets = {}
    stages = task_metrics(
        spark, event_folder, lambda: datasets.update(compute_portfolio(loans_df))
    )
    assert rows_scanned(stages) // loans_df.count() == 2
    assert collect_sorted_rows(datasets["risk_tier_summary"]) == collect_sorted_rows(
        risk_tiers(loans_df)
    )
    assert collect_sorted_rows(datasets["sector_exposure"]) == collect_sorted_rows(
        sector_concentration(loans_df)
    )


def test_quarantine_shuffles_few_full_rows_when_duplicates_exceed_broadcast_threshold(
    spark, event_folder, tmp_path
):
    loans_df = read_table(spark, data_dir("sf0.1"), "raw_loans")
    outputs = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        stages = task_metrics(
            spark,
            event_folder,
            lambda: outputs.extend(quarantine_failures(loans_df, f"{tmp_path}/a")),
        )
    (write_stage,) = (
        stage
        for stage in stages
        if any(task["Output Metrics"]["Records Written"] for task in stage)
    )
    assert (
        0
        < sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in write_stage
        )
        < loans_df.count() / 10
    )
    # Three scans: one for the IDs, one for candidate duplicates and one for the remaining rows.
    assert rows_scanned(stages) // loans_df.count() == 3
    expected_df = quarantine_failures(loans_df, f"{tmp_path}/b").quarantine
    assert collect_sorted_rows(
        outputs[1], "row_id", "failed_checks"
    ) == collect_sorted_rows(expected_df, "row_id", "failed_checks")


@pytest.mark.parametrize("job_type", [LiveSectorExposure, DowngradeAlerts])
def test_small_micro_batch_scans_fraction_of_large_state(
    spark, event_folder, folder, monkeypatch, job_type
):
    loan_count = 2_000_000
    job = job_type(spark, folder)
    ids_df = spark.range(loan_count).selectExpr(
        "id AS row_id", "id AS change_id", "hex(id) AS loan_id"
    )
    if job_type is LiveSectorExposure:
        job.open_with(ids_df.join(loans(spark, {}).drop(*ids_df.columns)))
    else:
        initial_changes_df = ids_df.join(
            create_dataframe(spark, [make_change(0, 0)], LOAN_CHANGES).drop(
                *ids_df.columns
            )
        )
        with monkeypatch.context() as patch:
            patch.setattr(revisions, "MAX_PENDING", 1)
            job.store_batch(job.transform(initial_changes_df), -1)

    changes = [
        make_change(
            loan_count + n,
            1,
            loan_id=f"{n * 99_991:X}",
            risk_rating="D",
            sector="RETAIL",
        )
        for n in range(10)
    ]
    batch_df = job.transform(create_dataframe(spark, changes, LOAN_CHANGES))
    assert (
        rows_scanned(
            task_metrics(spark, event_folder, lambda: job.store_batch(batch_df, 0))
        )
        < loan_count / 8
    )
    assert job.result().count() == (2 if job_type is LiveSectorExposure else 10)
