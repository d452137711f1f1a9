"""End-to-end query tests: compare with DuckDB on sample and edge-case data, and check row counts on empty input."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanlens.registry import QUERIES
from loanlens.session import session_settings
from tests.statements import STATEMENTS
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    data_dir,
    run_sql,
    tiny_thresholds,
)

# Expected row counts for the queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "full_quality_run": 17,
    "resume_interrupted_run": 34,
    "dq_suite": 17,
    "build_business_views": 8,
    "governance_report": 1,
    "dq_null_completeness": 9,
    "dq_negative_values": 2,
    "dq_score_ranges": 2,
    "dq_duplicate_ids": 1,
    "dq_rating_domain": 1,
    "dq_date_logic": 1,
    "dq_currency_whitelist": 1,
    "dq_check_table": 17,
    "dq_status_counts": 1,
    "dq_overall_status": 1,
    "dq_exposure_impact": 17,
    "sampled_dq_estimate": 17,
    "column_profile": 15,
    "default_term_structure": 480,
    "planted_defect_drill": 17,
    "stream_dq_suite": 17,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


def run_selected_queries(
    request, spark, input_dir: str, conf: dict[str, str]
) -> dict[object, Future]:
    """Run queries for the selected tests that use this fixture, concurrently since small jobs leave most cores idle."""

    def run_query(query):
        session = spark.newSession()
        with session_settings(session, conf):
            return query(session, input_dir).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_sample_book(request, spark):
    return run_selected_queries(request, spark, data_dir("sf0.01"), {})


@pytest.fixture(scope="module")
def on_hostile_tables(request, spark, hostile_dir):
    with tiny_thresholds():
        return run_selected_queries(request, spark, hostile_dir, NO_BROADCAST_CONF)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir, {})


@parametrize_queries(STATEMENTS)
def test_matches_duckdb_on_sample_data(on_sample_book, query):
    assert_same_rows(
        on_sample_book[query].result(), run_sql(STATEMENTS[query], data_dir("sf0.01"))
    )


@parametrize_queries(STATEMENTS)
def test_matches_duckdb_on_edge_cases_without_auto_broadcast(
    on_hostile_tables, hostile_dir, query
):
    assert_same_rows(
        on_hostile_tables[query].result(), run_sql(STATEMENTS[query], hostile_dir)
    )


@parametrize_queries(QUERIES.values())
def test_row_count_on_empty_input(on_empty_tables, query):
    assert on_empty_tables[query].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        query.__name__, 0
    )
