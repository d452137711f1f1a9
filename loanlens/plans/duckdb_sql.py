"""DuckDB reference queries that define the expected output of the end-to-end jobs in tests."""

from loanlens.functions.duckdb_sql import nan_to_null_sql
from loanlens.history.duckdb_sql import (
    HISTORY_WITHOUT_NAN,
    QUALITY_TREND,
    RUN_HEALTH,
    RUN_SUMMARY,
    summary_sql,
)
from loanlens.portfolio.duckdb_sql import (
    DAILY_PORTFOLIO,
    RECENT_PORTFOLIO,
    RISK_TIER_SUMMARY,
    SECTOR_EXPOSURE,
)
from loanlens.quality.duckdb_sql import (
    CHECK_RESULTS,
    OVERALL_STATUS,
    check_results_sql,
    row_results_sql,
)


def _history_rows_sql(
    results_sql: str, run_id: str, table_name: str, checked_at: str
) -> str:
    return f"""
SELECT {run_id} AS run_id, check_name, '{table_name}' AS table_name, column_name, status, records_checked,
       records_failed, failure_rate, details, {checked_at}::TIMESTAMP AS checked_at
FROM ({results_sql})"""


def _describe_queries_sql(**queries: str) -> str:
    """Build SQL that returns the name, comma-separated column names and row count of each query."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS name, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {sql})) AS header,
                   (SELECT count(*) FROM ({sql})) AS row_count"""
        for name, sql in queries.items()
    )


LOGGED_SUITE = _history_rows_sql(
    CHECK_RESULTS, "'RUN00001'", "raw_loans", "'2025-07-01 06:00:00'"
)

EXPORTED_SCORECARD = summary_sql(f"({LOGGED_SUITE})")

HISTORY_AFTER_TWO_RUNS = f"""
SELECT * FROM dq_results
UNION ALL {LOGGED_SUITE}
UNION ALL {_history_rows_sql(CHECK_RESULTS, "'RUN00002'", "raw_loans", "'2025-07-02 06:00:00'")}
"""

STORED_LOANS = f"SELECT * FROM {nan_to_null_sql('raw_loans')}"

BACKFILLED_RUNS = _history_rows_sql(
    check_results_sql(
        row_results_sql(
            nan_to_null_sql("loan_snapshots"), unique_by="as_of_date, loan_id"
        ),
        by="as_of_date,",
    ),
    "'B' || strftime(as_of_date, '%Y%m%d')",
    "loan_snapshots",
    "as_of_date",
)

COMPACTED_HISTORY = f"""
SELECT DISTINCT *, date_trunc('month', checked_at)::DATE AS check_month FROM {HISTORY_WITHOUT_NAN}
"""

_VIEW_METADATA_SQL = _describe_queries_sql(
    v_risk_tier_summary=RISK_TIER_SUMMARY,
    v_sector_exposure=SECTOR_EXPOSURE,
    v_daily_portfolio=DAILY_PORTFOLIO,
    v_dq_health=RUN_HEALTH,
)
VIEW_METADATA = f"""
SELECT stage, name AS view_name, header AS column_names,
       CASE WHEN stage = 'before' AND name = 'v_dq_health' THEN 0 ELSE row_count END AS row_count
FROM (SELECT *, unnest(['before', 'after']) AS stage FROM ({_VIEW_METADATA_SQL}))
"""

_DATASET_METADATA_SQL = _describe_queries_sql(
    dq_summary=RUN_SUMMARY,
    risk_tier_summary=RISK_TIER_SUMMARY,
    sector_exposure=SECTOR_EXPOSURE,
    daily_portfolio=DAILY_PORTFOLIO,
    dq_trend=QUALITY_TREND,
)
EXPORT_METADATA = f"SELECT name AS dataset, header, row_count FROM ({_DATASET_METADATA_SQL}) WHERE row_count > 0"

REPORT_FIGURES = f"""
SELECT *, (SELECT count(*) FROM ({RISK_TIER_SUMMARY})) AS risk_tier_rows,
       (SELECT count(*) FROM ({SECTOR_EXPOSURE})) AS sector_rows,
       (SELECT count(*) FROM ({RECENT_PORTFOLIO})) AS recent_day_rows
FROM ({OVERALL_STATUS})
"""
