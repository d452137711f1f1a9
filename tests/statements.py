"""Reference DuckDB statements for the queries that can be expressed in SQL."""

from loanlens.borrowers import duckdb_sql as borrowers_sql
from loanlens.borrowers import queries as borrowers
from loanlens.changes import duckdb_sql as changes_sql
from loanlens.changes import queries as changes
from loanlens.cleansing import duckdb_sql as cleansing_sql
from loanlens.cleansing import queries as cleansing
from loanlens.extracts import duckdb_sql as extracts_sql
from loanlens.extracts import queries as extracts
from loanlens.history import duckdb_sql as history_sql
from loanlens.history import queries as history
from loanlens.plans import duckdb_sql as plans_sql
from loanlens.plans import queries as plans
from loanlens.portfolio import duckdb_sql as portfolio_sql
from loanlens.portfolio import queries as portfolio
from loanlens.profiling import duckdb_sql as profiling_sql
from loanlens.profiling import queries as profiling
from loanlens.quality import duckdb_sql as quality_sql
from loanlens.quality import queries as quality
from loanlens.snapshots import duckdb_sql as snapshots_sql
from loanlens.snapshots import queries as snapshots
from loanlens.streaming import duckdb_sql as streaming_sql
from loanlens.streaming import queries as streaming

STATEMENTS = {
    plans.full_quality_run: plans_sql.EXPORTED_SCORECARD,
    plans.resume_interrupted_run: plans_sql.HISTORY_AFTER_TWO_RUNS,
    plans.ingest_full_refresh: plans_sql.STORED_LOANS,
    plans.dq_suite: plans_sql.LOGGED_SUITE,
    plans.backfill_dq_history: plans_sql.BACKFILLED_RUNS,
    plans.compact_dq_history: plans_sql.COMPACTED_HISTORY,
    plans.build_business_views: plans_sql.VIEW_METADATA,
    plans.governance_report: plans_sql.REPORT_FIGURES,
    plans.dashboard_export: plans_sql.EXPORT_METADATA,
    quality.dq_null_completeness: quality_sql.NULL_COMPLETENESS,
    quality.dq_negative_values: quality_sql.NEGATIVE_VALUES,
    quality.dq_score_ranges: quality_sql.SCORE_RANGES,
    quality.dq_duplicate_ids: quality_sql.DUPLICATE_IDS,
    quality.dq_rating_domain: quality_sql.RATING_DOMAIN,
    quality.dq_date_logic: quality_sql.DATE_LOGIC,
    quality.dq_default_pd: quality_sql.DEFAULT_PD,
    quality.dq_currency_whitelist: quality_sql.CURRENCY_WHITELIST,
    quality.dq_check_table: quality_sql.CHECK_RESULTS,
    quality.dq_status_counts: quality_sql.STATUS_COUNTS,
    quality.dq_overall_status: quality_sql.OVERALL_STATUS,
    quality.dq_load_issues: quality_sql.LOAD_ISSUES,
    quality.dq_custom_rules: quality_sql.CUSTOM_RULE_RESULTS,
    quality.dq_by_segment: quality_sql.SEGMENT_SCORECARD,
    quality.dq_failure_hotspots: quality_sql.FAILURE_HOTSPOTS,
    quality.dq_failure_patterns: quality_sql.FAILURE_PATTERNS,
    quality.dq_exposure_impact: quality_sql.EXPOSURE_IMPACT,
    quality.clean_vs_raw_risk_tiers: quality_sql.CLEAN_AND_RAW_RISK_TIERS,
    portfolio.risk_tier_summary: portfolio_sql.RISK_TIER_SUMMARY,
    portfolio.sector_exposure: portfolio_sql.SECTOR_EXPOSURE,
    portfolio.daily_portfolio: portfolio_sql.DAILY_PORTFOLIO,
    portfolio.recent_portfolio: portfolio_sql.RECENT_PORTFOLIO,
    portfolio.expected_loss_cube: portfolio_sql.EXPECTED_LOSS_CUBE,
    portfolio.borrower_concentration: portfolio_sql.BORROWER_CONCENTRATION,
    portfolio.usd_loan_amounts: portfolio_sql.USD_LOAN_AMOUNTS,
    portfolio.stressed_expected_loss: portfolio_sql.STRESSED_LOSSES,
    portfolio.rolling_origination: portfolio_sql.ROLLING_ORIGINATION,
    portfolio.portfolio_runoff: portfolio_sql.PORTFOLIO_RUNOFF,
    history.dq_health: history_sql.RUN_HEALTH,
    history.dq_newest_health: history_sql.LATEST_RUN_HEALTH,
    history.dq_summary: history_sql.RUN_SUMMARY,
    history.dq_trend: history_sql.QUALITY_TREND,
    history.dq_issues: history_sql.OPEN_ISSUES,
    history.dq_monthly_scorecard: history_sql.MONTHLY_SCORECARD,
    history.dq_regrade_history: history_sql.REGRADED_HISTORY,
    history.dq_incidents: history_sql.INCIDENTS,
    history.dq_rate_anomalies: history_sql.RATE_ANOMALIES,
    history.dq_run_audit: history_sql.RUN_AUDIT,
    cleansing.quarantine_bad_loans: cleansing_sql.ROW_VERDICTS,
    cleansing.golden_loan_records: cleansing_sql.GOLDEN_RECORDS,
    cleansing.repair_category_codes: cleansing_sql.CODE_REPAIRS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.format_violations: profiling_sql.FORMAT_VIOLATIONS,
    profiling.amount_outliers: profiling_sql.AMOUNT_OUTLIERS,
    profiling.pd_bands_by_rating: profiling_sql.SCORE_BANDS,
    profiling.approx_frequent_keys: profiling_sql.FREQUENT_KEYS,
    extracts.ingest_csv_extracts: extracts_sql.PARSED_LINES,
    extracts.extract_file_audit: extracts_sql.FILE_AUDIT,
    extracts.extract_reconciliation: extracts_sql.RECONCILIATION,
    changes.merge_loan_changes: changes_sql.MERGED_LOANS,
    changes.loan_version_history: changes_sql.VERSION_HISTORY,
    snapshots.snapshot_changes: snapshots_sql.BOOK_MOVEMENTS,
    snapshots.snapshot_drift: snapshots_sql.DISTRIBUTION_DRIFT,
    snapshots.stale_pd_scores: snapshots_sql.STALE_SCORES,
    snapshots.dq_defect_turnover: snapshots_sql.DEFECT_TURNOVER,
    snapshots.rating_migration: snapshots_sql.MIGRATION_MATRIX,
    snapshots.default_term_structure: snapshots_sql.CUMULATIVE_DEFAULT_CURVE,
    snapshots.vintage_defaults: snapshots_sql.VINTAGE_CURVES,
    snapshots.pd_backtest: snapshots_sql.SCORE_BACKTEST,
    borrowers.borrower_reference_check: borrowers_sql.CUSTOMER_FINDINGS,
    borrowers.borrower_group_exposure: borrowers_sql.GROUP_EXPOSURE,
    borrowers.duplicate_borrower_clusters: borrowers_sql.DUPLICATE_CLUSTERS,
    streaming.stream_ingest_changes: streaming_sql.LANDED_CHANGES,
    streaming.stream_dq_suite: streaming_sql.RUNNING_SCORECARD,
    streaming.stream_hourly_checks: streaming_sql.HOURLY_SCORECARD,
    streaming.stream_sector_exposure: streaming_sql.LIVE_SECTOR_EXPOSURE,
    streaming.stream_rating_downgrades: streaming_sql.DOWNGRADE_ALERTS,
    streaming.stream_stale_default_alerts: streaming_sql.STALE_DEFAULT_ALERTS,
    streaming.stream_feed_sessions: streaming_sql.FEED_SESSIONS,
}
