"""DuckDB reference queries for tests: the expected output of each streaming job after consuming the full feed."""

from loanlens.changes.duckdb_sql import DISTINCT_CHANGES, MERGED_LOANS
from loanlens.functions.duckdb_sql import RATING_SCALE
from loanlens.portfolio.duckdb_sql import sector_exposure_sql
from loanlens.quality.duckdb_sql import (
    FAILED_CHECKS,
    LOAN_ROW_RESULTS,
    scorecard_sql,
    row_results_sql,
)

_CHANGE_CHECK_RESULTS = row_results_sql(DISTINCT_CHANGES, unique_by=None)
_LOAN_EVENTS = f"(SELECT * FROM {DISTINCT_CHANGES} WHERE loan_id NOTNULL AND change_type != 'DELETE')"

RUNNING_SCORECARD = scorecard_sql(LOAN_ROW_RESULTS)

LIVE_SECTOR_EXPOSURE = sector_exposure_sql(f"({MERGED_LOANS})")

LANDED_CHANGES = f"""
SELECT change_id, loan_id, source_system, CASE WHEN bool_or(failed) THEN 'QUARANTINED' ELSE 'ACCEPTED' END AS verdict,
       {FAILED_CHECKS} AS failed_checks
FROM {_CHANGE_CHECK_RESULTS} WHERE change_type != 'DELETE' OR column_name = 'loan_id'
GROUP BY change_id, loan_id, source_system
"""

HOURLY_SCORECARD = scorecard_sql(
    f"(SELECT *, date_trunc('hour', changed_at) AS hour_start FROM {_CHANGE_CHECK_RESULTS} WHERE change_type != 'DELETE')",
    by="source_system, hour_start,",
)

DOWNGRADE_ALERTS = f"""
SELECT *, list_position({RATING_SCALE}, to_rating) - list_position({RATING_SCALE}, from_rating) AS notches
FROM (
    SELECT change_id, loan_id, changed_at,
           lag(risk_rating) OVER (PARTITION BY loan_id ORDER BY changed_at, change_id) AS from_rating,
           risk_rating AS to_rating
    FROM {_LOAN_EVENTS} WHERE list_contains({RATING_SCALE}, risk_rating)
) WHERE notches >= 2
"""

STALE_DEFAULT_ALERTS = f"""
WITH events AS {_LOAN_EVENTS}, alerts AS (
    SELECT loan_id, change_id, changed_at, pd_score FROM events WHERE status = 'DEFAULTED' AND pd_score < 0.05::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at, change_id) = 1
)
SELECT *, CASE
    WHEN EXISTS (
        SELECT 1 FROM events fix
        WHERE fix.loan_id = alerts.loan_id AND fix.pd_score BETWEEN 0.05::DOUBLE AND 1
          AND (fix.changed_at, fix.change_id) > (alerts.changed_at, alerts.change_id)
          AND fix.changed_at <= alerts.changed_at + INTERVAL 24 HOURS
    ) THEN 'CORRECTED'
    WHEN (SELECT max(changed_at) FROM loan_changes) > changed_at + INTERVAL 24 HOURS THEN 'OVERDUE'
    ELSE 'PENDING' END AS alert_state
FROM alerts
"""

FEED_SESSIONS = f"""
WITH marked AS (
    SELECT *, floor((epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay,
           changed_at > lag(changed_at) OVER (PARTITION BY source_system ORDER BY changed_at) + INTERVAL 30 MINUTES
               AS ends_silence
    FROM {DISTINCT_CHANGES}
), numbered AS (
    SELECT *, count(*) FILTER (ends_silence) OVER (PARTITION BY source_system ORDER BY changed_at) AS session
    FROM marked
)
SELECT source_system, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       count(*) AS change_count, count(*) FILTER (delay > 3600) AS late_count, max(delay) AS max_delay_seconds
FROM numbered GROUP BY source_system, session
"""
