"""DuckDB reference SQL used to test the history queries."""

from loanlens.functions.duckdb_sql import (
    grade_sql,
    number,
    rounded_ratio_sql,
    scaled_integer_sql,
)
from loanlens.quality.standard import DEFAULT_PD_CHECK, STANDARD_CHECKS

HISTORY_WITHOUT_NAN = (
    f"(SELECT * REPLACE ({number('failure_rate')} AS failure_rate) FROM dq_results)"
)

_SEVERITY = "CASE status WHEN 'FAIL' THEN 3 WHEN 'WARN' THEN 2 WHEN 'PASS' THEN 1 END"
_FAILURE_PCT = f"{rounded_ratio_sql(scaled_integer_sql('failure_rate'), f'{10**6}', 2)} AS failure_pct"
_MAX_ID_RUN = f"(SELECT * FROM {HISTORY_WITHOUT_NAN} WHERE run_id = (SELECT max(run_id) FROM dq_results))"
_SERIES_KEY = "table_name, check_name, column_name"
_VALID_SERIES_CONDITION = """run_id NOTNULL AND table_name NOTNULL AND check_name NOTNULL AND column_name NOTNULL
    AND checked_at NOTNULL"""


def summary_sql(results: str) -> str:
    """Return SQL for the dashboard scorecard over a subquery of check results."""
    return f"""
SELECT check_name, column_name, status, records_checked, records_failed, {_FAILURE_PCT}, details, checked_at,
       {_SEVERITY} AS severity
FROM {results} ORDER BY failure_pct DESC NULLS LAST
"""


RUN_SUMMARY = summary_sql(_MAX_ID_RUN)

_HEALTH = f"""
SELECT check_name, table_name, column_name, status, records_checked, records_failed, {_FAILURE_PCT}, details, checked_at"""

RUN_HEALTH = f"{_HEALTH} FROM {_MAX_ID_RUN}"

LATEST_RUN_HEALTH = f"""{_HEALTH} FROM {HISTORY_WITHOUT_NAN}
WHERE table_name = 'raw_loans' AND run_id = (
    SELECT run_id FROM dq_results WHERE table_name = 'raw_loans' AND run_id NOTNULL AND checked_at NOTNULL
    ORDER BY checked_at DESC, run_id DESC LIMIT 1
)
"""

QUALITY_TREND = f"""
SELECT run_id, min(checked_at) AS checked_at, count(*) FILTER (status = 'PASS') AS pass_count,
       count(*) FILTER (status = 'WARN') AS warn_count, count(*) FILTER (status = 'FAIL') AS fail_count,
       count(*) AS total_checks,
       {rounded_ratio_sql(f"sum({scaled_integer_sql('failure_rate')})", f"(count(failure_rate) * {10**6})", 4)} AS avg_failure_pct
FROM {HISTORY_WITHOUT_NAN} results GROUP BY run_id, results.checked_at::DATE ORDER BY 2 NULLS FIRST
"""

OPEN_ISSUES = """
WITH newest AS (
    SELECT table_name, run_id FROM dq_results WHERE run_id NOTNULL AND checked_at NOTNULL
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY checked_at DESC, run_id DESC) = 1
)
SELECT table_name, run_id, status, check_name, column_name, details
FROM dq_results JOIN newest USING (table_name, run_id) WHERE status IN ('WARN', 'FAIL')
"""

MONTHLY_SCORECARD = """
WITH runs AS (
    SELECT table_name, date_trunc('month', min(checked_at))::DATE AS month_start,
           CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN bool_or(status = 'WARN') THEN 'WARN'
                ELSE 'PASS' END AS verdict,
           sum(records_failed) FILTER (records_checked NOTNULL) AS failed,
           sum(records_checked) FILTER (records_failed NOTNULL) AS checked
    FROM (SELECT DISTINCT * FROM dq_results WHERE run_id NOTNULL AND table_name NOTNULL AND checked_at NOTNULL)
    GROUP BY table_name, run_id
)
SELECT table_name, month_start, count(*) AS run_count, count(*) FILTER (verdict = 'PASS') AS pass_runs,
       count(*) FILTER (verdict = 'WARN') AS warn_runs, count(*) FILTER (verdict = 'FAIL') AS fail_runs,
       sum(failed)::DOUBLE / nullif(sum(checked), 0) AS weighted_failure_rate
FROM runs GROUP BY table_name, month_start
"""

REGRADED_HISTORY = f"""
SELECT table_name, status AS stored_status, {grade_sql("rate")} AS new_status, count(*) AS result_count,
       count(rate) FILTER (failure_rate ISNULL OR abs(failure_rate - rate) > 1e-6) AS rate_mismatches
FROM (
    SELECT *, CASE WHEN records_failed ISNULL THEN NULL WHEN records_checked <= 0 THEN 0
                   ELSE records_failed / records_checked END AS rate
    FROM {HISTORY_WITHOUT_NAN}
) GROUP BY ALL
"""

INCIDENTS = f"""
WITH observations AS (
    SELECT {_SERIES_KEY}, run_id, min(checked_at) AS seen_at, max({_SEVERITY}) AS severity
    FROM dq_results WHERE {_VALID_SERIES_CONDITION} AND status IN ('PASS', 'WARN', 'FAIL') GROUP BY ALL
), numbered AS (
    SELECT *, sum((severity = 1)::INT) OVER in_time AS passes,
           min(CASE WHEN severity = 1 THEN seen_at END)
               OVER (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pass
    FROM observations WINDOW in_time AS (PARTITION BY {_SERIES_KEY} ORDER BY seen_at, run_id)
)
SELECT {_SERIES_KEY}, first(run_id ORDER BY seen_at, run_id) AS first_run_id, min(seen_at) AS opened_at,
       min(next_pass) AS resolved_at, count(*) AS run_count, ['PASS', 'WARN', 'FAIL'][max(severity)] AS worst_status
FROM numbered WHERE severity > 1 GROUP BY {_SERIES_KEY}, passes
"""

RATE_ANOMALIES = f"""
WITH observations AS (
    SELECT {_SERIES_KEY}, run_id, min(checked_at) AS seen_at, max(failure_rate) AS rate
    FROM {HISTORY_WITHOUT_NAN} WHERE {_VALID_SERIES_CONDITION} AND failure_rate NOTNULL GROUP BY ALL
)
SELECT {_SERIES_KEY}, run_id, seen_at AS checked_at, rate AS failure_rate, avg(rate) OVER baseline AS baseline_mean,
       avg(rate) OVER baseline + 3 * stddev_samp(rate) OVER baseline + 0.001 AS upper_limit
FROM observations
WINDOW baseline AS (PARTITION BY {_SERIES_KEY} ORDER BY seen_at, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline >= 5 AND rate > upper_limit
"""

_REQUIRED_CHECK_LABELS = sorted(
    check.label for check in STANDARD_CHECKS if check != DEFAULT_PD_CHECK
)
RUN_AUDIT = f"""
SELECT * EXCLUDE (logged),
       coalesce(array_to_string([c FOR c IN {_REQUIRED_CHECK_LABELS} IF NOT list_contains(logged, c)], ','), '')
           AS missing_checks,
       repeated_results = 0 AND ungraded_results = 0 AND missing_checks = '' AS is_sound
FROM (
    SELECT table_name, run_id, min(checked_at) AS started_at, count(*) AS result_count,
           count(*) - count(DISTINCT (check_name, column_name)) AS repeated_results,
           count(*) - count({_SEVERITY}) AS ungraded_results, list(check_name || ':' || column_name) AS logged
    FROM dq_results WHERE table_name NOTNULL AND run_id NOTNULL GROUP BY table_name, run_id
)
"""
