"""DuckDB reference SQL for the data quality queries, used to compute expected results in tests."""

from loanlens.functions.duckdb_sql import (
    RATING_SCALE,
    day,
    grade_sql,
    number,
    rounded_ratio_sql,
    nan_to_null_sql,
)

# One struct per check: its name, its column, whether the row is in scope, whether the row fails, and
# the value to report on failure. Requires an `is_repeat` column.
_ROW_CHECK_EXPRESSIONS = f"""[
    ('NULL_COMPLETENESS', 'loan_id', true, loan_id ISNULL, NULL),
    ('NULL_COMPLETENESS', 'customer_id', true, customer_id ISNULL, NULL),
    ('NULL_COMPLETENESS', 'loan_amount', true, loan_amount ISNULL, NULL),
    ('NULL_COMPLETENESS', 'risk_rating', true, risk_rating ISNULL, NULL),
    ('NULL_COMPLETENESS', 'pd_score', true, pd_score ISNULL, NULL),
    ('NULL_COMPLETENESS', 'lgd_score', true, lgd_score ISNULL, NULL),
    ('NULL_COMPLETENESS', 'exposure_at_default', true, exposure_at_default ISNULL, NULL),
    ('NULL_COMPLETENESS', 'origination_date', true, origination_date ISNULL, NULL),
    ('NULL_COMPLETENESS', 'status', true, status ISNULL, NULL),
    ('NEGATIVE_VALUE', 'loan_amount', true, loan_amount < 0, NULL),
    ('NEGATIVE_VALUE', 'exposure_at_default', true, exposure_at_default < 0, NULL),
    ('RANGE_VALIDATION', 'pd_score', true, pd_score NOT BETWEEN 0 AND 1, NULL),
    ('RANGE_VALIDATION', 'lgd_score', true, lgd_score NOT BETWEEN 0 AND 1, NULL),
    ('DUPLICATE_ID', 'loan_id', is_repeat NOTNULL, is_repeat, NULL),
    ('REFERENTIAL_INTEGRITY', 'risk_rating', true, NOT list_contains({RATING_SCALE}, risk_rating), risk_rating),
    ('DATE_LOGIC', 'maturity_date', true, {day("maturity_date")} <= {day("origination_date")}, NULL),
    ('CROSS_FIELD_DEFAULT_PD', 'pd_score', status = 'DEFAULTED', pd_score < 0.05::DOUBLE, NULL),
    ('CURRENCY_WHITELIST', 'currency', true,
     currency NOT IN ('USD', 'GBP', 'EUR', 'SGD', 'INR', 'AUD', 'JPY', 'HKD'), currency)
]::STRUCT(check_name TEXT, column_name TEXT, covered BOOLEAN, fails BOOLEAN, listed TEXT)[]"""

_DETAILS = """
CASE WHEN records_failed = 0 THEN CASE check_name
    WHEN 'NULL_COMPLETENESS' THEN 'No nulls detected'
    WHEN 'NEGATIVE_VALUE' THEN 'All values positive'
    WHEN 'RANGE_VALIDATION' THEN 'All scores in range'
    WHEN 'DUPLICATE_ID' THEN 'All IDs unique'
    WHEN 'REFERENTIAL_INTEGRITY' THEN 'All risk ratings valid'
    WHEN 'DATE_LOGIC' THEN 'All date pairs valid'
    WHEN 'CROSS_FIELD_DEFAULT_PD' THEN 'Default/PD cross-field logic passes'
    ELSE 'All currencies approved' END
ELSE records_failed || CASE check_name
    WHEN 'NULL_COMPLETENESS' THEN ' null values found'
    WHEN 'NEGATIVE_VALUE' THEN ' negative amounts detected'
    WHEN 'RANGE_VALIDATION' THEN ' out-of-range scores [0,1]'
    WHEN 'DUPLICATE_ID' THEN ' duplicate loan_ids'
    WHEN 'REFERENTIAL_INTEGRITY' THEN ' unknown risk ratings: [' || offenders || ']'
    WHEN 'DATE_LOGIC' THEN ' records where maturity <= origination'
    WHEN 'CROSS_FIELD_DEFAULT_PD' THEN ' defaulted loans with PD < 0.05 (possible stale scores)'
    ELSE ' unapproved currencies: [' || offenders || ']' END
END"""

_FAILURE_RATE = "coalesce(records_failed / nullif(records_checked, 0), 0)"
_ROUNDED_FAILURE_RATE = f"coalesce({rounded_ratio_sql('records_failed', 'records_checked', 6)}, 0) AS failure_rate"
_GRADED_COLUMNS = f"check_name, column_name, {grade_sql(_FAILURE_RATE)} AS status, records_checked, records_failed, {_ROUNDED_FAILURE_RATE}"
_COUNTS = "count(*) AS records_checked, count(*) FILTER (failed) AS records_failed"


def row_results_sql(
    loans: str, unique_by: str | None = "loan_id", only_covered: bool = True
) -> str:
    """Build a subquery with one row per loan record and in-scope check, including a ``failed`` flag."""
    is_duplicate = (
        f"row_id > min(row_id) OVER (PARTITION BY {unique_by})"
        if unique_by
        else "NULL::BOOLEAN"
    )
    return f"""(
    SELECT *, coalesce(fails, false) AS failed
    FROM (SELECT *, unnest({_ROW_CHECK_EXPRESSIONS}, recursive := true) FROM (SELECT *, {is_duplicate} AS is_repeat FROM {loans}))
    WHERE covered OR NOT {only_covered}
)"""


def scorecard_sql(row_results: str, by: str = "") -> str:
    """Build a query that grades each check per group. ``by`` must be empty or end in a comma."""
    return f"SELECT {by} {_GRADED_COLUMNS} FROM (SELECT {by} check_name, column_name, {_COUNTS} FROM {row_results} GROUP BY ALL)"


def check_results_sql(row_results: str, by: str = "") -> str:
    """Build a query like :func:`scorecard_sql` with an additional ``details`` column."""
    return f"""
SELECT {by} {_GRADED_COLUMNS}, {_DETAILS} AS details
FROM (
    SELECT {by} check_name, column_name, {_COUNTS},
           string_agg('''' || listed || '''', ', ' ORDER BY row_id) FILTER (failed AND is_new) AS offenders
    FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY {by} check_name, listed) AS is_new FROM {row_results})
    GROUP BY {by} check_name, column_name
)"""


LOAN_ROW_RESULTS = row_results_sql(nan_to_null_sql("raw_loans"))
FAILED_CHECKS = """coalesce(string_agg(check_name || ':' || column_name, ','
    ORDER BY check_name || ':' || column_name) FILTER (failed), '')"""

CHECK_RESULTS = check_results_sql(LOAN_ROW_RESULTS)
NULL_COMPLETENESS = f"{CHECK_RESULTS} WHERE check_name = 'NULL_COMPLETENESS'"
NEGATIVE_VALUES = f"{CHECK_RESULTS} WHERE check_name = 'NEGATIVE_VALUE'"
SCORE_RANGES = f"{CHECK_RESULTS} WHERE check_name = 'RANGE_VALIDATION'"
DUPLICATE_IDS = f"{CHECK_RESULTS} WHERE check_name = 'DUPLICATE_ID'"
RATING_DOMAIN = f"{CHECK_RESULTS} WHERE check_name = 'REFERENTIAL_INTEGRITY'"
DATE_LOGIC = f"{CHECK_RESULTS} WHERE check_name = 'DATE_LOGIC'"
DEFAULT_PD = f"{CHECK_RESULTS} WHERE check_name = 'CROSS_FIELD_DEFAULT_PD'"
CURRENCY_WHITELIST = f"{CHECK_RESULTS} WHERE check_name = 'CURRENCY_WHITELIST'"

STATUS_COUNTS = (
    f"SELECT status, count(*) AS check_count FROM ({CHECK_RESULTS}) GROUP BY status"
)
LOAD_ISSUES = f"SELECT status, check_name, column_name, details FROM ({CHECK_RESULTS}) WHERE status != 'PASS'"
OVERALL_STATUS = f"""
SELECT CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN bool_or(status = 'WARN') THEN 'WARN' ELSE 'PASS' END
           AS overall,
       count(*) FILTER (status = 'PASS') AS pass_count, count(*) FILTER (status = 'WARN') AS warn_count,
       count(*) FILTER (status = 'FAIL') AS fail_count, count(*) AS total_checks
FROM ({CHECK_RESULTS})
"""

SEGMENT_SCORECARD = scorecard_sql(LOAN_ROW_RESULTS, by="region, loan_type,")

FAILURE_HOTSPOTS = f"""
WITH verdicts AS {LOAN_ROW_RESULTS},
overall AS (
    SELECT check_name, column_name, count(*) AS all_checked, count(*) FILTER (failed) AS all_failed
    FROM verdicts GROUP BY ALL
), slices AS (
    SELECT check_name, column_name, loan_type, region, sector, {_COUNTS}
    FROM verdicts GROUP BY check_name, column_name, CUBE (loan_type, region, sector)
    HAVING grouping(loan_type, region, sector) BETWEEN 1 AND 6
       AND grouping(loan_type, region, sector)
           = 4 * (loan_type ISNULL)::INT + 2 * (region ISNULL)::INT + (sector ISNULL)::INT
), above AS (
    SELECT *, records_failed::HUGEINT * all_checked - records_checked::HUGEINT * all_failed AS scaled
    FROM slices JOIN overall USING (check_name, column_name) WHERE scaled > 0
)
SELECT check_name, column_name,
       (row_number() OVER (PARTITION BY check_name, column_name
           ORDER BY scaled DESC, loan_type NULLS FIRST, region NULLS FIRST, sector NULLS FIRST))::INT AS hotspot_rank,
       loan_type, region, sector, records_checked, records_failed, scaled::DOUBLE / all_checked AS excess
FROM above QUALIFY hotspot_rank <= 3
"""

FAILURE_PATTERNS = f"""
SELECT failed_checks, failure_count, count(*) AS row_count, coalesce(sum(abs(loan_amount)), 0) AS gross_amount,
       min(row_id) AS first_row_id
FROM (
    SELECT row_id, loan_amount, {FAILED_CHECKS} AS failed_checks, sum(failed::INT)::INT AS failure_count
    FROM {LOAN_ROW_RESULTS} GROUP BY row_id, loan_amount
) WHERE failure_count > 0 GROUP BY failed_checks, failure_count
"""

EXPOSURE_IMPACT = f"""
SELECT check_name, column_name, count(*) FILTER (failed) AS records_failed,
       count(*) FILTER (failed AND failures = 1) AS sole_failures,
       count(DISTINCT customer_id) FILTER (failed) AS customers_affected,
       coalesce(sum(abs(loan_amount)) FILTER (failed), 0) AS gross_amount,
       gross_amount / (SELECT nullif(sum(abs(loan_amount)), 0) FROM {nan_to_null_sql("raw_loans")}) AS amount_share
FROM (SELECT *, sum(failed::INT) OVER (PARTITION BY row_id) AS failures FROM {LOAN_ROW_RESULTS})
GROUP BY check_name, column_name
"""

CLEAN_AND_RAW_RISK_TIERS = f"""
WITH marks AS (SELECT row_id, NOT bool_or(failed) AS clean FROM {LOAN_ROW_RESULTS} GROUP BY row_id)
SELECT risk_rating, count(*) AS raw_count, count(*) FILTER (clean) AS clean_count,
       sum(loan_amount) AS raw_exposure, sum(loan_amount) FILTER (clean) AS clean_exposure,
       avg(pd_score) AS raw_avg_pd, avg(pd_score) FILTER (clean) AS clean_avg_pd,
       sum(pd_score * lgd_score * exposure_at_default) AS raw_expected_loss,
       sum(pd_score * lgd_score * exposure_at_default) FILTER (clean) AS clean_expected_loss
FROM {nan_to_null_sql("raw_loans")} JOIN marks USING (row_id) WHERE status = 'ACTIVE' GROUP BY risk_rating
"""

CUSTOM_RULE_RESULTS = f"""
WITH cells AS (
    SELECT *, name IN ('row_id', 'loan_amount', 'pd_score', 'lgd_score', 'exposure_at_default') AS is_number
    FROM (SELECT row_id AS row_no, COLUMNS(*)::TEXT FROM {nan_to_null_sql("raw_loans")})
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (row_no))))
), measured AS (
    SELECT dq_rules.*, scope_column ISNULL OR scopes.text = scope_value AS in_scope,
           CASE WHEN cells.is_number AND cells.text = '-0.0' THEN '0.0' ELSE cells.text END AS text,
           CASE rule_kind WHEN 'RANGE' THEN try_cast(cells.text AS DOUBLE) ELSE length(cells.text) END AS size
    FROM dq_rules JOIN cells ON cells.name = column_name
    LEFT JOIN cells scopes ON scopes.name = scope_column AND scopes.row_no = cells.row_no
    WHERE (scope_column ISNULL OR NOT scopes.is_number)
      AND (rule_kind IN ('NOT_NULL', 'UNIQUE') OR rule_kind = 'RANGE' AND cells.is_number
           OR rule_kind IN ('LENGTH', 'IN_SET') AND NOT cells.is_number)
), counts AS (
    SELECT rule_id, check_name, column_name, count(*) FILTER (in_scope) AS records_checked,
           coalesce({number("any_value(warn_rate)")}, 0.01) AS warn_limit,
           coalesce({number("any_value(fail_rate)")}, 0.05) AS fail_limit,
           CASE rule_kind
               WHEN 'UNIQUE' THEN count(*) FILTER (in_scope) - count(DISTINCT [text]) FILTER (in_scope)
               WHEN 'NOT_NULL' THEN count(*) FILTER (in_scope AND text ISNULL)
               WHEN 'IN_SET' THEN count(text) FILTER (in_scope AND list_contains(allowed_values, text) IS NOT TRUE)
               ELSE count(*) FILTER (in_scope AND (size < {number("min_value")} OR size > max_value))
           END AS records_failed
    FROM measured GROUP BY rule_id, check_name, column_name, rule_kind
)
SELECT rule_id, check_name, column_name, {grade_sql(_FAILURE_RATE, "warn_limit", "fail_limit")} AS status,
       records_checked, records_failed, {_ROUNDED_FAILURE_RATE}
FROM counts
"""
