"""DuckDB reference SQL for testing the batch CDC jobs."""

from loanlens.functions.duckdb_sql import nan_to_null_sql
from loanlens.schemas import LOAN_ATTRIBUTES

DISTINCT_CHANGES = f"(SELECT DISTINCT * FROM {nan_to_null_sql('loan_changes')})"

MERGED_LOANS = f"""
WITH deciding AS (
    SELECT * FROM {DISTINCT_CHANGES} WHERE loan_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT loan_id, {", ".join(LOAN_ATTRIBUTES)}, change_id AS last_change_id FROM deciding WHERE change_type != 'DELETE'
UNION ALL
SELECT loan_id, {", ".join(LOAN_ATTRIBUTES)}, NULL FROM {nan_to_null_sql("raw_loans")}
WHERE loan_id NOTNULL AND loan_id NOT IN (SELECT loan_id FROM deciding)
QUALIFY row_id = min(row_id) OVER (PARTITION BY loan_id)
"""

VERSION_HISTORY = f"""
WITH turning_points AS (
    SELECT *, (change_type = 'DELETE', risk_rating, status, loan_amount) AS state
    FROM {DISTINCT_CHANGES} WHERE loan_id NOTNULL
    QUALIFY change_type = 'DELETE'
        OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY loan_id ORDER BY changed_at, change_id)
)
SELECT change_id, loan_id, risk_rating, status, loan_amount, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY loan_id ORDER BY changed_at, change_id) AS valid_to,
       valid_to ISNULL AS is_current
FROM turning_points QUALIFY change_type != 'DELETE'
"""
