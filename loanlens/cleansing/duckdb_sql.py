"""DuckDB reference SQL for testing the cleansing jobs."""

from string import ascii_lowercase, ascii_uppercase

from loanlens.codes import STANDARD_CODES
from loanlens.functions.duckdb_sql import matching_names_sql, nan_to_null_sql
from loanlens.quality.duckdb_sql import FAILED_CHECKS, LOAN_ROW_RESULTS
from loanlens.schemas import LOAN_ATTRIBUTES

ROW_VERDICTS = f"""
SELECT row_id, loan_id, CASE WHEN bool_or(failed) THEN 'QUARANTINED' ELSE 'CLEAN' END AS verdict,
       sum(failed::INT)::INT AS failure_count, {FAILED_CHECKS} AS failed_checks
FROM {LOAN_ROW_RESULTS} GROUP BY row_id, loan_id
"""

GOLDEN_RECORDS = f"""
SELECT loan_id,
       {", ".join(f"last({name} ORDER BY row_id) FILTER ({name} NOTNULL) AS {name}" for name in LOAN_ATTRIBUTES)},
       count(*) AS copy_count,
       {matching_names_sql({name: f"count(DISTINCT loans.{name}) > 1" for name in LOAN_ATTRIBUTES})} AS conflicting_columns
FROM {nan_to_null_sql("raw_loans")} loans WHERE loan_id NOTNULL GROUP BY loan_id
"""

_CODED_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS raw_value, {list(codes)} AS codes FROM raw_loans"
    for name, codes in STANDARD_CODES.items()
)
CODE_REPAIRS = f"""
SELECT column_name, raw_value, CASE WHEN list_contains(codes, tidied) THEN tidied END AS repaired_value,
       count(*) AS row_count
FROM (
    SELECT *, translate(trim(raw_value, ' ' || chr(9) || chr(160)), '{ascii_lowercase}', '{ascii_uppercase}') AS tidied
    FROM ({_CODED_VALUES}) WHERE NOT list_contains(codes, raw_value)
) GROUP BY ALL
"""
