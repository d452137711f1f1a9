"""DuckDB reference SQL for testing the CSV extract queries."""

from loanlens.functions.duckdb_sql import grade_sql, matching_names_sql, nan_to_null_sql
from loanlens.schemas import LOAN_ATTRIBUTES, LOAN_COLUMNS, NUMERIC_LOAN_COLUMNS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _cast_field_sql(name: str) -> str:
    value = (
        f"try_cast({_field_sql(name)} AS DOUBLE)"
        if name in NUMERIC_LOAN_COLUMNS
        else _field_sql(name)
    )
    return f"CASE WHEN reject_reason ISNULL THEN {value} END AS {name}"


def _mismatch_sql(name: str) -> str:
    stored_value = (
        f"stored.{name}"
        if name in NUMERIC_LOAN_COLUMNS
        else f"nullif(stored.{name}, '')"
    )
    return f"row_id NOTNULL AND list_contains(names, '{name}') AND source.{name} IS DISTINCT FROM {stored_value}"


_INVALID_NUMBER_CONDITION = " OR ".join(
    f"NOT regexp_full_match({_field_sql(name)}, '-?[0-9]+([.][0-9]+)?')"
    for name in NUMERIC_LOAN_COLUMNS
)
_PARSED_CTE = f"""
WITH split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN line_text != '' AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
           ] END AS fields
    FROM loan_extracts
), headers AS (
    SELECT file_name, fields AS names FROM split WHERE is_header
), reasons AS (
    SELECT *, CASE WHEN (len(fields) = len(names)) IS NOT TRUE THEN 'BAD_SHAPE'
                   WHEN {_INVALID_NUMBER_CONDITION} THEN 'BAD_NUMBER' END AS reject_reason
    FROM split JOIN headers USING (file_name) WHERE NOT is_header
), parsed AS (
    SELECT file_name, line_no, reject_reason, {", ".join(map(_cast_field_sql, LOAN_COLUMNS))} FROM reasons
)"""

PARSED_LINES = f"{_PARSED_CTE} SELECT * FROM parsed"

FILE_AUDIT = f"""{_PARSED_CTE}, counts AS (
    SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (reject_reason = 'BAD_SHAPE') AS bad_shape_lines,
           count(*) FILTER (reject_reason = 'BAD_NUMBER') AS bad_number_lines,
           list_sort(list_distinct(coalesce(any_value(names), []))) AS found, {sorted(LOAN_COLUMNS)} AS declared
    FROM headers LEFT JOIN parsed USING (file_name) GROUP BY file_name
)
SELECT file_name,
       coalesce(array_to_string([c FOR c IN declared IF NOT list_contains(found, c)], ','), '') AS missing_columns,
       coalesce(array_to_string([c FOR c IN found IF NOT list_contains(declared, c)], ','), '') AS unknown_columns,
       data_lines, bad_shape_lines, bad_number_lines,
       {grade_sql("(bad_shape_lines + bad_number_lines) / greatest(data_lines, 1)")} AS status
FROM counts
"""

RECONCILIATION = f"""{_PARSED_CTE}, source AS (
    SELECT * FROM parsed JOIN headers USING (file_name) WHERE loan_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY file_name, line_no) = 1
), stored AS (
    SELECT * FROM {nan_to_null_sql("raw_loans")} QUALIFY row_id = min(row_id) OVER (PARTITION BY loan_id)
), compared AS (
    SELECT loan_id, file_name, row_id, source.loan_amount AS source_amount, stored.loan_amount AS stored_amount,
           {matching_names_sql({name: _mismatch_sql(name) for name in LOAN_ATTRIBUTES})} AS differing_columns
    FROM source LEFT JOIN stored USING (loan_id)
)
SELECT loan_id, file_name,
       CASE WHEN row_id ISNULL THEN 'MISSING' WHEN differing_columns = '' THEN 'MATCH' ELSE 'DIFFERENT' END AS outcome,
       differing_columns, source_amount, stored_amount
FROM compared
"""
