"""DuckDB reference SQL used to test the exact profiling queries."""

from loanlens.functions.duckdb_sql import RATING_SCALE, day, nan_to_null_sql
from loanlens.schemas import LOAN_COLUMNS, NUMERIC_LOAN_COLUMNS


def _column_profile_sql(name: str) -> str:
    common = f"""'{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count"""
    if name in NUMERIC_LOAN_COLUMNS:
        return f"""SELECT {common}, min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value,
            stddev_samp({name}) AS stddev_value FROM loans"""
    top_value_sql = f"FROM loans WHERE {name} NOTNULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"""SELECT {common}, count(*) FILTER ({name} = '') AS empty_count, min(length({name}))::INT AS min_length,
        max(length({name}))::INT AS max_length, (SELECT {name} {top_value_sql}) AS top_value,
        (SELECT count(*) {top_value_sql}) AS top_count FROM loans"""


COLUMN_PROFILE = f"""
WITH loans AS {nan_to_null_sql("raw_loans")}
{" UNION ALL BY NAME ".join(map(_column_profile_sql, LOAN_COLUMNS))}
"""

FORMAT_VIOLATIONS = f"""
SELECT column_name,
       regexp_replace(regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
           AS shape,
       count(*) AS row_count, min(text) AS example
FROM raw_loans UNPIVOT (text FOR column_name IN (loan_id, customer_id, origination_date, maturity_date, loaded_at))
WHERE NOT CASE column_name
    WHEN 'loan_id' THEN regexp_full_match(text, '[0-9A-F]{{8}}-[0-9A-F]{{3}}')
    WHEN 'customer_id' THEN regexp_full_match(text, 'CUST[0-9]+')
    WHEN 'loaded_at' THEN {day("text[:10]")} NOTNULL
        AND regexp_full_match(text[11:], ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    ELSE {day("text")} NOTNULL END
GROUP BY ALL
"""

AMOUNT_OUTLIERS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loan_type ORDER BY loan_amount) AS place,
           count(*) OVER (PARTITION BY loan_type) AS n
    FROM {nan_to_null_sql("raw_loans")} WHERE loan_amount > 0
), quartiles AS (
    SELECT *, max(CASE WHEN place = ceil(n / 4) THEN loan_amount END) OVER (PARTITION BY loan_type) AS q1,
           max(CASE WHEN place = ceil(3 * n / 4) THEN loan_amount END) OVER (PARTITION BY loan_type) AS q3
    FROM ranked
)
SELECT row_id, loan_id, loan_type, loan_amount, q1 / pow(q3 / q1, 1.5) AS lower_limit,
       q3 * pow(q3 / q1, 1.5) AS upper_limit, CASE WHEN loan_amount < q1 THEN 'LOW' ELSE 'HIGH' END AS side
FROM quartiles WHERE loan_amount NOT BETWEEN lower_limit AND upper_limit
"""

SCORE_BANDS = f"""
WITH RECURSIVE scores AS (
    SELECT risk_rating, pd_score FROM raw_loans WHERE list_contains({RATING_SCALE}, risk_rating) AND NOT isnan(pd_score)
), kept AS (
    SELECT risk_rating, pd_score, 0 AS step FROM scores
    UNION ALL
    SELECT risk_rating, pd_score, step + 1 FROM (
        SELECT *, abs(pd_score - avg(pd_score) OVER rating) > 3 * stddev_pop(pd_score) OVER rating
                  AND min(pd_score) OVER rating < max(pd_score) OVER rating AS is_extreme
        FROM kept WINDOW rating AS (PARTITION BY risk_rating)
    ) QUALIFY bool_or(is_extreme) OVER (PARTITION BY risk_rating) AND NOT is_extreme
)
SELECT risk_rating, max(count(*)) OVER (PARTITION BY risk_rating) AS score_count, count(*) AS kept_count,
       avg(pd_score) AS mean_pd, avg(pd_score) - 3 * stddev_pop(pd_score) AS lower_limit,
       avg(pd_score) + 3 * stddev_pop(pd_score) AS upper_limit
FROM kept GROUP BY risk_rating, step QUALIFY step = max(step) OVER (PARTITION BY risk_rating)
"""

FREQUENT_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_count, (SELECT count(*) FROM raw_loans) AS total_rows
FROM raw_loans UNPIVOT (key_value FOR column_name IN (loan_id, customer_id))
GROUP BY column_name, key_value HAVING 200 * count(*) >= (SELECT count(*) FROM raw_loans)
"""
