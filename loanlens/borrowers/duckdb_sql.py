"""DuckDB reference SQL for testing the customer master queries."""

from string import ascii_lowercase, ascii_uppercase

from loanlens.functions.duckdb_sql import exact_sum_sql, nan_to_null_sql

CUSTOMER_FINDINGS = """
SELECT row_id, loan_id, loans.customer_id,
       CASE WHEN loans.customer_id ISNULL THEN 'NO_CUSTOMER_ID' WHEN master.customer_id ISNULL THEN 'UNKNOWN_CUSTOMER'
            WHEN loans.sector != master.sector THEN 'SECTOR_MISMATCH' END AS finding,
       loans.sector AS loan_sector, master.sector AS borrower_sector
FROM raw_loans loans LEFT JOIN borrowers master ON master.customer_id = loans.customer_id WHERE finding NOTNULL
"""

GROUP_EXPOSURE = f"""
WITH RECURSIVE owned AS (
    SELECT customer_id, parent_customer_id AS owner FROM borrowers
    WHERE parent_customer_id IN (SELECT customer_id FROM borrowers)
), above AS (
    SELECT * FROM owned
    UNION
    SELECT above.customer_id, owned.owner FROM above JOIN owned ON owned.customer_id = above.owner
), tops AS (
    SELECT customer_id,
           min(owner) FILTER (owner IN (SELECT owner FROM above WHERE owner = customer_id)) AS on_loop,
           min(owner) FILTER (owner NOT IN (SELECT customer_id FROM owned)) AS top_owner
    FROM above GROUP BY customer_id
)
SELECT coalesce(on_loop, top_owner, customer_id) AS group_id, on_loop NOTNULL AS has_loop,
       count(DISTINCT customer_id) AS member_count, count(row_id) AS loan_count,
       coalesce({exact_sum_sql("loan_amount", 2)}, 0) AS total_exposure
FROM borrowers LEFT JOIN tops USING (customer_id)
LEFT JOIN (SELECT * FROM {nan_to_null_sql("raw_loans")} WHERE status = 'ACTIVE') USING (customer_id)
GROUP BY group_id, has_loop
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE marks AS (
    SELECT customer_id, kind, translate(replace(text, ' ', ''), '{ascii_lowercase}', '{ascii_uppercase}') AS mark
    FROM borrowers UNPIVOT (text FOR kind IN (legal_name, registration_no)) WHERE mark != ''
), links AS (
    SELECT a.customer_id, b.customer_id AS other FROM marks a JOIN marks b USING (kind, mark)
    WHERE a.customer_id != b.customer_id
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.customer_id, links.other FROM reached JOIN links ON links.customer_id = reached.other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
"""
