"""DuckDB SQL reference implementations of the snapshot queries, used by the tests."""

from loanlens.functions.duckdb_sql import RATING_SCALE, day, nan_to_null_sql
from loanlens.quality.duckdb_sql import row_results_sql
from loanlens.schemas import LOAN_ATTRIBUTES

_WITH_PANEL = f"""
WITH RECURSIVE calendar AS (
    SELECT as_of_date, row_number() OVER (ORDER BY as_of_date) AS n,
           lag(as_of_date) OVER (ORDER BY as_of_date) AS previous_date, count(*) AS size
    FROM loan_snapshots GROUP BY as_of_date
), archive AS (
    SELECT * FROM {nan_to_null_sql("loan_snapshots")} JOIN calendar USING (as_of_date)
), panel AS (
    SELECT *, CASE WHEN status IN ('DEFAULTED', 'REPAID') THEN status
                   WHEN list_contains({RATING_SCALE}, risk_rating) THEN risk_rating END AS state
    FROM archive WHERE loan_id NOTNULL QUALIFY row_id = min(row_id) OVER (PARTITION BY as_of_date, loan_id)
)"""

_WITH_TRANSITIONS = f"""{_WITH_PANEL}, moves AS (
    SELECT a.state AS from_state, b.state AS to_state, count(*) AS move_count,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS probability
    FROM panel a JOIN panel b ON b.loan_id = a.loan_id AND b.n = a.n + 1
    WHERE a.state NOTNULL AND b.state NOTNULL GROUP BY a.state, b.state
)"""

_ATTRIBUTES_DIFFER = " OR ".join(
    f"a.{name} IS DISTINCT FROM b.{name}" for name in LOAN_ATTRIBUTES
)
BOOK_MOVEMENTS = f"""{_WITH_PANEL}, pairs AS (
    SELECT coalesce(b.n, a.n + 1) AS n, a.loan_amount AS opening, b.loan_amount AS closing,
           CASE WHEN a.n ISNULL THEN 'added' WHEN b.n ISNULL THEN 'removed' WHEN {_ATTRIBUTES_DIFFER} THEN 'changed'
                ELSE 'same' END AS move
    FROM panel a FULL JOIN panel b ON b.loan_id = a.loan_id AND b.n = a.n + 1
)
SELECT as_of_date, previous_date, count(*) FILTER (move = 'added') AS added_loans,
       count(*) FILTER (move = 'removed') AS removed_loans, count(*) FILTER (move = 'changed') AS changed_loans,
       count(*) FILTER (move = 'same') AS unchanged_loans, coalesce(sum(opening), 0) AS opening_amount,
       coalesce(sum(closing) FILTER (move = 'added'), 0) AS added_amount,
       coalesce(sum(opening) FILTER (move = 'removed'), 0) AS removed_amount,
       coalesce(sum(closing), 0) AS closing_amount
FROM calendar LEFT JOIN pairs USING (n) WHERE n > 1 GROUP BY as_of_date, previous_date
"""

DISTRIBUTION_DRIFT = f"""{_WITH_PANEL}, shares AS (
    SELECT n, column_name, bin, greatest(count(*) / size, 1e-4) AS share
    FROM (
        SELECT n, size, risk_rating, status, sector, currency,
               CASE WHEN pd_score NOTNULL THEN len([
                   cut FOR cut IN [0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 1]::DOUBLE[] IF cut <= pd_score
               ])::TEXT END AS pd_score
        FROM archive
    ) UNPIVOT INCLUDE NULLS (bin FOR column_name IN (risk_rating, status, sector, currency, pd_score))
    GROUP BY n, size, column_name, bin
), pairs AS (
    SELECT coalesce(b.n, a.n + 1) AS n, coalesce(a.column_name, b.column_name) AS column_name,
           coalesce(b.share, 1e-4) AS p, coalesce(a.share, 1e-4) AS q
    FROM shares a FULL JOIN shares b
    ON b.n = a.n + 1 AND b.column_name = a.column_name AND b.bin IS NOT DISTINCT FROM a.bin
)
SELECT as_of_date, column_name, count(*) AS bin_count, sum((p - q) * ln(p / q)) AS psi
FROM calendar JOIN pairs USING (n) WHERE n > 1 GROUP BY as_of_date, column_name
"""

STALE_SCORES = f"""{_WITH_PANEL}, running AS (
    SELECT *, (lag(n) OVER in_time = n - 1 AND lag(pd_score) OVER in_time = pd_score) IS NOT TRUE AS starts
    FROM panel WHERE status IN ('ACTIVE', 'WATCHLIST') AND pd_score NOTNULL
    WINDOW in_time AS (PARTITION BY loan_id ORDER BY n)
)
SELECT loan_id, min(as_of_date) AS first_date, max(as_of_date) AS last_date, count(*) AS snapshot_count, pd_score,
       max(as_of_date) = (SELECT max(as_of_date) FROM calendar) AS is_current
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY loan_id ORDER BY n) AS spell FROM running)
GROUP BY loan_id, spell, pd_score HAVING count(*) >= 6
"""

DEFECT_TURNOVER = f"""{_WITH_PANEL}, verdicts AS (
    SELECT as_of_date, n, loan_id, check_name, column_name, coalesce(covered AND fails, false) AS fails
    FROM {row_results_sql("panel", unique_by=None, only_covered=False)} WHERE column_name != 'loan_id'
)
SELECT calendar.as_of_date, check_name, column_name, count(*) FILTER (fails AND failed ISNULL) AS arrived_failing,
       count(*) FILTER (fails AND NOT failed) AS newly_failing, count(*) FILTER (fails AND failed) AS still_failing,
       count(*) FILTER (failed AND NOT fails) AS fixed, count(*) FILTER (failed AND fails ISNULL) AS left_failing
FROM verdicts
FULL JOIN (SELECT n + 1 AS n, loan_id, check_name, column_name, fails AS failed FROM verdicts)
USING (n, loan_id, check_name, column_name)
JOIN calendar USING (n)
GROUP BY ALL
"""

MIGRATION_MATRIX = f"{_WITH_TRANSITIONS} SELECT * FROM moves"

CUMULATIVE_DEFAULT_CURVE = f"""{_WITH_TRANSITIONS}, chances AS (
    SELECT start, 0 AS months, start AS state, 1::DOUBLE AS chance FROM (SELECT unnest({RATING_SCALE}) AS start)
    UNION ALL
    SELECT start, months + 1, coalesce(to_state, state), sum(chance * coalesce(probability, 1))
    FROM chances LEFT JOIN (SELECT * FROM moves WHERE from_state NOT IN ('DEFAULTED', 'REPAID')) ON from_state = state
    WHERE months < 60 GROUP BY ALL
)
SELECT start AS risk_rating, months AS horizon_months,
       coalesce(sum(chance) FILTER (state = 'DEFAULTED'), 0) AS cumulative_pd
FROM chances WHERE months > 0 GROUP BY start, months
"""

VINTAGE_CURVES = f"""{_WITH_PANEL}, careers AS (
    SELECT date_trunc('quarter', first(made_on ORDER BY n) FILTER (made_on NOTNULL))::DATE AS vintage,
           min(n) AS seen, min(n) FILTER (status = 'DEFAULTED') AS defaulted
    FROM (SELECT *, {day("origination_date")} AS made_on FROM panel) GROUP BY loan_id
)
SELECT vintage, as_of_date, count(*) AS loans_seen, count(*) FILTER (defaulted <= n) AS loans_defaulted,
       loans_defaulted / loans_seen AS default_rate
FROM careers JOIN calendar ON seen <= n WHERE vintage NOTNULL GROUP BY vintage, as_of_date
"""

SCORE_BACKTEST = f"""{_WITH_PANEL}, cohort AS (
    SELECT unnest([risk_rating, 'ALL']) AS rating, pd_score,
           (loan_id IN (SELECT loan_id FROM panel WHERE n > 1 AND status = 'DEFAULTED'))::INT AS outcome
    FROM panel WHERE n = 1 AND status IN ('ACTIVE', 'WATCHLIST') AND state NOTNULL AND pd_score BETWEEN 0 AND 1
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY rating ORDER BY pd_score)
              + (count(*) OVER (PARTITION BY rating, pd_score) - 1) / 2 AS mean_rank
    FROM cohort
)
SELECT rating AS risk_rating, count(*) AS loan_count, sum(outcome)::BIGINT AS default_count, avg(pd_score) AS mean_pd,
       avg(outcome) AS observed_rate, avg(pow(pd_score - outcome, 2)) AS brier_score,
       (sum(mean_rank * outcome) - default_count * (default_count + 1) / 2)
           / nullif(default_count * (loan_count - default_count), 0) AS auc
FROM ranked GROUP BY rating
"""
