"""DuckDB reference queries that define the expected output of the portfolio queries in tests."""

from loanlens.functions.duckdb_sql import (
    day,
    exact_mean_sql,
    exact_sum_sql,
    rounded_ratio_sql,
    scaled_integer_sql,
    nan_to_null_sql,
)

_LOANS = nan_to_null_sql("raw_loans")
_ACTIVE_LOANS = f"(SELECT * FROM {_LOANS} WHERE status = 'ACTIVE')"
_LOSS_UNITS = f"{scaled_integer_sql('pd_score')} * {scaled_integer_sql('lgd_score', 6)} * {scaled_integer_sql('exposure_at_default', 4)}"


def sector_exposure_sql(loans_sql: str) -> str:
    """Build the SQL for the sector concentration view over a loans subquery."""
    return f"""
SELECT sector, region, count(*) AS loan_count,
       {exact_sum_sql("loan_amount", 2)} AS total_exposure,
       {exact_mean_sql("pd_score", 4)} AS avg_pd,
       CASE WHEN sum({scaled_integer_sql("loan_amount")}) > {scaled_integer_sql("5000000")} THEN 'HIGH'
            WHEN sum({scaled_integer_sql("loan_amount")}) > {scaled_integer_sql("1000000")} THEN 'MEDIUM'
            ELSE 'LOW' END AS concentration_tier
FROM {loans_sql} WHERE status = 'ACTIVE' GROUP BY sector, region
"""


SECTOR_EXPOSURE = sector_exposure_sql(_LOANS)

RISK_TIER_SUMMARY = f"""
SELECT risk_rating, count(*) AS loan_count,
       {exact_sum_sql("loan_amount", 2)} AS total_exposure,
       {exact_mean_sql("pd_score", 4)} AS avg_pd,
       {exact_mean_sql("lgd_score", 4)} AS avg_lgd,
       {rounded_ratio_sql("sum(loss)", f"(count(loss) * {10**18}::HUGEINT)", 2)} AS avg_expected_loss
FROM (SELECT *, {_LOSS_UNITS} AS loss FROM {_ACTIVE_LOANS})
GROUP BY risk_rating ORDER BY avg_pd DESC NULLS LAST
"""

DAILY_PORTFOLIO = f"""
SELECT {day("origination_date")} AS snapshot_date, count(*) AS new_loans,
       {exact_sum_sql("loan_amount", 2)} AS new_volume,
       {exact_mean_sql("pd_score", 4)} AS avg_pd,
       count(*) FILTER (status = 'DEFAULTED') AS defaults
FROM {_LOANS} GROUP BY snapshot_date ORDER BY snapshot_date NULLS FIRST
"""

RECENT_PORTFOLIO = (
    f"SELECT * FROM ({DAILY_PORTFOLIO}) ORDER BY snapshot_date DESC NULLS LAST LIMIT 10"
)

EXPECTED_LOSS_CUBE = f"""
SELECT ['region,sector,risk_rating', 'region,sector', 'region,risk_rating', 'region',
        'sector,risk_rating', 'sector', 'risk_rating', 'total'][grouping(region, sector, risk_rating) + 1]
           AS grouped_by,
       region, sector, risk_rating, count(*) AS loan_count, count(DISTINCT customer_id) AS customer_count,
       sum(loan_amount) AS total_exposure, sum(pd_score * lgd_score * exposure_at_default) AS expected_loss
FROM {_ACTIVE_LOANS} GROUP BY CUBE (region, sector, risk_rating) HAVING count(*) > 0
"""

BORROWER_CONCENTRATION = f"""
WITH exposures AS (
    SELECT region, customer_id, count(*) AS loan_count, {exact_sum_sql("loan_amount", 2)} AS exposure
    FROM {_ACTIVE_LOANS} WHERE customer_id NOTNULL AND loan_amount > 0 GROUP BY region, customer_id
), shares AS (
    SELECT *, exposure / nullif(sum(exposure) OVER (PARTITION BY region), 0) AS exposure_share FROM exposures
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY exposure DESC, customer_id))::INT AS exposure_rank,
       customer_id, loan_count, exposure, exposure_share,
       sum(exposure_share * exposure_share) OVER (PARTITION BY region) AS region_hhi
FROM shares QUALIFY exposure_rank <= 10
"""

USD_LOAN_AMOUNTS = f"""
WITH loans AS (SELECT *, {day("origination_date")} AS made_on FROM {_LOANS}),
rated AS (
    SELECT row_id, loans.currency, loan_amount, rate_date,
           CASE WHEN loans.currency = 'USD' THEN 1 ELSE fx.usd_per_unit END AS usd_per_unit
    FROM loans LEFT JOIN (
        SELECT * FROM fx_rates WHERE usd_per_unit > 0 AND NOT isnan(usd_per_unit) AND currency != 'USD'
    ) fx ON fx.currency = loans.currency AND rate_date <= made_on
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY rate_date DESC, published_at DESC, fx.usd_per_unit DESC) = 1
)
SELECT *, loan_amount * usd_per_unit AS amount_usd FROM rated
"""

STRESSED_LOSSES = f"""
WITH priced AS (
    SELECT sector, pd_score, lgd_score,
           CASE WHEN pd_score BETWEEN 0 AND 1 AND lgd_score BETWEEN 0 AND 1 AND exposure_at_default >= 0
                THEN exposure_at_default * usd_per_unit END AS exposure,
           unnest(['baseline', 'adverse', 'severe']) AS scenario, unnest([1, 2, 4]) AS pd_factor,
           unnest([0, 0.05, 0.15]::DOUBLE[]) AS lgd_shift
    FROM {_ACTIVE_LOANS} JOIN ({USD_LOAN_AMOUNTS}) USING (row_id)
)
SELECT sector, scenario, count(*) AS loan_count, count(*) - count(exposure) AS unpriced_loans,
       sum(exposure) AS exposure_usd,
       sum(least(pd_score * pd_factor, 1) * least(lgd_score + lgd_shift, 1) * exposure) AS expected_loss_usd,
       expected_loss_usd / nullif(exposure_usd, 0) AS loss_rate
FROM priced GROUP BY sector, scenario
"""

ROLLING_ORIGINATION = f"""
WITH loans AS (SELECT *, {day("origination_date")} AS made_on FROM {_LOANS} WHERE made_on NOTNULL),
calendar AS (
    SELECT region, unnest(generate_series(min(made_on), max(made_on), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM loans GROUP BY region
),
counted AS (SELECT *, made_on + unnest(range(30))::INT AS counts_on FROM loans)
SELECT calendar.region, snapshot_date, count(*) FILTER (made_on = snapshot_date) AS new_loans,
       count(row_id) AS loans_30d, coalesce(sum(loan_amount), 0) AS volume_30d, avg(pd_score) AS avg_pd_30d,
       count(*) FILTER (status = 'DEFAULTED') AS defaults_30d
FROM calendar LEFT JOIN counted ON counted.region IS NOT DISTINCT FROM calendar.region AND counts_on = snapshot_date
GROUP BY calendar.region, snapshot_date
"""

PORTFOLIO_RUNOFF = f"""
WITH loans AS (
    SELECT loan_type, loan_amount, {day("origination_date")} AS made_on, {day("maturity_date")} AS due_on
    FROM {_ACTIVE_LOANS} WHERE made_on NOTNULL AND due_on NOTNULL
), by_month AS (
    SELECT *, last_day(DATE '2025-06-01' + to_months(unnest(range(121))::INT)) AS month_end FROM loans
), marked AS (
    SELECT *, made_on <= month_end AND due_on > month_end AS outstanding,
           CASE WHEN outstanding THEN coalesce(loan_amount, 0) ELSE 0 END AS amount
    FROM by_month
)
SELECT loan_type, month_end, count(*) FILTER (outstanding) AS loan_count,
       {exact_sum_sql("amount", 2)} AS outstanding_amount
FROM marked GROUP BY loan_type, month_end
"""
