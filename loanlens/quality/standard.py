"""The standard data quality suite for a loan table: eight rules that expand to 18 checks."""

from loanlens.codes import CURRENCIES, RATINGS
from loanlens.quality.checks import (
    Check,
    in_range,
    in_set,
    date_after,
    not_null,
    unique,
)

# Columns required for a loan to be used in risk reporting.
CRITICAL_COLUMNS = (
    "loan_id",
    "customer_id",
    "loan_amount",
    "risk_rating",
    "pd_score",
    "lgd_score",
    "exposure_at_default",
    "origination_date",
    "status",
)
MONEY_COLUMNS = ("loan_amount", "exposure_at_default")
SCORE_COLUMNS = ("pd_score", "lgd_score")

# A defaulted loan with a PD below this threshold most likely has a stale score.
MIN_DEFAULTED_PD = 0.05

# Check names and detail messages are written to the history table, and dashboards match on them.
NULL_CHECKS = tuple(
    not_null(
        "NULL_COMPLETENESS",
        column,
        skip_if_absent=True,
        failed_text="{n} null values found",
        passed_text="No nulls detected",
    )
    for column in CRITICAL_COLUMNS
)
NEGATIVE_CHECKS = tuple(
    in_range(
        "NEGATIVE_VALUE",
        column,
        low=0,
        skip_if_absent=True,
        failed_text="{n} negative amounts detected",
        passed_text="All values positive",
    )
    for column in MONEY_COLUMNS
)
RANGE_CHECKS = tuple(
    in_range(
        "RANGE_VALIDATION",
        column,
        low=0,
        high=1,
        skip_if_absent=True,
        failed_text="{n} out-of-range scores [0,1]",
        passed_text="All scores in range",
    )
    for column in SCORE_COLUMNS
)
DUPLICATE_CHECK = unique(
    "DUPLICATE_ID",
    "loan_id",
    failed_text="{n} duplicate loan_ids",
    passed_text="All IDs unique",
)
RATING_CHECK = in_set(
    "REFERENTIAL_INTEGRITY",
    "risk_rating",
    RATINGS,
    failed_text="{n} unknown risk ratings: {values}",
    passed_text="All risk ratings valid",
)
DATE_CHECK = date_after(
    "DATE_LOGIC",
    "maturity_date",
    earlier="origination_date",
    failed_text="{n} records where maturity <= origination",
    passed_text="All date pairs valid",
)
DEFAULT_PD_CHECK = in_range(
    "CROSS_FIELD_DEFAULT_PD",
    "pd_score",
    low=MIN_DEFAULTED_PD,
    scope="status = 'DEFAULTED'",
    also_reads=("status",),
    skip_if_unused=True,
    failed_text="{n} defaulted loans with PD < 0.05 (possible stale scores)",
    passed_text="Default/PD cross-field logic passes",
)
CURRENCY_CHECK = in_set(
    "CURRENCY_WHITELIST",
    "currency",
    CURRENCIES,
    failed_text="{n} unapproved currencies: {values}",
    passed_text="All currencies approved",
)

STANDARD_CHECKS: tuple[Check, ...] = (
    *NULL_CHECKS,
    *NEGATIVE_CHECKS,
    *RANGE_CHECKS,
    DUPLICATE_CHECK,
    RATING_CHECK,
    DATE_CHECK,
    DEFAULT_PD_CHECK,
    CURRENCY_CHECK,
)

# These checks evaluate each row independently, so they also work on samples and change feeds.
SINGLE_ROW_CHECKS = tuple(check for check in STANDARD_CHECKS if not check.is_uniqueness)
