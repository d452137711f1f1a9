"""Portfolio queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.portfolio.concentration import get_top_borrowers
from loanlens.portfolio.currency import with_usd_amounts
from loanlens.portfolio.stress import run_stress_test
from loanlens.portfolio.summaries import (
    daily_originations,
    get_latest_days,
    build_loss_cube,
    risk_tiers,
    sector_concentration,
)
from loanlens.portfolio.timeline import compute_rolling_originations, compute_runoff
from loanlens.sources.tables import read_table


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active loans by risk rating: count, exposure, mean scores and mean expected loss."""
    return risk_tiers(read_table(spark, data_dir, "raw_loans"))


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active exposure and concentration tier for each sector and region."""
    return sector_concentration(read_table(spark, data_dir, "raw_loans"))


def daily_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, volume, mean default probability and default count per origination date."""
    return daily_originations(read_table(spark, data_dir, "raw_loans"))


def recent_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics for the ten most recent origination dates."""
    return get_latest_days(daily_portfolio(spark, data_dir))


def expected_loss_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active exposure, expected loss and customers by region, sector and rating, with all subtotals."""
    return build_loss_cube(read_table(spark, data_dir, "raw_loans"))


def borrower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's ten largest borrowers and its concentration index (HHI)."""
    return get_top_borrowers(read_table(spark, data_dir, "raw_loans"))


def usd_loan_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each loan amount to USD at the exchange rate effective on its origination date."""
    loans = read_table(spark, data_dir, "raw_loans").select(
        "row_id", "currency", "loan_amount", "origination_date"
    )
    return with_usd_amounts(loans, read_table(spark, data_dir, "fx_rates")).drop(
        "origination_date"
    )


def stressed_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's expected loss in USD under the baseline, adverse and severe scenarios."""
    return run_stress_test(
        read_table(spark, data_dir, "raw_loans"),
        read_table(spark, data_dir, "fx_rates"),
    )


def rolling_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day origination totals for each region and calendar day."""
    return compute_rolling_originations(read_table(spark, data_dir, "raw_loans"))


def portfolio_runoff(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 30)
) -> DataFrame:
    """Project the active loans still outstanding per loan type at each month-end for ten years from ``start``."""
    return compute_runoff(read_table(spark, data_dir, "raw_loans"), start)
