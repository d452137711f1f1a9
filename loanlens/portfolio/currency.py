"""Convert loan amounts to USD at historical exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import month_index, parse_date
from loanlens.functions.numbers import nan_to_null
from loanlens.operators.groups import last_per_key
from loanlens.operators.lookup import lookup


def with_usd_amounts(loans: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``usd_per_unit`` and ``amount_usd`` using the rate effective on the origination date.

    USD loans get a rate of 1 and a null rate date. Other loans get nulls if their date cannot be parsed or no
    rate exists on or before it. The as-of join is implemented as an equi-join on currency and month, so each
    loan is compared with only that month's few rates.
    """
    valid_rates = nan_to_null(fx_rates).filter("usd_per_unit > 0 AND currency != 'USD'")
    last_month = valid_rates.agg(F.max(month_index(F.col("rate_date")))).first()[0] or 0

    dated_loans = nan_to_null(loans).withColumn("_day", parse_date("origination_date"))
    # Cap the join key at the last month with rates so that later loans match the latest rate.
    dated_loans = dated_loans.withColumn(
        "_month", F.least(month_index(F.col("_day")), F.lit(last_month))
    )
    is_effective = F.expr(
        "rate_date <= _day AND (_replaced_on IS NULL OR _day < _replaced_on)"
    )
    joined = lookup(
        dated_loans,
        _explode_rates_by_month(valid_rates, last_month),
        ["currency", "_month"],
        where=is_effective,
    )

    rate = F.expr("IF(currency = 'USD', 1D, usd_per_unit)")
    return joined.select(
        *loans.columns,
        "rate_date",
        rate.alias("usd_per_unit"),
        (F.col("loan_amount") * rate).alias("amount_usd")
    )


def _explode_rates_by_month(rates: DataFrame, last_month: int) -> DataFrame:
    """Keep the latest version of each rate and explode it into one row per month in which it is effective."""
    latest_rates = last_per_key(
        rates, ["currency", "rate_date"], ["published_at", "usd_per_unit"]
    )
    # After deduplication, each currency's window partition has at most one row per calendar day.
    rate_periods = latest_rates.withColumn(
        "_replaced_on",
        F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date")),
    )
    end_month = F.coalesce(month_index(F.col("_replaced_on")), F.lit(last_month))
    month = F.explode(F.sequence(month_index(F.col("rate_date")), end_month))
    return rate_periods.select(
        "currency", month.alias("_month"), "rate_date", "_replaced_on", "usd_per_unit"
    )
