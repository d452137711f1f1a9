"""Portfolio time series: rolling originations and projected runoff.

Both jobs aggregate loans to one row per segment and day (or month) before applying any window function. Window
partition size is therefore bounded by the date range, regardless of the number of loans in a segment.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import month_index, parse_date
from loanlens.functions.numbers import AMOUNT, Total, exact_sum, nan_to_null


def compute_rolling_originations(loans: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily origination counts and rolling metrics over the last ``days`` days for each region.

    Missing dates between a region's first and last origination are filled in. Unparseable dates are excluded.
    """
    daily = (
        nan_to_null(loans)
        .groupBy("region", parse_date("origination_date").alias("day"))
        .agg(
            F.struct(
                F.count("*").alias("loans"),
                F.sum("loan_amount").alias("volume"),
                F.sum("pd_score").alias("pd_sum"),
                F.count("pd_score").alias("pd_count"),
                F.expr("count_if(status = 'DEFAULTED')").alias("defaults"),
            ).alias("made")
        )
        .filter("day IS NOT NULL")
    )
    next_day = F.lead("day").over(Window.partitionBy("region").orderBy("day"))
    gap_filled = (
        daily.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("snapshot_date", F.explode(F.sequence("day", "until")))
        .withColumn("made", F.expr("IF(snapshot_date = day, made, NULL)"))
    )
    rolling_window = (
        Window.partitionBy("region").orderBy("snapshot_date").rowsBetween(1 - days, 0)
    )
    loans_sum, volume, pd_sum, pd_count, defaults = (
        F.sum(f"made.{name}").over(rolling_window)
        for name in ("loans", "volume", "pd_sum", "pd_count", "defaults")
    )
    return gap_filled.select(
        "region",
        "snapshot_date",
        F.zeroifnull("made.loans").alias("new_loans"),
        F.zeroifnull(loans_sum).alias(f"loans_{days}d"),
        F.zeroifnull(volume).alias(f"volume_{days}d"),
        F.try_divide(pd_sum, pd_count).alias(f"avg_pd_{days}d"),
        F.zeroifnull(defaults).alias(f"defaults_{days}d"),
    )


def compute_runoff(loans: DataFrame, start: date, months: int = 120) -> DataFrame:
    """Project outstanding active loans per product at month-end, for ``start``'s month and the next ``months``.

    A loan is outstanding in full from origination until the day before maturity. Loans that span the same
    month-ends are pre-aggregated, so only the distinct intervals are exploded into months.
    """
    first_month = month_index(F.lit(start))
    active_loans = nan_to_null(loans.filter("status = 'ACTIVE'")).select(
        "loan_type",
        "loan_amount",
        (month_index(parse_date("origination_date")) - first_month).alias("opens"),
        (month_index(parse_date("maturity_date")) - first_month).alias("closes"),
    )
    clamped_offsets = [
        F.expr(
            f"IF({name} < 0, 0, IF({name} > {months}, {months + 1}, {name})) AS {name}"
        )
        for name in ("opens", "closes")
    ]
    # Drop unparseable dates via the non-null count. A date filter would be pushed down to the scan and reparse them.
    intervals = (
        active_loans.groupBy("loan_type", *clamped_offsets)
        .agg(
            F.expr("count(opens, closes) AS loans"),
            exact_sum(AMOUNT).subtotal().alias("amount"),
        )
        .filter("loans > 0")
    )
    by_month = intervals.withColumn(
        "month", F.explode(F.sequence(F.lit(0), F.lit(months)))
    ).withColumns(
        {
            name: F.expr(f"IF(opens <= month AND month < closes, {name}, NULL)")
            for name in ("loans", "amount")
        }
    )
    return by_month.groupBy(
        "loan_type", F.last_day(F.add_months(F.lit(start), "month")).alias("month_end")
    ).agg(
        F.zeroifnull(F.sum("loans")).alias("loan_count"),
        F.zeroifnull(Total.of_subtotals("amount").rounded(2)).alias(
            "outstanding_amount"
        ),
    )
