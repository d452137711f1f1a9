"""The standard portfolio summaries.

Loans are read as stored: duplicate rows, negative amounts and misspelled codes are all included, so the metrics
reflect what downstream systems would see. Amounts are summed across currencies without conversion.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_date
from loanlens.functions.numbers import (
    AMOUNT,
    EXPOSURE,
    LGD,
    PD,
    Total,
    exact_sum,
    nan_to_null,
)
from loanlens.session import get_shuffle_partitions

# Exposure thresholds above which a sector and region is classified as high or medium concentration.
HIGH_EXPOSURE_THRESHOLD = 5_000_000
MEDIUM_EXPOSURE_THRESHOLD = 1_000_000

_MEASURE_FACTORS = {
    "amount": (AMOUNT,),
    "pd": (PD,),
    "lgd": (LGD,),
    "loss": (PD, LGD, EXPOSURE),
}
_LOAN_AGGREGATES = {
    name: exact_sum(*factors) for name, factors in _MEASURE_FACTORS.items()
}
_SUBTOTAL_AGGREGATES = {name: Total.of_subtotals(name) for name in _MEASURE_FACTORS}
_AMOUNT, _PD, _LGD, _LOSS = map(Total.in_column, _MEASURE_FACTORS)


def filter_active_loans(loans: DataFrame) -> DataFrame:
    """Return the loans with status ACTIVE, replacing NaN with null."""
    return nan_to_null(loans.filter("status = 'ACTIVE'"))


def risk_tiers(loans: DataFrame) -> DataFrame:
    """Return the count, exposure, mean scores and mean expected loss of active loans per rating, riskiest first."""
    return _aggregate_risk_tiers(
        filter_active_loans(loans), F.count("*"), _LOAN_AGGREGATES
    )


def concentration_tier(
    exceeds: Callable[[int], Column],
    high: int = HIGH_EXPOSURE_THRESHOLD,
    medium: int = MEDIUM_EXPOSURE_THRESHOLD,
) -> Column:
    """Classify exposure as HIGH, MEDIUM or LOW using the threshold predicate ``exceeds``. Null exposure is LOW."""
    return (
        F.when(exceeds(high), "HIGH").when(exceeds(medium), "MEDIUM").otherwise("LOW")
    )


def sector_concentration(
    loans: DataFrame,
    high: int = HIGH_EXPOSURE_THRESHOLD,
    medium: int = MEDIUM_EXPOSURE_THRESHOLD,
) -> DataFrame:
    """Return active exposure per sector and region, with a concentration tier based on the unrounded sum."""
    return _aggregate_sector_concentration(
        filter_active_loans(loans), F.count("*"), _LOAN_AGGREGATES, high, medium
    )


def preaggregate_active_loans(loans: DataFrame) -> DataFrame:
    """Pre-aggregate active loans by rating, sector and region, for reuse by the risk tier and sector summaries."""
    subtotals = _subtotal_columns(_LOAN_AGGREGATES, *_MEASURE_FACTORS)
    return (
        filter_active_loans(loans)
        .groupBy("risk_rating", "sector", "region")
        .agg(F.count("*").alias("loans"), *subtotals)
    )


def risk_tiers_of_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`risk_tiers` from the output of :func:`preaggregate_active_loans`."""
    return _aggregate_risk_tiers(cells, F.sum("loans"), _SUBTOTAL_AGGREGATES)


def sector_concentration_of_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`sector_concentration` from the output of :func:`preaggregate_active_loans`."""
    return _aggregate_sector_concentration(
        cells,
        F.sum("loans"),
        _SUBTOTAL_AGGREGATES,
        HIGH_EXPOSURE_THRESHOLD,
        MEDIUM_EXPOSURE_THRESHOLD,
    )


def daily_originations(loans: DataFrame) -> DataFrame:
    """Aggregate loans of every status by origination date, oldest first. Unparseable dates are grouped under null."""
    return (
        nan_to_null(loans)
        .groupBy(parse_date("origination_date").alias("snapshot_date"))
        .agg(
            F.count("*").alias("new_loans"),
            F.expr("count_if(status = 'DEFAULTED') AS defaults"),
            *_subtotal_columns(_LOAN_AGGREGATES, "amount", "pd"),
        )
        .withColumns({"new_volume": _AMOUNT.rounded(2), "avg_pd": _PD.mean(4)})
        .select("snapshot_date", "new_loans", "new_volume", "avg_pd", "defaults")
        .orderBy("snapshot_date")
    )


def get_latest_days(daily_summary: DataFrame, num_days: int = 10) -> DataFrame:
    """Return the most recent rows of :func:`daily_originations`, newest first, with the null date last."""
    return daily_summary.orderBy(F.desc("snapshot_date")).limit(num_days)


def build_loss_cube(
    loans: DataFrame, dimensions: Sequence[str] = ("region", "sector", "risk_rating")
) -> DataFrame:
    """Build a cube of active exposure, expected loss and customer count; ``grouped_by`` names each grouping set.

    To limit skew, loans are pre-aggregated to one row per customer and combination of ``dimensions`` values. They are
    then repartitioned by customer and rolled up within each partition, so only subtotals are shuffled afterwards.
    """
    per_customer = (
        filter_active_loans(loans)
        .groupBy(*dimensions, "customer_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("loan_amount").alias("total_exposure"),
            F.expr("sum(pd_score * lgd_score * exposure_at_default) AS expected_loss"),
        )
    )
    # Each task holds state for both the partial and final aggregation, so double the partitions to halve its rows.
    repartitioned = per_customer.repartition(
        2 * get_shuffle_partitions(loans.sparkSession), "customer_id"
    )

    # Encode grouping sets as a bitmask. Spark's cube() would lose the partitioning and shuffle every expanded row.
    expanded = repartitioned.withColumn(
        "subset", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    in_grouping_set = {
        name: F.bit_get("subset", F.lit(bit)) == 1
        for bit, name in enumerate(dimensions)
    }
    group_cols = [
        F.when(in_grouping_set[name], F.col(name)).alias(name) for name in dimensions
    ]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("loan_count", "total_exposure", "expected_loss")
    ]
    rolled_up = expanded.groupBy(
        "subset", *group_cols, F.col("customer_id").alias("customer")
    ).agg(*sum_exprs)

    grouping_label = F.concat_ws(
        ",", *(F.when(in_grouping_set[name], name) for name in dimensions)
    )
    cube = rolled_up.groupBy("subset", *dimensions).agg(
        F.when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        F.count("customer").alias("customer_count"),
        *sum_exprs,
    )
    return cube.select(
        "grouped_by",
        *dimensions,
        "loan_count",
        "customer_count",
        "total_exposure",
        "expected_loss",
    )


def _subtotal_columns(aggregates: Mapping[str, Total], *names: str) -> list[Column]:
    return [aggregates[name].subtotal().alias(name) for name in names]


def _aggregate_risk_tiers(
    df: DataFrame, count_expr: Column, aggregates: Mapping[str, Total]
) -> DataFrame:
    totals = df.groupBy("risk_rating").agg(
        count_expr.alias("loan_count"),
        *_subtotal_columns(aggregates, *_MEASURE_FACTORS),
    )
    return totals.select(
        "risk_rating",
        "loan_count",
        _AMOUNT.rounded(2).alias("total_exposure"),
        _PD.mean(4).alias("avg_pd"),
        _LGD.mean(4).alias("avg_lgd"),
        _LOSS.mean(2).alias("avg_expected_loss"),
    ).orderBy(F.desc("avg_pd"), "risk_rating")


def _aggregate_sector_concentration(
    df: DataFrame,
    count_expr: Column,
    aggregates: Mapping[str, Total],
    high: int,
    medium: int,
) -> DataFrame:
    totals = df.groupBy("sector", "region").agg(
        count_expr.alias("loan_count"), *_subtotal_columns(aggregates, "amount", "pd")
    )
    return totals.select(
        "sector",
        "region",
        "loan_count",
        _AMOUNT.rounded(2).alias("total_exposure"),
        _PD.mean(4).alias("avg_pd"),
        concentration_tier(_AMOUNT.exceeds, high, medium).alias("concentration_tier"),
    )
