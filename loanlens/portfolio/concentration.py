"""Single-name concentration: the share of each region's exposure held by its largest borrowers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import AMOUNT, exact_sum
from loanlens.operators.groups import top_k_per_key
from loanlens.portfolio.summaries import filter_active_loans
from loanlens.sources.scratch import checkpoint


def get_top_borrowers(loans: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` borrowers in each region by active exposure, with their share of the regional total.

    ``region_hhi`` is the Herfindahl-Hirschman index: the sum of the squared shares of all the region's
    borrowers. Only loans with a positive amount and a non-null customer ID are included.
    """
    exposures = checkpoint(
        filter_active_loans(loans)
        .filter("customer_id IS NOT NULL AND loan_amount > 0")
        .groupBy("region", "customer_id")
        .agg(
            F.count("*").alias("loan_count"),
            exact_sum(AMOUNT).rounded(2).alias("exposure"),
        )
    )
    region_totals = exposures.groupBy(F.col("region").alias("of_region")).agg(
        F.sum("exposure").alias("total"), F.expr("sum(exposure * exposure) AS squares")
    )
    top_borrowers = top_k_per_key(
        exposures,
        ["region"],
        [F.desc("exposure"), "customer_id"],
        top,
        rank="exposure_rank",
    )
    return top_borrowers.join(region_totals, F.expr("region <=> of_region")).selectExpr(
        "region",
        "exposure_rank",
        "customer_id",
        "loan_count",
        "exposure",
        "try_divide(exposure, total) AS exposure_share",
        "try_divide(squares, total * total) AS region_hhi",
    )
