"""Exposure rollup over ownership hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import AMOUNT, Total, exact_sum
from loanlens.operators.graphs import find_roots
from loanlens.portfolio.summaries import filter_active_loans


def compute_group_exposure(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the member count, active loan count and exposure per ownership group, keyed by ultimate parent.

    If ownership forms a cycle, the group id is the smallest id in the cycle and ``has_loop`` is true. Loans are
    pre-aggregated per customer so that a customer with many loans does not skew the join.
    """
    members = find_roots(
        borrowers.selectExpr("customer_id AS node", "parent_customer_id AS parent")
    )
    customer_totals = (
        filter_active_loans(loans)
        .groupBy(F.col("customer_id").alias("node"))
        .agg(F.count("*").alias("loans"), exact_sum(AMOUNT).subtotal().alias("amount"))
    )
    return (
        members.join(customer_totals, "node", "left")
        .groupBy(F.col("root").alias("group_id"), "has_loop")
        .agg(
            F.count("*").alias("member_count"),
            F.zeroifnull(F.sum("loans")).alias("loan_count"),
            F.zeroifnull(Total.of_subtotals("amount").rounded(2)).alias(
                "total_exposure"
            ),
        )
    )
