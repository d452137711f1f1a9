"""Referential integrity checks and duplicate detection for the customer master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.text import ascii_upper_sql
from loanlens.operators.graphs import connected_components
from loanlens.operators.groups import FIRST_ROW, find_duplicate_keys
from loanlens.operators.lookup import lookup, measure_bytes, join_first_row_keys
from loanlens.sources.scratch import checkpoint


def find_customer_issues(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return loan rows with a null or unknown customer id, or a sector that differs from the customer master."""
    master = borrowers.selectExpr(
        "customer_id", "sector AS borrower_sector", "true AS is_known"
    )
    loan_rows = loans.selectExpr(
        "row_id", "loan_id", "customer_id", "sector AS loan_sector"
    )
    finding_sql = """
        CASE WHEN customer_id IS NULL THEN 'NO_CUSTOMER_ID'
             WHEN is_known IS NULL THEN 'UNKNOWN_CUSTOMER'
             WHEN loan_sector != borrower_sector THEN 'SECTOR_MISMATCH'
        END AS finding"""
    return (
        lookup(
            loan_rows,
            master,
            ["customer_id"],
            table_bytes=measure_bytes(master),
            spread_by=["row_id"],
        )
        .selectExpr(
            "row_id",
            "loan_id",
            "customer_id",
            finding_sql,
            "loan_sector",
            "borrower_sector",
        )
        .filter("finding IS NOT NULL")
    )


def find_duplicate_clusters(borrowers: DataFrame) -> DataFrame:
    """Return borrowers transitively linked by a shared name or registration number, with their cluster id and size.

    Matching ignores spaces and ASCII case. Borrowers that share a match key are mapped to the first of them as a
    representative instead of being linked pairwise. Only a borrower with two different representatives connects
    them, so a placeholder name on millions of rows is a single node in the connected components graph.
    """
    name_sql, registration_sql = (
        ascii_upper_sql(f"replace({column}, ' ', '')")
        for column in ("legal_name", "registration_no")
    )
    match_keys = borrowers.selectExpr(
        "customer_id",
        f"stack(2, true, {name_sql}, false, {registration_sql}) AS (is_name, mark)",
    )
    match_keys = match_keys.filter("mark != ''")
    duplicate_keys = find_duplicate_keys(match_keys, ["is_name", "mark"], "customer_id")
    edges = checkpoint(
        join_first_row_keys(
            match_keys, duplicate_keys, ["is_name", "mark"], "customer_id", "inner"
        )
        .groupBy("customer_id")
        .agg(F.min(FIRST_ROW).alias("node"), F.max(FIRST_ROW).alias("other"))
    )
    members = lookup(
        edges, connected_components(edges), ["node"], spread_by=["customer_id"]
    ).select("customer_id", F.coalesce("component", "node").alias("cluster_id"))
    return lookup(
        members,
        members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        ["cluster_id"],
    )
