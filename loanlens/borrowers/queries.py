"""Queries over the customer master in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.borrowers.master import find_customer_issues, find_duplicate_clusters
from loanlens.borrowers.ownership import compute_group_exposure
from loanlens.sources.tables import read_table


def borrower_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with a null or unknown customer id, or a sector that differs from the customer master."""
    return find_customer_issues(
        read_table(spark, data_dir, "raw_loans"),
        read_table(spark, data_dir, "borrowers"),
    )


def borrower_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active exposure to each group's ultimate parent and flag circular ownership."""
    return compute_group_exposure(
        read_table(spark, data_dir, "borrowers"),
        read_table(spark, data_dir, "raw_loans"),
    )


def duplicate_borrower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customers by matching names and registration numbers."""
    return find_duplicate_clusters(read_table(spark, data_dir, "borrowers"))
