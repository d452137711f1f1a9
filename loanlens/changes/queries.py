"""Batch jobs over the CDC feed in a data directory.

Each job writes its tables under ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.changes.book import ChangeMerger
from loanlens.changes.versions import build_version_history
from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import read_table, replace_table


def merge_loan_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the initial snapshot, merge the CDC feed in daily batches and return the resulting loans."""
    merger = ChangeMerger(spark, folder or new_scratch_path(spark, "merge"))
    merger.start(read_table(spark, data_dir, "raw_loans"))
    merger.merge_by_arrival_day(read_table(spark, data_dir, "loan_changes"))
    return merger.book.loans()


def loan_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each loan's rating, status and amount."""
    versions = build_version_history(read_table(spark, data_dir, "loan_changes"))
    return replace_table(
        versions, folder or new_scratch_path(spark, "versions"), "loan_versions"
    )
