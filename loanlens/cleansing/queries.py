"""Cleansing jobs over the raw loans in a data directory.

Each job overwrites its tables under ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.cleansing.golden import write_golden_records
from loanlens.cleansing.quarantine import quarantine_failures
from loanlens.cleansing.repair import find_nonstandard_codes, repair_codes
from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import read_table, replace_table


def quarantine_bad_loans(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split raw loans into clean and quarantine tables and return each row's verdict, read back from both."""
    loans = read_table(spark, data_dir, "raw_loans")
    clean, quarantine = quarantine_failures(
        loans, folder or new_scratch_path(spark, "quarantine")
    )
    failed_rows = quarantine.selectExpr(
        "row_id",
        "loan_id",
        "'QUARANTINED' AS verdict",
        "failure_count",
        "failed_checks",
    )
    return failed_rows.union(
        clean.selectExpr("row_id", "loan_id", "'CLEAN'", "0", "''")
    )


def golden_loan_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return one golden record per loan id, listing the columns where its duplicates conflict."""
    loans = read_table(spark, data_dir, "raw_loans")
    return write_golden_records(
        loans, folder or new_scratch_path(spark, "golden")
    ).golden_loans


def repair_category_codes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write loans with repaired codes and return each non-standard value with its replacement and row count."""
    loans = read_table(spark, data_dir, "raw_loans")
    replace_table(
        repair_codes(loans),
        folder or new_scratch_path(spark, "repair"),
        "repaired_loans",
    )
    return find_nonstandard_codes(loans)
