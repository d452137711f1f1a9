"""Queries over the CSV extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.extracts.controls import audit_files, reconcile
from loanlens.extracts.reading import ingest_extracts
from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import read_table


def ingest_csv_extracts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the extracts into loan and quarantine tables and return all data lines, read back from both."""
    lines = read_table(spark, data_dir, "loan_extracts")
    loans, quarantine = ingest_extracts(
        lines, folder or new_scratch_path(spark, "extracts")
    )
    return quarantine.drop("line_text").unionByName(loans, allowMissingColumns=True)


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift, malformed line counts and a quality grade for each extract file."""
    return audit_files(read_table(spark, data_dir, "loan_extracts"))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each loan in the extracts against its stored record, field by field."""
    return reconcile(
        read_table(spark, data_dir, "loan_extracts"),
        read_table(spark, data_dir, "raw_loans"),
    )
