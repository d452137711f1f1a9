"""Quarantine rows that fail data quality checks."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.quality.checks import Check
from loanlens.quality.rows import flag_failures
from loanlens.quality.standard import STANDARD_CHECKS
from loanlens.sources.tables import write_partitioned_tables


class QuarantineTables(NamedTuple):
    """Output tables: rows that pass every check, and rows that fail at least one."""

    clean: DataFrame
    quarantine: DataFrame


def quarantine_failures(
    loans: DataFrame, output_dir: str, checks: Iterable[Check] = STANDARD_CHECKS
) -> QuarantineTables:
    """Overwrite the clean and quarantine tables under ``<output_dir>/checked_loans`` and return both.

    All input columns are preserved. Quarantined rows also include ``failed_checks`` and ``failure_count``.
    """
    flagged = flag_failures(loans, checks)
    target_table = F.expr("IF(failure_count = 0, 'clean', 'quarantine')")
    columns_by_table = {"clean": loans.columns, "quarantine": flagged.columns}
    return QuarantineTables(
        **write_partitioned_tables(
            flagged, output_dir, "checked_loans", target_table, columns_by_table
        )
    )
