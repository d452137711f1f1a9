"""Merge rows with the same loan id into a single golden record."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import nan_to_null
from loanlens.functions.text import concat_matching_names
from loanlens.operators.groups import FIRST_ROW, find_duplicate_keys
from loanlens.operators.lookup import join_first_row_keys
from loanlens.schemas import LOAN_ATTRIBUTES
from loanlens.session import run_concurrently
from loanlens.sources.tables import replace_table


class GoldenTables(NamedTuple):
    """Output tables: one golden record per loan, and the rows without a loan id."""

    golden_loans: DataFrame
    loans_without_id: DataFrame


def build_golden_records(loans: DataFrame) -> DataFrame:
    """Return one row per loan id with the last non-null value of each attribute, ordered by ``row_id``.

    ``conflicting_columns`` lists the attributes that differ between duplicates. Only duplicate ids are aggregated,
    and each aggregate buffers a single value, so a hot key needs no more memory than a loan with two rows.
    """
    loans_with_id = nan_to_null(loans.filter("loan_id IS NOT NULL"))
    flagged = join_first_row_keys(
        loans_with_id, find_duplicate_keys(loans_with_id, ["loan_id"]), ["loan_id"]
    )
    # Reference row_id in this predicate so that both branches need the same columns and reuse one shuffle of the loans.
    is_duplicate = F.expr(f"(row_id >= {FIRST_ROW}) IS TRUE")

    latest_values = [
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, row_id)) AS {name}")
        for name in LOAN_ATTRIBUTES
    ]
    conflicts = concat_matching_names(
        {name: f"min({name}) != max({name})" for name in LOAN_ATTRIBUTES}
    )
    merged_duplicates = (
        flagged.filter(is_duplicate)
        .groupBy("loan_id")
        .agg(
            *latest_values,
            F.count("*").alias("copy_count"),
            conflicts.alias("conflicting_columns"),
        )
    )
    unique_loans = flagged.filter(~is_duplicate).selectExpr(
        "loan_id", *LOAN_ATTRIBUTES, "1L AS copy_count", "'' AS conflicting_columns"
    )
    return unique_loans.unionByName(merged_duplicates)


def write_golden_records(loans: DataFrame, output_dir: str) -> GoldenTables:
    """Overwrite the ``golden_loans`` and ``loans_without_id`` tables under ``output_dir`` and return both."""
    tables = GoldenTables(build_golden_records(loans), loans.filter("loan_id IS NULL"))
    writes = {
        name: partial(replace_table, df, output_dir, name)
        for name, df in tables._asdict().items()
    }
    return GoldenTables(**run_concurrently(loans.sparkSession, writes))
