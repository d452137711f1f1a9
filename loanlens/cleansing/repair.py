"""Normalize category codes that differ from a standard code only in case or surrounding whitespace."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.codes import STANDARD_CODES
from loanlens.functions.sql import format_literals, quoted
from loanlens.functions.text import ascii_upper_sql, trim_sql
from loanlens.operators.groups import count_values

type CodeLists = Mapping[str, Sequence[str]]


def standardize_code(column: str, codes: Sequence[str]) -> Column:
    """Return the matching entry in ``codes``, ignoring ASCII case and surrounding whitespace, or null if none matches."""
    value = quoted(column)
    codes_sql = format_literals(codes)
    normalized = ascii_upper_sql(trim_sql(value))
    return F.expr(
        f"CASE WHEN {value} IN ({codes_sql}) THEN {value} WHEN {normalized} IN ({codes_sql}) THEN {normalized} END"
    )


def repair_codes(loans: DataFrame, code_lists: CodeLists = STANDARD_CODES) -> DataFrame:
    """Replace repairable codes with their standard form, leaving all other values unchanged."""
    return loans.withColumns(
        {
            column: F.coalesce(standardize_code(column, codes), quoted(column))
            for column, codes in code_lists.items()
        }
    )


def find_nonstandard_codes(
    loans: DataFrame, code_lists: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Return each non-standard value with its row count and its replacement, if any."""
    value_counts = count_values(
        loans,
        {
            column: f"{quoted(column)} NOT IN ({format_literals(codes)})"
            for column, codes in code_lists.items()
        },
    )
    repair_exprs = (
        F.when(F.col("column_name") == column, standardize_code("value", codes))
        for column, codes in code_lists.items()
    )
    return value_counts.select(
        "column_name",
        F.col("value").alias("raw_value"),
        F.coalesce(*repair_exprs).alias("repaired_value"),
        "row_count",
    )
