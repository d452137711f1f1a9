"""Inject known defects into an exact number of rows to verify that the checks detect them.

Each injection function accepts any loan table with a unique ``row_id``. No rows are added or removed, and the
only change besides the defect is that NaN becomes null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.draws import SeededRandom
from loanlens.functions.numbers import nan_to_null
from loanlens.operators.sampling import Sample, draw_sample
from loanlens.quality.counting import (
    sum_partial_counts,
    graded,
    lookup_by_check,
    compute_partial_counts,
)
from loanlens.quality.rows import filter_valid_rows
from loanlens.quality.standard import STANDARD_CHECKS
from loanlens.sources.scratch import new_scratch_path
from loanlens.sources.tables import replace_table

# Default injection settings for each defect type.
NULL_SHARE = 0.06
NULLED_COLUMNS = ("pd_score", "risk_rating", "loan_amount")
NEGATIVE_SHARE = 0.02
DUPLICATE_COUNT = 30
OUT_OF_RANGE_SHARE = 0.01
IMPOSSIBLE_PD_RANGE = (1.1, 2.0)


class InjectionResult(NamedTuple):
    """A table with one injected defect type, and the sample of affected rows."""

    rows: DataFrame
    sample: Sample


class DefectDataset(NamedTuple):
    """A table with all four defect types, and the number of rows sampled for injection, keyed by check label."""

    rows: DataFrame
    planted: dict[str, int]


def inject_nulls(
    loans_df: DataFrame,
    seed: int,
    share: float = NULL_SHARE,
    columns: Sequence[str] = NULLED_COLUMNS,
) -> InjectionResult:
    """Split a sample into one subset per column, and set each column to null in its subset."""
    sample = draw_sample(loans_df, seed=seed, share=share, parts=len(columns))
    null_exprs = {
        name: F.when(~sample.part.eqNullSafe(part), F.col(name))
        for part, name in enumerate(columns, 1)
    }
    return InjectionResult(nan_to_null(loans_df).withColumns(null_exprs), sample)


def inject_negatives(
    loans_df: DataFrame, seed: int, share: float = NEGATIVE_SHARE
) -> InjectionResult:
    """Negate ``loan_amount`` in a sample of rows."""
    # Subtract from zero because unary negation could produce -0.0.
    return _overwrite_sampled_rows(
        loans_df,
        draw_sample(loans_df, seed=seed, share=share),
        "loan_amount",
        0 - F.col("loan_amount"),
    )


def inject_duplicates(
    loans_df: DataFrame, seed: int, count: int = DUPLICATE_COUNT
) -> InjectionResult:
    """Copy the first row's ``loan_id`` to a sample of rows, simulating a source that keeps emitting the same id."""
    first_row = loans_df.orderBy("row_id").select("loan_id").first()
    duplicate_id = F.lit(first_row.loan_id if first_row else None)
    return _overwrite_sampled_rows(
        loans_df, draw_sample(loans_df, seed=seed, count=count), "loan_id", duplicate_id
    )


def inject_out_of_range(
    loans_df: DataFrame, seed: int, share: float = OUT_OF_RANGE_SHARE
) -> InjectionResult:
    """Set ``pd_score`` to a random value above 1 in a sample of rows."""
    invalid_pd = SeededRandom(seed).uniform("impossible pd", *IMPOSSIBLE_PD_RANGE)
    return _overwrite_sampled_rows(
        loans_df, draw_sample(loans_df, seed=seed, share=share), "pd_score", invalid_pd
    )


def inject_defects(loans_df: DataFrame, seed: int = 42) -> DefectDataset:
    """Inject nulls, negative amounts, duplicate ids and out-of-range scores, in that order.

    The samples are independent and may overlap, so a later defect can mask an earlier one.
    """
    df, nulls = inject_nulls(loans_df, seed)
    df, negatives = inject_negatives(df, seed + 1)
    df, duplicates = inject_duplicates(df, seed + 2)
    df, out_of_range = inject_out_of_range(df, seed + 3)
    defect_counts = {
        f"NULL_COMPLETENESS:{name}": size
        for name, size in zip(NULLED_COLUMNS, nulls.sizes, strict=True)
    }
    defect_counts["NEGATIVE_VALUE:loan_amount"] = sum(negatives.sizes)
    defect_counts["DUPLICATE_ID:loan_id"] = sum(duplicates.sizes)
    defect_counts["RANGE_VALIDATION:pd_score"] = sum(out_of_range.sizes)
    return DefectDataset(df, defect_counts)


def evaluate_defect_detection(loans_df: DataFrame, seed: int = 42) -> DataFrame:
    """Inject all defect types into a load's valid rows and return ``planted`` and ``found`` counts per check."""
    # Materialize the valid rows so that sampling only has to scan the row_id column.
    valid_df = replace_table(
        filter_valid_rows(loans_df),
        new_scratch_path(loans_df.sparkSession, "drill"),
        "clean_loans",
    )
    defective_df, defect_counts = inject_defects(valid_df, seed)
    return graded(
        sum_partial_counts(compute_partial_counts(defective_df, STANDARD_CHECKS)),
        STANDARD_CHECKS,
    ).select(
        "check_name",
        "column_name",
        "records_checked",
        lookup_by_check(defect_counts.get(check.label, 0) for check in STANDARD_CHECKS)
        .cast("long")
        .alias("planted"),
        F.col("records_failed").alias("found"),
    )


def _overwrite_sampled_rows(
    loans_df: DataFrame, sample: Sample, column: str, value: Column
) -> InjectionResult:
    defective_df = nan_to_null(loans_df).withColumn(
        column, F.when(sample.picked, value).otherwise(F.col(column))
    )
    return InjectionResult(defective_df, sample)
