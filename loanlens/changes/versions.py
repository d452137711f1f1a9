"""Loan audit trail, stored as a slowly changing dimension (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import nan_to_null
from loanlens.operators.sequences import collapse_consecutive_states

TRACKED_COLUMNS = ("risk_rating", "status", "loan_amount")


def build_version_history(
    changes: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 table with one row per period in which a loan's ``tracked_columns`` were unchanged.

    A version is identified by the change that created it and is valid until the loan's next version or deletion.
    Changes are ordered by event time, regardless of arrival time.
    """
    events = nan_to_null(changes.filter("loan_id IS NOT NULL")).select(
        "loan_id",
        "changed_at",
        "change_id",
        F.expr("change_type <=> 'DELETE' AS is_deleted"),
        *tracked_columns,
    )
    order_columns = ["changed_at", "change_id"]
    state_columns = ["is_deleted", *tracked_columns]
    return (
        collapse_consecutive_states(
            events.distinct(),
            ["loan_id"],
            order_columns,
            state_columns,
            sample_from=events,
        )
        .filter("NOT is_deleted")
        .selectExpr(
            "change_id",
            "loan_id",
            *tracked_columns,
            "changed_at AS valid_from",
            "ended_at AS valid_to",
            "ended_at IS NULL AS is_current",
        )
    )
