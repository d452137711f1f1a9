"""Defect remediation: tracking each loan's check failures across consecutive month-end snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.sql import format_literals
from loanlens.quality.checks import Check
from loanlens.quality.counting import check_name_columns
from loanlens.quality.rows import flag_failures
from loanlens.quality.standard import SINGLE_ROW_CHECKS
from loanlens.snapshots.panel import SnapshotArchive

# Rows without a loan id cannot be tracked across snapshots, so checks on the id itself are excluded.
TRACEABLE_CHECKS = tuple(
    check for check in SINGLE_ROW_CHECKS if check.column != "loan_id"
)


def compute_defect_turnover(
    snapshots: DataFrame, checks: Sequence[Check] = TRACEABLE_CHECKS
) -> DataFrame:
    """Count loans that arrived failing, newly fail, still fail, were fixed or left failing, per snapshot and check.

    A steady failure rate can mean either unresolved defects in the same loans, or a source that keeps producing new
    errors. The first three counts distinguish these cases and sum to the snapshot's failing loans. The last three sum
    to the previous snapshot's failing loans.
    """
    if any(check.is_uniqueness for check in checks):
        raise ValueError(
            "only checks that look at one row at a time can be followed from load to load"
        )
    archive = SnapshotArchive.of(flag_failures(snapshots, checks))
    window = Window.partitionBy("loan_id").orderBy("snapshot")
    is_consecutive = F.lag("snapshot").over(window) == F.col("snapshot") - 1
    retained = F.lead("snapshot").over(window).eqNullSafe(F.col("snapshot") + 1) | (
        F.col("snapshot") == archive.last
    )
    # If a loan is missing from the next snapshot, emit an extra transition to null in that snapshot.
    present = "struct(snapshot, before, now)"
    removed = "struct(snapshot + 1 AS snapshot, now AS before, NULL AS now)"
    transitions = (
        archive.panel(now=F.col("failed_checks"))
        .withColumns(
            {
                "before": F.when(is_consecutive, F.lag("now").over(window)),
                "stays": retained,
            }
        )
        .selectExpr(f"inline(IF(stays, array({present}), array({present}, {removed})))")
        .groupBy("snapshot", "before", "now")
        .agg(F.count("*").alias("loans"))
    )
    labels = format_literals(check.label for check in checks)
    check_transitions = transitions.selectExpr(
        "*", f"posexplode(array({labels})) AS (check_no, label)"
    ).selectExpr(
        "*",
        "find_in_set(label, before) > 0 AS failed",
        "find_in_set(label, now) > 0 AS fails",
    )
    conditions = {
        "arrived_failing": "fails AND failed IS NULL",
        "newly_failing": "fails AND NOT failed",
        "still_failing": "fails AND failed",
        "fixed": "failed AND NOT fails",
        "left_failing": "failed AND fails IS NULL",
    }
    totals = check_transitions.groupBy("snapshot", "check_no").agg(
        *(
            F.expr(f"sum(IF({condition}, loans, 0))").alias(name)
            for name, condition in conditions.items()
        )
    )
    return totals.select(
        archive.date_of("snapshot").alias("as_of_date"),
        *check_name_columns(checks),
        *conditions,
    )
