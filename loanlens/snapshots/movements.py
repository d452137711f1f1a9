"""Loan book movements, distribution drift and stale scores across consecutive month-end snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.codes import OPEN_STATUSES
from loanlens.functions.sql import literal
from loanlens.schemas import LOAN_ATTRIBUTES
from loanlens.snapshots.panel import SnapshotArchive

# Bin edges for measuring drift in the probability of default (PD).
PD_BIN_EDGES = (0.0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 1.0)
# Lower bound on a bin's share, so that the logarithm is defined for empty bins.
MIN_BIN_SHARE = 0.0001


def compute_book_movements(snapshots: DataFrame) -> DataFrame:
    """Compute added, removed, changed and unchanged loan counts and amount movements per snapshot after the first."""
    archive = SnapshotArchive.of(snapshots)
    panel = archive.by_loan().panel(loan=F.struct(*LOAN_ATTRIBUTES))
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot")
    change_flags = panel.select(
        "snapshot",
        F.col("loan.loan_amount").alias("amount"),
        F.lag("snapshot")
        .over(loan_window)
        .eqNullSafe(F.col("snapshot") - 1)
        .alias("was_there"),
        F.lead("snapshot")
        .over(loan_window)
        .eqNullSafe(F.col("snapshot") + 1)
        .alias("stays"),
        F.lag("loan").over(loan_window).eqNullSafe(F.col("loan")).alias("is_same"),
    )
    # Emit each row twice: as the closing position of its own period and the opening position of the next.
    period_positions = change_flags.withColumn("opens", F.explode(F.lit([False, True])))
    measures = {
        "added_loans": "count_if(NOT opens AND NOT was_there)",
        "removed_loans": "count_if(opens AND NOT stays)",
        "changed_loans": "count_if(NOT opens AND was_there AND NOT is_same)",
        "unchanged_loans": "count_if(NOT opens AND was_there AND is_same)",
        "opening_amount": "sum(amount) FILTER (WHERE opens)",
        "added_amount": "sum(amount) FILTER (WHERE NOT opens AND NOT was_there)",
        "removed_amount": "sum(amount) FILTER (WHERE opens AND NOT stays)",
        "closing_amount": "sum(amount) FILTER (WHERE NOT opens)",
    }
    period_totals = period_positions.groupBy(
        F.expr("snapshot + INT(opens) AS period")
    ).agg(*(F.expr(measure).alias(name) for name, measure in measures.items()))
    periods = snapshots.sparkSession.range(
        1, archive.last + 1, numPartitions=1
    ).selectExpr("INT(id) AS period")
    return (
        periods.join(period_totals, "period", "left")
        .fillna(0)
        .select(
            archive.date_of("period").alias("as_of_date"),
            archive.date_of("period - 1").alias("previous_date"),
            *measures,
        )
    )


def compute_distribution_drift(
    snapshots: DataFrame,
    categorical_columns: Sequence[str] = (
        "risk_rating",
        "status",
        "sector",
        "currency",
    ),
) -> DataFrame:
    """Compute each column's population stability index (``psi``) between consecutive snapshots.

    Each value of a categorical column is its own bin, including null; ``pd_score`` is binned at ``PD_BIN_EDGES``.
    """
    archive = SnapshotArchive.of(snapshots)
    pd_bin = F.expr(
        f"STRING({' + '.join(f'INT(pd_score >= {literal(edge)})' for edge in PD_BIN_EDGES)})"
    )
    shares = (
        archive.rows.select(
            archive.number().alias("snapshot"),
            *categorical_columns,
            pd_bin.alias("pd_score"),
        )
        .unpivot("snapshot", None, "column_name", "bin")
        .groupBy("snapshot", "column_name", "bin")
        .agg((F.count("*") / archive.size_of("snapshot")).alias("share"))
    )
    current_share, previous_share = (
        F.greatest(
            F.max(F.when(F.col("shift") == shift, F.col("share"))), F.lit(MIN_BIN_SHARE)
        )
        for shift in (0, 1)
    )
    return (
        shares.withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy(F.expr("snapshot + shift AS period"), "column_name", "bin")
        .agg(
            (
                (current_share - previous_share) * F.log(current_share / previous_share)
            ).alias("term")
        )
        .filter(F.col("period").between(1, archive.last))
        .groupBy(archive.date_of("period").alias("as_of_date"), "column_name")
        .agg(F.count("*").alias("bin_count"), F.sum("term").alias("psi"))
    )


def find_stale_scores(snapshots: DataFrame, min_snapshots: int = 6) -> DataFrame:
    """Find streaks of at least ``min_snapshots`` consecutive snapshots where an open loan's PD score is unchanged."""
    archive = SnapshotArchive.of(snapshots)
    scored = archive.panel(
        pd_score=F.when(F.col("status").isin(*OPEN_STATUSES), F.col("pd_score"))
    ).dropna()
    # Gaps and islands: the snapshot index minus the row number is constant within a streak.
    streak_id = F.col("snapshot") - F.row_number().over(
        Window.partitionBy("loan_id", "pd_score").orderBy("snapshot")
    )
    return (
        scored.withColumn("stretch", streak_id)
        .groupBy("loan_id", "pd_score", "stretch")
        .agg(
            F.min("snapshot").alias("starts"),
            F.max("snapshot").alias("ends"),
            F.count("*").alias("snapshot_count"),
        )
        .filter(F.col("snapshot_count") >= min_snapshots)
        .select(
            "loan_id",
            archive.date_of("starts").alias("first_date"),
            archive.date_of("ends").alias("last_date"),
            "snapshot_count",
            "pd_score",
            (F.col("ends") == archive.last).alias("is_current"),
        )
    )
