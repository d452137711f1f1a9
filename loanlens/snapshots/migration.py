"""Rating migration matrix and the cumulative default probabilities projected from it."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.codes import RATINGS
from loanlens.functions.ratings import notch_sql
from loanlens.functions.sql import literal, format_literals
from loanlens.snapshots.panel import SnapshotArchive
from loanlens.sources.tables import create_small_dataframe

ABSORBING_STATES = ("DEFAULTED", "REPAID")
STATES = (*RATINGS, *ABSORBING_STATES)


def compute_migration_matrix(snapshots: DataFrame) -> DataFrame:
    """Compute state transition counts and probabilities between consecutive snapshots, including self-transitions.

    A loan's state is its status if that is absorbing, and otherwise its rating if that is valid. A transition
    is not counted if the loan is missing or has no state in either snapshot.
    """
    absorbing_cases = " ".join(
        f"WHEN {literal(status)} THEN {STATES.index(status)}"
        for status in ABSORBING_STATES
    )
    state_index = F.expr(
        f"CASE status {absorbing_cases} ELSE {notch_sql('risk_rating')} END"
    )
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot")
    is_consecutive = F.lag("snapshot").over(loan_window) == F.col("snapshot") - 1
    transitions = (
        SnapshotArchive.of(snapshots)
        .panel(to_no=state_index)
        .select(
            F.when(is_consecutive, F.lag("to_no").over(loan_window)).alias("from_no"),
            "to_no",
        )
        .dropna()
        .groupBy("from_no", "to_no")
        .agg(F.count("*").alias("move_count"))
    )
    return transitions.selectExpr(
        f"array({format_literals(STATES)})[from_no] AS from_state",
        f"array({format_literals(STATES)})[to_no] AS to_state",
        "move_count",
        "move_count / sum(move_count) OVER (PARTITION BY from_no) AS probability",
    )


def compute_cumulative_default_curve(
    snapshots: DataFrame, months: int = 60
) -> DataFrame:
    """Compute each rating's cumulative default probability after 1 to ``months`` monthly Markov transitions.

    Spark estimates the transition matrix from the archive. It has only ten states, so NumPy computes its powers.
    ``ABSORBING_STATES`` and ratings with no observed transitions are both treated as absorbing.
    """
    transition_matrix = np.zeros((len(STATES), len(STATES)))
    for row in (
        compute_migration_matrix(snapshots)
        .filter(F.col("from_state").isin(*RATINGS))
        .collect()
    ):
        transition_matrix[STATES.index(row.from_state), STATES.index(row.to_state)] = (
            row.probability
        )
    transition_matrix += np.diag(transition_matrix.sum(axis=1) == 0)

    rows = []
    state_probs = np.eye(len(RATINGS), len(STATES))
    for horizon in range(1, months + 1):
        state_probs = state_probs @ transition_matrix
        default_probs = state_probs[:, STATES.index("DEFAULTED")].clip(max=1).tolist()
        rows += [
            (rating, horizon, prob)
            for rating, prob in zip(RATINGS, default_probs, strict=True)
        ]
    return create_small_dataframe(
        snapshots.sparkSession,
        rows,
        "risk_rating string, horizon_months int, cumulative_pd double",
    )
