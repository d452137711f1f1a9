"""Analysis of observed defaults: vintage curves and probability of default (PD) backtesting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.codes import OPEN_STATUSES
from loanlens.functions.dates import parse_date
from loanlens.functions.ratings import notch_sql, rating_sql
from loanlens.operators.ranks import compute_classification_metrics
from loanlens.snapshots.panel import SnapshotArchive


def compute_vintage_curves(snapshots: DataFrame) -> DataFrame:
    """Compute the cumulative loan count, default count and default rate per origination quarter and snapshot.

    A loan's vintage is taken from the first snapshot in which its origination date can be parsed.
    """
    archive = SnapshotArchive.of(snapshots)
    panel = archive.panel(
        quarter=F.trunc(parse_date("origination_date"), "quarter"),
        defaulted=F.col("status") == "DEFAULTED",
    )
    cohort_counts = (
        panel.groupBy("loan_id")
        .agg(
            F.expr(
                "min_by(quarter, snapshot) FILTER (WHERE quarter IS NOT NULL) AS vintage"
            ),
            F.expr("min(snapshot) AS first_seen"),
            F.expr("min(snapshot) FILTER (WHERE defaulted) AS first_default"),
        )
        .filter("vintage IS NOT NULL")
        .groupBy("vintage", "first_seen", "first_default")
        .agg(F.count("*").alias("loans"))
    )
    return (
        cohort_counts.withColumn(
            "snapshot", F.explode(F.sequence("first_seen", F.lit(archive.last)))
        )
        .groupBy("vintage", archive.date_of("snapshot").alias("as_of_date"))
        .agg(
            F.sum("loans").alias("loans_seen"),
            F.expr("sum(IF(first_default <= snapshot, loans, 0)) AS loans_defaulted"),
        )
        .withColumn("default_rate", F.col("loans_defaulted") / F.col("loans_seen"))
    )


def backtest_scores(snapshots: DataFrame) -> DataFrame:
    """Measure calibration and discriminatory power of the first snapshot's PD scores, per rating and for 'ALL'.

    The cohort consists of the open loans in the first snapshot that have a valid rating and score. A loan's
    outcome is 1 if any later snapshot shows it as defaulted.
    """
    archive = SnapshotArchive.of(snapshots)
    is_scored = (
        (archive.number() == 0)
        & F.col("status").isin(*OPEN_STATUSES)
        & F.col("pd_score").between(0, 1)
    )
    panel = archive.panel(
        notch=F.when(is_scored, F.expr(notch_sql("risk_rating"))),
        pd_score=F.when(is_scored, F.col("pd_score")),
        outcome=F.expr("IF(status = 'DEFAULTED', 1, 0)"),
    )
    cohort = (
        panel.filter("notch IS NOT NULL OR outcome = 1")
        .groupBy("loan_id")
        .agg(*(F.max(name).alias(name) for name in ("notch", "pd_score", "outcome")))
        .filter("notch IS NOT NULL")
    )
    rating_groups = cohort.withColumn(
        "risk_rating", F.expr(f"explode(array({rating_sql('notch')}, 'ALL'))")
    )
    return compute_classification_metrics(
        rating_groups, ["risk_rating"], "pd_score", "outcome"
    ).withColumnsRenamed(
        {"cases": "loan_count", "positives": "default_count", "mean_score": "mean_pd"}
    )
