"""Impute missing or invalid ratings and probabilities of default (PD) from loans with valid values."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.codes import RATINGS
from loanlens.functions.numbers import log_bucket_sql
from loanlens.functions.ratings import notch_sql, rating_sql
from loanlens.functions.sql import format_literals
from loanlens.models.features import (
    HOLDOUT_SQL,
    category_count,
    category_index_sql,
    valid_score_sql,
)
from loanlens.operators.ranks import exact_quantiles
from loanlens.sources.scratch import checkpoint

# Mid-scale fallbacks, used when there is no training data.
FALLBACK_RATING = "BBB"
FALLBACK_PD = 0.01

# Target minimum number of loans for a tree leaf, or for the median of a (rating, status) group.
MIN_SUPPORT = 30


def impute_ratings(loans: DataFrame, seed: int = 42) -> DataFrame:
    """Predict a rating for every loan. ``final_rating`` is ``known_rating`` if present, else the prediction.

    A decision tree learns the PD thresholds between ratings. Status is also a feature, since a loan that is
    rescored after defaulting keeps its old rating.
    """
    examples = loans.selectExpr(
        "row_id",
        f"{HOLDOUT_SQL} AS held_out",
        f"{notch_sql('risk_rating')} AS label",
        f"coalesce({log_bucket_sql(valid_score_sql('pd_score'))}, -1D) AS score",
        f"{category_index_sql('status')} AS status_no",
    )
    tree = _fit_tree(examples.filter("NOT held_out AND label IS NOT NULL"), seed)
    if tree is None:
        predictions = examples.withColumn(
            "prediction", F.lit(RATINGS.index(FALLBACK_RATING))
        )
    else:
        predictions = tree.transform(_with_features(examples))
    return predictions.selectExpr(
        "row_id",
        "held_out",
        f"{rating_sql('label')} AS known_rating",
        f"{rating_sql('INT(prediction)')} AS predicted_rating",
    ).withColumn("final_rating", F.coalesce("known_rating", "predicted_rating"))


def evaluate_rating_accuracy(imputed: DataFrame) -> DataFrame:
    """Return one row with the exact and within-one-notch accuracy on holdout loans with a known rating."""
    return imputed.filter("held_out AND known_rating IS NOT NULL").selectExpr(
        "count(*) AS cases",
        "avg(INT(known_rating = predicted_rating)) AS accuracy",
        f"avg(INT(abs({notch_sql('known_rating')} - {notch_sql('predicted_rating')}) <= 1)) AS within_one_notch",
    )


def impute_scores(loans: DataFrame) -> DataFrame:
    """Estimate a PD for every loan. ``final_pd`` is ``known_pd`` if valid, else the estimate.

    The estimate is the exact median PD of loans with the same rating and status, falling back to the same
    rating and then to all loans. Medians are robust to the stale and mistyped scores that would skew a mean.
    """
    examples = loans.selectExpr(
        "row_id",
        f"{HOLDOUT_SQL} AS held_out",
        f"{valid_score_sql('pd_score')} AS known_pd",
        f"{category_index_sql('risk_rating')} AS rating_no",
        f"{category_index_sql('status')} AS status_no",
    )
    median_lookup = _build_median_lookup(
        examples.filter("NOT held_out AND known_pd IS NOT NULL")
    )
    medians_sql = ", ".join(
        f"array({format_literals(status_medians)})" for status_medians in median_lookup
    )
    return examples.selectExpr(
        "row_id",
        "held_out",
        "known_pd",
        f"array({medians_sql})[rating_no][status_no] AS predicted_pd",
    ).withColumn("final_pd", F.coalesce("known_pd", "predicted_pd"))


def evaluate_score_error(imputed: DataFrame) -> DataFrame:
    """Return one row with the mean absolute and median relative error on holdout loans with a positive known PD."""
    return imputed.filter("held_out AND known_pd > 0").selectExpr(
        "count(*) AS cases",
        "avg(abs(predicted_pd - known_pd)) AS mean_absolute_error",
        "percentile_approx(abs(predicted_pd - known_pd) / known_pd, 0.5, 1000) AS median_relative_error",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(F.array("score", "status_no"))
    )


def _fit_tree(training: DataFrame, seed: int) -> DecisionTreeClassificationModel | None:
    weighted_examples = checkpoint(
        training.groupBy("score", "status_no", "label").agg(F.count("*").alias("loans"))
    )
    total_loans = weighted_examples.agg(F.sum("loans")).first()[0]
    if total_loans is None:
        return None
    tree = DecisionTreeClassifier(
        weightCol="loans",
        minWeightFractionPerNode=min(MIN_SUPPORT / total_loans, 0.02),
        maxDepth=6,
        maxBins=256,
        impurity="entropy",
        seed=seed,
    )
    return tree.fit(_with_features(weighted_examples))


def _build_median_lookup(training: DataFrame) -> list[list[float]]:
    """Return the median PD by rating index and status index. A null peer group key marks a rollup over all values."""
    score_counts = checkpoint(
        training.groupBy("rating_no", "status_no", "known_pd").agg(
            F.count("*").alias("loans")
        )
    )
    peer_groups = score_counts.selectExpr(
        "*",
        "stack(3, rating_no, status_no, rating_no, NULL, NULL, NULL) AS (rating, status)",
    )
    medians = {
        (row.rating, row.status): row.median
        for row in exact_quantiles(
            peer_groups,
            ["rating", "status"],
            "known_pd",
            {"median": 0.5},
            weight="loans",
        ).collect()
        if row.status is None or row.value_count >= MIN_SUPPORT
    }
    global_median = medians.get((None, None), FALLBACK_PD)
    return [
        [
            medians.get((rating, status), medians.get((rating, None), global_median))
            for status in range(category_count("status"))
        ]
        for rating in range(category_count("risk_rating"))
    ]
