"""Evaluate the models on held-out rows against simple baselines."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.codes import RATINGS
from loanlens.models import queries
from loanlens.models.anomalies import AnomalyModel
from loanlens.models.default_risk import challenge_default_risk
from loanlens.models.imputation import (
    FALLBACK_PD,
    FALLBACK_RATING,
    impute_ratings,
    impute_scores,
)
from loanlens.sources.tables import read_table
from loanlens.synthetic.portfolio import generate_loans
from tests.support import (
    CLEAN_LOAN,
    NAN,
    to_pandas_by_row_id,
    data_dir,
    loans,
    collect_rows,
)

NUMERIC_COLUMNS = ("loan_amount", "pd_score", "lgd_score", "exposure_at_default")
EDGE_CASE_LOANS = (
    dict.fromkeys(CLEAN_LOAN),
    *(
        dict.fromkeys(NUMERIC_COLUMNS, value)
        for value in (NAN, math.inf, -math.inf, 0.0, -0.0, 1.0, 1e300, 5e-324)
    ),
    {
        "risk_rating": "Ａ",
        "sector": "",
        "status": "DEFAULTED",
        "origination_date": "9999-12-31",
    },
    {
        "status": "DEFAULTED",
        "origination_date": "0001-01-01",
        "maturity_date": "never",
        "loaded_at": "+999999",
    },
)

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def join_result_to_loans(spark, query, scale: str, output_dir: str) -> pd.DataFrame:
    loans_pdf = to_pandas_by_row_id(read_table(spark, data_dir(scale), "raw_loans"))
    result_df = query(spark, data_dir(scale), output_dir)
    return loans_pdf.join(to_pandas_by_row_id(result_df), how="outer", validate="1:1")


@parametrize_scales
def test_challenger_beats_stored_scores_on_auc_and_is_calibrated(spark, scale, folder):
    scored = join_result_to_loans(spark, queries.default_risk_model, scale, folder)
    holdout = scored[scored.held_out & scored.label.notna()]
    assert scored.default_probability.between(0, 1, "neither").all()
    assert auc(holdout.default_probability, holdout.label) > auc(
        holdout.pd_score.fillna(0), holdout.label
    )
    assert holdout.default_probability.mean() == pytest.approx(
        holdout.label.mean(), abs=0.02
    )

    metrics = spark.read.parquet(f"{folder}/default_risk_metrics").first()
    assert metrics.auc == pytest.approx(auc(holdout.default_probability, holdout.label))
    assert (metrics.cases, metrics.observed_rate) == (
        len(holdout),
        pytest.approx(holdout.label.mean()),
    )


@parametrize_scales
def test_imputed_ratings_are_comparable_to_nearest_median_baseline(
    spark, scale, folder
):
    imputed = join_result_to_loans(spark, queries.impute_risk_rating, scale, folder)
    rated = imputed[imputed.known_rating.notna() & imputed.pd_score.between(0, 1)]
    medians = rated[~rated.held_out].groupby("known_rating").pd_score.median()
    holdout = rated[rated.held_out]
    baseline = medians.index[
        abs(holdout.pd_score.to_numpy()[:, None] - medians.to_numpy()).argmin(axis=1)
    ]
    assert (holdout.predicted_rating == holdout.known_rating).mean() > (
        baseline == holdout.known_rating
    ).mean() - 0.02
    assert imputed.final_rating.equals(
        imputed.known_rating.fillna(imputed.predicted_rating)
    )
    assert (
        spark.read.parquet(f"{folder}/rating_imputation_metrics").first().accuracy > 0.8
    )


@parametrize_scales
def test_imputed_scores_are_comparable_to_per_rating_median_baseline(
    spark, scale, folder
):
    imputed = join_result_to_loans(spark, queries.impute_pd_score, scale, folder)
    rated = imputed[imputed.risk_rating.isin(RATINGS) & (imputed.known_pd > 0)]
    medians = rated[~rated.held_out].groupby("risk_rating").known_pd.median()
    holdout = rated[rated.held_out]
    model_error, baseline_error = (
        (estimate / holdout.known_pd - 1).abs().median()
        for estimate in (holdout.predicted_pd, holdout.risk_rating.map(medians))
    )
    assert model_error < 1.1 * baseline_error
    assert imputed.final_pd.equals(imputed.known_pd.fillna(imputed.predicted_pd))
    assert (
        spark.read.parquet(f"{folder}/score_imputation_metrics")
        .first()
        .median_relative_error
        < 0.2
    )


@pytest.mark.parametrize(
    ("model", "target", "wrong", "prediction"),
    [
        (challenge_default_risk, "status", "DEFAULTED", "default_probability"),
        (impute_ratings, "risk_rating", "D", "predicted_rating"),
        (impute_scores, "pd_score", 0.9, "predicted_pd"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, model, target, wrong, prediction
):
    loans_df = read_table(spark, data_dir("sf0.01"), "raw_loans")
    relabeled_df = loans_df.withColumn(
        target, F.when(F.col("row_id") % 5 == 0, wrong).otherwise(F.col(target))
    )
    assert to_pandas_by_row_id(model(loans_df))[prediction].equals(
        to_pandas_by_row_id(model(relabeled_df.repartition(3)))[prediction]
    )


def test_imputation_is_exact_for_fixed_rating_to_pd_mapping(spark):
    pd_by_rating = {rating: 0.0013 * 2**notch for notch, rating in enumerate(RATINGS)}
    loans_df = loans(
        spark,
        *[
            {"risk_rating": rating, "pd_score": score}
            for rating, score in pd_by_rating.items()
        ]
        * 50,
    )
    assert impute_scores(loans_df).where("predicted_pd != known_pd").isEmpty()
    assert impute_ratings(loans_df).where("predicted_rating != known_rating").isEmpty()


def test_edge_case_rows_get_valid_predictions(spark):
    loans_df = loans(spark, *EDGE_CASE_LOANS * 5)
    assert (
        to_pandas_by_row_id(challenge_default_risk(loans_df))
        .default_probability.between(0, 1, "neither")
        .all()
    )
    assert (
        to_pandas_by_row_id(impute_ratings(loans_df))
        .predicted_rating.isin(RATINGS)
        .all()
    )
    assert to_pandas_by_row_id(impute_scores(loans_df)).predicted_pd.between(0, 1).all()
    assert (
        to_pandas_by_row_id(AnomalyModel.fit(loans_df).score(loans_df))
        .anomaly_score.between(0, 100)
        .all()
    )


def test_models_use_fallback_without_training_data(spark):
    loans_df = loans(spark, {"row_id": 5})
    assert collect_rows(challenge_default_risk(loans_df), "default_probability") == [
        (0.5,)
    ]
    assert collect_rows(impute_ratings(loans_df), "predicted_rating") == [
        (FALLBACK_RATING,)
    ]
    assert collect_rows(impute_scores(loans_df), "predicted_pd") == [(FALLBACK_PD,)]


def test_anomaly_model_flags_and_explains_errors_that_pass_quality_rules(spark):
    errors = {
        "pd": {"risk_rating": "AAA", "pd_score": 0.3},
        "exposure": {"exposure_at_default": 160.0},
        "amount": {"loan_amount": 9e9, "exposure_at_default": 9e9},
        "lgd": {"lgd_score": 0.99},
        "term": {"maturity_date": "2024-01-16"},
    }
    defaults = {"loan_amount": 160_000.0, "exposure_at_default": 160_000.0}
    injected_df = loans(
        spark,
        *(
            {**defaults, **error, "row_id": -5 + n}
            for n, error in enumerate(errors.values())
        ),
    )
    loans_df = generate_loans(spark, 3_000_000, date(2025, 6, 30))
    model = AnomalyModel.fit(loans_df.unionByName(injected_df))
    assert collect_rows(model.score(injected_df), "main_reason", "is_anomaly") == [
        (reason, True) for reason in errors
    ]
    assert (
        model.score(generate_loans(spark, 50_000, date(2025, 6, 30), seed=1))
        .where("is_anomaly")
        .count()
        < 500
    )
