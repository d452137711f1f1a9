"""A challenger model for benchmarking the stored probabilities of default (PD).

The model is a scorecard: each risk factor is binned into levels, each level is assigned points, and a loan's
points sum to its log-odds of default. The points are fitted by logistic regression.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.codes import STATUSES
from loanlens.functions.sql import literal, format_literals
from loanlens.models.features import (
    HOLDOUT_SQL,
    category_count,
    category_index_sql,
    valid_score_sql,
)
from loanlens.operators.ranks import compute_classification_metrics
from loanlens.sources.scratch import checkpoint

# Shrinks the points of rare levels towards 0. The effect matters for small training sets and fades as they grow.
_REGULARIZATION_STRENGTH = 20
_MAX_LOG_ODDS = 20


@dataclass(frozen=True)
class _RiskFactor:
    """A scorecard factor. ``level_sql`` gives an index below ``levels``; 0 means a missing or invalid value.

    Each level has its own coefficient. The valid levels of an ``ordered`` factor also share a linear trend.
    """

    name: str
    level_sql: str
    levels: int
    ordered: bool = False

    @property
    def design(self) -> np.ndarray:
        """The design matrix: a one-hot row per level, plus a trend column if ``ordered``."""
        trend = np.array([0, *(np.arange(1, self.levels) - self.levels / 2)])
        return (
            np.column_stack([np.eye(self.levels), trend])
            if self.ordered
            else np.eye(self.levels)
        )

    @property
    def inputs_sql(self) -> str:
        """SQL that selects the ``design`` row for the level in column ``name``."""
        return f"array({', '.join(f'array({format_literals(row)})' for row in self.design.tolist())})[{self.name}]"


_AGE_DAYS_SQL = (
    "datediff(try_cast(loaded_at AS DATE), try_cast(origination_date AS DATE))"
)
_CATEGORICAL_COLUMNS = ("risk_rating", "loan_type", "sector", "region")
_RISK_FACTORS = (
    # Log-scale bins of width 0.5, from level 1 for a stored PD of 0 to level 20 for a PD of 1.
    _RiskFactor(
        "stored_pd",
        f"coalesce(INT(2 * ln({valid_score_sql('pd_score')} + 1e-4) + 20), 0)",
        21,
        ordered=True,
    ),
    # Loan age in quarters, capped at five years.
    _RiskFactor(
        "age",
        f"least(greatest(INT(ceil({_AGE_DAYS_SQL} / 91)), 0), 20)",
        21,
        ordered=True,
    ),
    *(
        _RiskFactor(column, category_index_sql(column), category_count(column))
        for column in _CATEGORICAL_COLUMNS
    ),
)


@dataclass(frozen=True)
class DefaultModel:
    """A fitted scorecard: the baseline log-odds (``intercept``) and the ``points`` for each level of each factor."""

    intercept: float
    points: dict[str, list[float]]

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        """Fit on loans with a ``label`` of 0 or 1. If either class is absent, the model predicts a constant."""
        levels = (
            F.expr(factor.level_sql).alias(factor.name) for factor in _RISK_FACTORS
        )
        level_counts = checkpoint(
            training.groupBy("label", *levels).agg(F.count("*").alias("loans"))
        )
        class_counts = dict(level_counts.groupBy("label").sum("loans").collect())
        if len(class_counts) < 2:
            log_odds = math.log(
                (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
            )
            return cls(
                log_odds,
                {factor.name: [0.0] * factor.levels for factor in _RISK_FACTORS},
            )

        features = F.concat(*(F.expr(factor.inputs_sql) for factor in _RISK_FACTORS))
        regression = LogisticRegression(
            weightCol="loans",
            regParam=_REGULARIZATION_STRENGTH / sum(class_counts.values()),
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        model = regression.fit(
            level_counts.withColumn("features", array_to_vector(features))
        )
        end_offsets = np.cumsum([factor.design.shape[1] for factor in _RISK_FACTORS])
        factor_coefs = np.split(model.coefficients.toArray(), end_offsets[:-1])
        # Round off floating-point noise caused by nondeterministic task completion order.
        points = {
            factor.name: (factor.design @ coefs).round(5).tolist()
            for factor, coefs in zip(_RISK_FACTORS, factor_coefs, strict=True)
        }
        return cls(round(model.intercept, 5), points)

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``default_probability``, which is never exactly 0 or 1."""
        factor_points = (
            f"array({format_literals(self.points[factor.name])})[{factor.level_sql}]"
            for factor in _RISK_FACTORS
        )
        log_odds = " + ".join([literal(self.intercept), *factor_points])
        probability = f"1 / (1 + exp(-greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})))"
        return loans.withColumn("default_probability", F.expr(probability))


def challenge_default_risk(loans: DataFrame) -> DataFrame:
    """Train on the loans that aren't ``held_out``, then score every loan. Defaulted loans have ``label`` 1."""
    labelled = loans.selectExpr(
        "*",
        f"{HOLDOUT_SQL} AS held_out",
        f"IF(status IN ({format_literals(STATUSES)}), INT(status = 'DEFAULTED'), NULL) AS label",
    )
    model = DefaultModel.fit(labelled.filter("NOT held_out AND label IS NOT NULL"))
    return model.score(labelled).select(
        "row_id", "held_out", "label", "default_probability"
    )


def evaluate_on_holdout(scored: DataFrame) -> DataFrame:
    """Return one row of calibration and discrimination metrics for labelled holdout loans, or no rows if none exist."""
    holdout = scored.filter("held_out AND label IS NOT NULL")
    return compute_classification_metrics(
        holdout, ["held_out"], "default_probability", "label"
    ).drop("held_out")
