"""Score loans for unusual combinations of values, to catch errors that pass every validation rule.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) with conditional histograms. Each value is
scored within the loan's peer group: a normal amount for a mortgage can be an outlier for an overdraft, and a
normal PD for a CCC loan is an outlier for an AAA one. Fitting and scoring take one scan each.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_date_sql
from loanlens.functions.sql import literal, format_literals
from loanlens.models.features import (
    category_count,
    category_index_sql,
    log_amount_sql,
    valid_score_sql,
)

# A loan is flagged if its values are jointly about 20,000 times rarer than the most common ones.
ANOMALY_THRESHOLD = 10.0

_NUM_BINS = 64
_CATEGORICAL_COLUMNS = ("loan_type", "risk_rating")


@dataclass(frozen=True)
class _BinnedFeature:
    """A histogram feature: SQL for its value, the range its bins cover, and SQL for the loan's peer group index."""

    name: str
    value: str
    low: float
    high: float
    peer_group: str = "loan_type_no"
    peer_groups: int = category_count("loan_type")

    @property
    def cell_sql(self) -> str:
        """SQL for the bin index of the value in column ``name``, flattened across all peer groups."""
        # The first and last bins hold out-of-range values.
        bin_index = f"width_bucket({self.name}, {literal(self.low)}, {literal(self.high)}, {_NUM_BINS - 2})"
        return f"INT(({self.peer_group}) * {_NUM_BINS} + {bin_index})"


_BINNED_FEATURES = (
    _BinnedFeature("amount", log_amount_sql("loan_amount"), 0.0, 25.0),
    _BinnedFeature(
        "exposure",
        f"{log_amount_sql('exposure_at_default')} - {log_amount_sql('loan_amount')}",
        -4.0,
        4.0,
    ),
    _BinnedFeature("lgd", valid_score_sql("lgd_score"), 0.0, 1.0),
    _BinnedFeature(
        "term",
        f"ln(datediff({parse_date_sql('maturity_date')}, {parse_date_sql('origination_date')}))",
        0.0,
        12.0,
    ),
    _BinnedFeature(
        "pd",
        f"ln({valid_score_sql('pd_score')} + 1e-6)",
        -12.0,
        0.0,
        peer_group="risk_rating_no * 2 + INT(status <=> 'DEFAULTED')",
        peer_groups=category_count("risk_rating") * 2,
    ),
)


@dataclass(frozen=True)
class AnomalyModel:
    """Rarity scores per feature and bin: the log ratio of the peer group's largest bin count to the bin's count."""

    surprises: dict[str, list[float]]

    @classmethod
    def fit(cls, loans: DataFrame) -> Self:
        """Fit the histograms by counting loans per bin. There are under 3,000 bins, regardless of input size."""
        binned = _with_bin_indices(loans).select(
            *(feature.name for feature in _BINNED_FEATURES)
        )
        counts = {
            feature.name: np.zeros((feature.peer_groups, _NUM_BINS))
            for feature in _BINNED_FEATURES
        }
        for name, bin_index, row_count in (
            binned.unpivot([], None, "aspect", "cell")
            .groupBy("aspect", "cell")
            .count()
            .collect()
        ):
            if bin_index is not None:
                counts[name].flat[bin_index] = row_count
        return cls(
            {
                name: _compute_rarity_scores(histograms)
                for name, histograms in counts.items()
            }
        )

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (0 for the most typical loan), ``main_reason`` and ``is_anomaly``.

        Missing or clearly invalid values add nothing to the score; the data quality checks report those.
        """
        feature_scores = {
            name: F.expr(
                f"coalesce(get(array({format_literals(bin_scores)}), {name}), 0D)"
            )
            for name, bin_scores in self.surprises.items()
        }
        reason_clauses = " ".join(
            f"WHEN {name} THEN {literal(name)}" for name in feature_scores
        )
        scored = (
            _with_bin_indices(loans)
            .withColumns(feature_scores)
            .withColumns(
                {
                    "anomaly_score": F.expr(" + ".join(feature_scores)),
                    "worst": F.greatest(*feature_scores),
                }
            )
        )
        return scored.select(
            *loans.columns,
            "anomaly_score",
            F.expr(f"CASE worst WHEN 0 THEN NULL {reason_clauses} END AS main_reason"),
            (F.col("anomaly_score") >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        )


def _with_bin_indices(loans: DataFrame) -> DataFrame:
    with_features = loans.selectExpr(
        "*",
        *(
            f"{category_index_sql(column)} AS {column}_no"
            for column in _CATEGORICAL_COLUMNS
        ),
        *(f"{feature.value} AS {feature.name}" for feature in _BINNED_FEATURES),
    )
    return with_features.withColumns(
        {feature.name: F.expr(feature.cell_sql) for feature in _BINNED_FEATURES}
    )


def _compute_rarity_scores(histograms: np.ndarray) -> list[float]:
    """Return each bin's rarity score, smoothing adjacent bins so random gaps among common values don't score high."""
    padded = np.pad(histograms, ((0, 0), (1, 1)), mode="edge")
    smoothed = (padded[:, :-2] + 2 * histograms + padded[:, 2:]) / 4 + 0.1
    return (
        np.log(smoothed.max(axis=1, keepdims=True) / smoothed).round(3).ravel().tolist()
    )
