"""Outlier detection using bounds estimated from the uncleaned data."""

import math
import sys
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanlens.codes import RATINGS
from loanlens.functions.numbers import nan_to_null
from loanlens.functions.ratings import notch_sql
from loanlens.functions.sql import format_literals
from loanlens.operators.lookup import lookup
from loanlens.operators.ranks import exact_quantiles
from loanlens.sources.scratch import checkpoint
from loanlens.sources.tables import create_small_dataframe

# Bounds are inclusive; this tolerance prevents floating-point error from excluding a score on the boundary.
_LIMIT_TOLERANCE = 1e-14
# With the origin this many standard deviations from the mean, the variance loses two of its 16 significant digits.
_MAX_ORIGIN_DEVIATIONS = 10


def find_amount_outliers(loans: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return loans whose positive amount is an outlier for their product, with ``side`` set to LOW or HIGH.

    Amounts are roughly log-normal, so Tukey's fences are computed on a log scale: ``iqr_multiplier`` times the
    interquartile range below Q1 and above Q3, using exact quartiles.
    """
    positive = (
        nan_to_null(loans)
        .filter("loan_amount > 0")
        .select("row_id", "loan_id", "loan_type", "loan_amount")
    )
    quartiles = exact_quantiles(
        positive, ["loan_type"], "loan_amount", {"q1": 0.25, "q3": 0.75}
    )
    factor = F.pow(F.col("q3") / F.col("q1"), iqr_multiplier)
    fences = quartiles.select(
        "loan_type",
        (F.col("q1") / factor).alias("lower_limit"),
        (F.col("q3") * factor).alias("upper_limit"),
    )
    is_outlier = F.expr("loan_amount < lower_limit OR loan_amount > upper_limit")
    return lookup(
        positive, fences, ["loan_type"], "inner", where=is_outlier, spread_by=["row_id"]
    ).withColumn("side", F.expr("IF(loan_amount < lower_limit, 'LOW', 'HIGH')"))


def compute_score_bands(loans: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute the expected range of default probabilities for each rating using sigma clipping.

    Iteratively drops scores more than ``n_sigma`` population standard deviations from the inlier mean until
    convergence. Each iteration scans a table of distinct scores rather than the loans, and collects one row
    per unconverged rating. Infinite scores are counted but are never inliers.
    """
    rated = loans.selectExpr(
        f"{notch_sql('risk_rating')} AS notch", "pd_score"
    ).dropna()
    scores = checkpoint(
        rated.groupBy("notch", "pd_score").agg(F.count("*").alias("rows"))
    )
    counts = dict(scores.groupBy("notch").sum("rows").collect())

    bands = dict.fromkeys(counts, _ScoreBand())
    unconverged = dict(bands)
    while unconverged:
        updated = {
            row.notch: bands[row.notch].revised(row, n_sigma)
            for row in _aggregate_inliers(scores, unconverged)
        }
        bands |= updated
        unconverged = {
            notch: band for notch, band in updated.items() if not band.is_settled
        }

    rows = [
        (RATINGS[notch], count, *bands[notch].figures)
        for notch, count in sorted(counts.items())
    ]
    schema = (
        "risk_rating string, score_count bigint, kept_count bigint, mean_pd double,"
        " lower_limit double, upper_limit double"
    )
    return create_small_dataframe(loans.sparkSession, rows, schema)


@dataclass(frozen=True)
class _ScoreBand:
    """Sigma-clipping state: the current inlier range and, after convergence, its count, mean and bounds.

    Scores are centered on ``origin``, since a sum of squares is only numerically stable near the mean.
    """

    keep_from: float = -sys.float_info.max
    keep_to: float = sys.float_info.max
    origin: float = 0.0
    figures: tuple = (0, None, None, None)
    is_settled: bool = False

    def revised(self, stats: Row, n_sigma: float) -> Self:
        """Return the band after one iteration. If the origin is too far from the mean, only recenter it."""
        if stats.lowest == stats.highest:
            return replace(
                self,
                figures=(stats.rows, stats.lowest, stats.lowest, stats.lowest),
                is_settled=True,
            )
        shift = stats.offsets / stats.rows
        mean = self.origin + shift
        variance = max(stats.squares / stats.rows - shift * shift, 0)
        if shift * shift > _MAX_ORIGIN_DEVIATIONS**2 * variance and mean != self.origin:
            return replace(self, origin=mean)

        margin = n_sigma * math.sqrt(variance)
        tolerance = _LIMIT_TOLERANCE * (margin + abs(mean))
        lower = max(stats.lowest, mean - margin - tolerance)
        upper = min(stats.highest, mean + margin + tolerance)
        if (lower, upper) != (stats.lowest, stats.highest):
            return replace(self, keep_from=lower, keep_to=upper)
        summary = stats.rows, mean, min(mean - margin, lower), max(mean + margin, upper)
        return replace(self, figures=summary, is_settled=True)


def _aggregate_inliers(scores: DataFrame, bands: dict[int, _ScoreBand]) -> list[Row]:
    lower, upper, origin = (
        _rating_lookup_sql(
            {notch: getattr(band, field) for notch, band in bands.items()}
        )
        for field in ("keep_from", "keep_to", "origin")
    )
    return (
        scores.filter(f"pd_score BETWEEN {lower} AND {upper}")
        .withColumn("offset", F.expr(f"pd_score - {origin}"))
        .groupBy("notch")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sum(rows * offset) AS offsets"),
            F.expr("sum(rows * offset * offset) AS squares"),
            F.expr("min(pd_score) AS lowest"),
            F.expr("max(pd_score) AS highest"),
        )
        .collect()
    )


def _rating_lookup_sql(values: dict[int, float]) -> str:
    """Build SQL that looks up a value by the row's rating notch, returning null if there is no entry."""
    return f"CAST(array({format_literals(values.get(notch) for notch in range(len(RATINGS)))}) AS ARRAY<DOUBLE>)[notch]"
