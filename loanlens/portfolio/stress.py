"""Stress tests: the expected loss of the active portfolio, in USD, under adverse scenarios."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sql import literal
from loanlens.portfolio.currency import with_usd_amounts
from loanlens.portfolio.summaries import filter_active_loans


@dataclass(frozen=True)
class Scenario:
    """A stress scenario that multiplies PD by ``pd_factor`` and adds ``lgd_shift`` to LGD, capping both at 1."""

    name: str
    pd_factor: float
    lgd_shift: float

    @property
    def loss_share_sql(self) -> str:
        """SQL expression for a loan's expected loss as a fraction of its exposure."""
        return f"least(pd_score * {literal(self.pd_factor)}, 1) * least(lgd_score + {literal(self.lgd_shift)}, 1)"


# Default probability roughly doubles per rating notch, so adverse and severe model one- and two-notch downgrades.
SCENARIOS = (
    Scenario("baseline", 1.0, 0.0),
    Scenario("adverse", 2.0, 0.05),
    Scenario("severe", 4.0, 0.15),
)


def run_stress_test(
    loans: DataFrame,
    fx_rates: DataFrame,
    scenarios: Sequence[Scenario] = SCENARIOS,
    group_cols: Sequence[str] = ("sector",),
) -> DataFrame:
    """Compute the exposure at default and expected loss of active loans for each segment and scenario.

    Amounts are converted at the exchange rate effective on each loan's origination date. Loans without a rate, or
    without valid scores and exposure, are counted in ``unpriced_loans`` instead. All scenarios share one scan.
    """
    is_valid_sql = "pd_score BETWEEN 0 AND 1 AND lgd_score BETWEEN 0 AND 1 AND exposure_at_default >= 0"
    exposures = with_usd_amounts(filter_active_loans(loans), fx_rates).withColumn(
        "exposure",
        F.expr(f"IF({is_valid_sql}, exposure_at_default * usd_per_unit, NULL)"),
    )
    losses_sql = ", ".join(
        f"struct({literal(scenario.name)} AS scenario, sum({scenario.loss_share_sql} * exposure) AS expected_loss_usd)"
        for scenario in scenarios
    )
    segment_totals = exposures.groupBy(*group_cols).agg(
        F.count("*").alias("loan_count"),
        F.expr("count_if(exposure IS NULL) AS unpriced_loans"),
        F.sum("exposure").alias("exposure_usd"),
        F.expr(f"array({losses_sql}) AS losses"),
    )
    return segment_totals.select("*", F.inline("losses")).select(
        *group_cols,
        "scenario",
        "loan_count",
        "unpriced_loans",
        "exposure_usd",
        "expected_loss_usd",
        F.try_divide("expected_loss_usd", "exposure_usd").alias("loss_rate"),
    )
