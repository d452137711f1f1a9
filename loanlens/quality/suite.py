"""Run a suite of checks on a table, producing counts, a grade and a detail message for each check."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import nan_to_null
from loanlens.functions.sql import literal, quoted
from loanlens.operators.groups import top_k_per_key
from loanlens.quality.checks import Check, get_applicable_checks
from loanlens.quality.counting import (
    RESULT_COLUMNS,
    sum_partial_counts,
    graded,
    lookup_by_check,
    compute_partial_counts,
    count_aggregates,
)
from loanlens.quality.standard import STANDARD_CHECKS
from loanlens.schemas import DQ_RESULTS

# Detail messages are truncated with "..." after this many failing values. Counts are not affected.
MAX_LISTED_VALUES = 100


@dataclass(frozen=True)
class Run:
    """Metadata identifying a check run in the history table. ``checked_at`` is a naive UTC timestamp."""

    run_id: str
    checked_at: datetime
    table_name: str = "raw_loans"

    def __post_init__(self):
        if self.checked_at.tzinfo is not None:
            object.__setattr__(
                self, "checked_at", self.checked_at.astimezone(UTC).replace(tzinfo=None)
            )

    @classmethod
    def starting_now(cls, table_name: str = "raw_loans") -> Self:
        """Create a run at the current time, with a timestamp-based ID so that IDs sort chronologically."""
        now = datetime.now(UTC)
        run_id = f"RUN{now:%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:4].upper()}"
        return cls(run_id, now.replace(microsecond=0), table_name)

    def stamp(self, results: DataFrame) -> DataFrame:
        """Add this run's metadata to :func:`run_checks` results and select the history table's columns."""
        metadata_columns = {
            name: F.expr(literal(value)) for name, value in asdict(self).items()
        }
        return results.withColumns(metadata_columns).select(*DQ_RESULTS.names)

    def owns_row(self) -> Column:
        """Return a predicate that matches this run's rows in the history table."""
        return F.expr(
            " AND ".join(
                f"{name} = {literal(value)}" for name, value in asdict(self).items()
            )
        )


def run_checks(
    df: DataFrame,
    checks: Iterable[Check] = STANDARD_CHECKS,
    per: Sequence[str] = (),
    row_key: str = "row_id",
) -> DataFrame:
    """Run the checks and return ``RESULT_COLUMNS`` and ``details`` for each, in the order given.

    :param per: columns that identify a load. Loads are checked independently but share the same scans.
    :param row_key: column used to order the failing values. If ``df`` lacks it, they are sorted by value.
    """
    checks = get_applicable_checks(checks, df.columns)
    partial_counts = compute_partial_counts(df, checks, per).withColumn(
        "offenders", F.lit("")
    )
    checks_with_values = {
        check_no: check
        for check_no, check in enumerate(checks)
        if "{values}" in check.failed_text
    }
    if checks_with_values:
        partial_counts = partial_counts.unionByName(
            _aggregate_failing_values(df, checks_with_values, per, row_key),
            allowMissingColumns=True,
        )
    if not per:
        # Only a row or two per check remain, so use one partition to aggregate and sort without another shuffle.
        partial_counts = partial_counts.coalesce(1)
    totals = partial_counts.groupBy(*per, "check_no").agg(
        *count_aggregates(), F.max("offenders").alias("offenders")
    )
    results = graded(totals, checks).orderBy(*per, "check_no")
    return results.select(
        *per, *RESULT_COLUMNS, _details_column(checks).alias("details")
    )


def grade_checks(df: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS) -> DataFrame:
    """Run the checks like :func:`run_checks`, but omit ``details`` to avoid the scan for failing values."""
    checks = get_applicable_checks(checks, df.columns)
    return graded(
        sum_partial_counts(compute_partial_counts(df, checks).coalesce(1)), checks
    ).select(*RESULT_COLUMNS)


def _details_column(checks: Sequence[Check]) -> Column:
    records_failed = F.col("records_failed")
    message = F.replace(
        lookup_by_check(check.failed_text for check in checks),
        F.lit("{n}"),
        records_failed.cast("string"),
    )
    message = F.replace(message, F.lit("{values}"), F.col("offenders"))
    return F.when(records_failed > 0, message).otherwise(
        lookup_by_check(check.passed_text for check in checks)
    )


def _aggregate_failing_values(
    df: DataFrame, checks: Mapping[int, Check], per: Sequence[str], row_key: str
) -> DataFrame:
    """Format the distinct failing values per load and check as "['x', 'y']", ordered by first occurrence."""
    value_structs = ", ".join(
        f"struct({check_no} AS check_no, IF({check.fails_in_scope}, STRING({quoted(check.column)}), NULL) AS value)"
        for check_no, check in checks.items()
    )
    position = F.col(row_key) if row_key in df.columns else F.lit(0)
    group_keys = [*per, "check_no"]
    failing_values = (
        nan_to_null(df)
        .filter(" OR ".join(check.fails_in_scope for check in checks.values()))
        .select(
            *per, position.alias("position"), F.expr(f"inline(array({value_structs}))")
        )
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(F.min("position").alias("position"))
    )
    ranked_values = top_k_per_key(
        failing_values,
        group_keys,
        ["position", "value"],
        MAX_LISTED_VALUES + 1,
        rank="place",
    )
    entry = F.when(
        F.col("place") <= MAX_LISTED_VALUES, F.format_string("'%s'", "value")
    ).otherwise("...")
    entries = F.sort_array(F.collect_list(F.struct("place", entry.alias("entry"))))[
        "entry"
    ]
    return ranked_values.groupBy(*group_keys).agg(
        F.format_string("[%s]", F.array_join(entries, ", ")).alias("offenders")
    )
