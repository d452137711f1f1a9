"""Count checked and failed records for each check, for a whole table or per group.

Partial counts are rows of ``check_no`` (an index into the list of checks), ``records_checked`` and
``records_failed``. They are additive, so they can be combined across scans, segments or micro-batches.

All row-level conditions are counted in one aggregation, which shuffles only a few counters per task. Each
uniqueness check scans its column separately, so the only shuffle that grows with the table carries just the key.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import nan_to_null
from loanlens.functions.sql import Scalar, format_literals, quoted
from loanlens.operators.groups import first_per_key
from loanlens.quality.checks import Check
from loanlens.quality.grading import compute_failure_rate, grade, rounded_failure_rate

RESULT_COLUMNS = (
    "check_name",
    "column_name",
    "status",
    "records_checked",
    "records_failed",
    "failure_rate",
)

# Spark disables whole-stage codegen for aggregates with more than 100 fields, and each check uses up to two.
_CHECKS_PER_SCAN = 48


def compute_partial_counts(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    first_by: str | None = None,
) -> DataFrame:
    """Compute partial counts per check and ``by`` group, to be summed with :func:`sum_partial_counts`.

    Uniqueness is checked within each group. If ``first_by`` is set, it is checked across the whole table
    instead, and the occurrence with the lowest value in that column passes.
    """
    df = nan_to_null(df)
    partial_counts = [compute_row_level_counts(df, checks, by)]
    for check_no, check in enumerate(checks):
        if not check.is_uniqueness:
            continue
        in_scope = df.filter(check.scope)
        key = F.expr(quoted(check.column)).alias("_key")
        if first_by is None:
            first_occurrences = in_scope.select(*by, key).distinct()
        else:
            first_occurrences = first_per_key(
                in_scope.select(*by, key, first_by), ["_key"], [first_by]
            )
        partial_counts.append(
            first_occurrences.groupBy(*by).agg(
                *first_occurrence_adjustment(check_no, F.count("*"))
            )
        )
    return reduce(DataFrame.unionByName, partial_counts)


def compute_row_level_counts(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the partial counts that need no cross-row comparison. NaN must already be converted to null.

    Uniqueness checks count every in-scope row as failed; :func:`first_occurrence_adjustment` subtracts the
    first occurrences afterwards.
    """
    batch_counts = []
    for check_batch in batched(enumerate(checks), _CHECKS_PER_SCAN):
        counts_sql = ", ".join(
            _check_counts_sql(check_no, check) for check_no, check in check_batch
        )
        batch_counts.append(
            df.groupBy(*by)
            .agg(F.expr(f"array({counts_sql}) AS tallies"))
            .select(*by, F.inline("tallies"))
        )
    if not batch_counts:
        return df.limit(0).select(*by, *first_occurrence_adjustment(0, F.lit(0)))
    return reduce(DataFrame.unionByName, batch_counts)


def first_occurrence_adjustment(
    check_no: int, first_occurrence_count: Column
) -> list[Column]:
    """Return partial count columns that subtract first occurrences from a uniqueness check's failures."""
    return [
        F.lit(check_no).alias("check_no"),
        F.lit(0).cast("long").alias("records_checked"),
        (-first_occurrence_count).cast("long").alias("records_failed"),
    ]


def count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum ``records_checked`` and ``records_failed``."""
    return [F.sum(name).alias(name) for name in ("records_checked", "records_failed")]


def sum_partial_counts(partial_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts into one row per group and check."""
    return partial_counts.groupBy(*by, "check_no").agg(*count_aggregates())


def lookup_by_check(values: Iterable[Scalar]) -> Column:
    """Look up the value for each row's ``check_no``. ``values`` must be in the same order as the checks."""
    return F.expr(f"array({format_literals(values)})[check_no]")


def check_name_columns(checks: Sequence[Check]) -> list[Column]:
    """Return the ``check_name`` and ``column_name`` columns for each row's ``check_no``."""
    return [
        lookup_by_check(check.name for check in checks)
        .cast("string")
        .alias("check_name"),
        lookup_by_check(check.column for check in checks)
        .cast("string")
        .alias("column_name"),
    ]


def graded(totals: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the remaining ``RESULT_COLUMNS`` to the totals, dropping ``skip_if_unused`` checks with no rows in scope."""
    thresholds = lookup_by_check(check.warn_rate for check in checks), lookup_by_check(
        check.fail_rate for check in checks
    )
    is_reported = (F.col("records_checked") > 0) | ~lookup_by_check(
        check.skip_if_unused for check in checks
    )
    return totals.filter(is_reported).select(
        "*",
        *check_name_columns(checks),
        grade(compute_failure_rate(), *thresholds).alias("status"),
        rounded_failure_rate().alias("failure_rate"),
    )


def _check_counts_sql(check_no: int, check: Check) -> str:
    failure_condition = check.scope if check.is_uniqueness else check.fails_in_scope
    return (
        f"struct({check_no} AS check_no, count_if({check.scope}) AS records_checked,"
        f" count_if({failure_condition}) AS records_failed)"
    )
