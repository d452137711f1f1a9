"""User-defined rules, stored in a table and run like the built-in checks."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from loanlens.functions.sql import literal, quoted
from loanlens.quality.checks import (
    Check,
    has_length,
    in_range,
    in_set,
    not_null,
    unique,
)
from loanlens.quality.counting import (
    RESULT_COLUMNS,
    sum_partial_counts,
    graded,
    lookup_by_check,
    compute_partial_counts,
)
from loanlens.quality.grading import FAIL_RATE, WARN_RATE
from loanlens.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

# Rules are inlined into the query plan, so larger catalogues run in batches with one plan per batch.
RULES_PER_PLAN = 1_000

_COLUMN_TYPES: dict[str, type[DataType]] = {
    "NOT_NULL": DataType,
    "UNIQUE": DataType,
    "RANGE": NumericType,
    "LENGTH": StringType,
    "IN_SET": StringType,
}


@dataclass(frozen=True)
class RuleCatalogue:
    """The runnable ``checks`` for a table and the reasons for ``skipped`` rules, both keyed by rule ID."""

    checks: dict[int, Check]
    skipped: dict[int, str]


def load_catalogue(rules: DataFrame, schema: StructType) -> RuleCatalogue:
    """Convert a rule table into checks for the target ``schema``, logging each skipped rule."""
    catalogue = RuleCatalogue({}, {})
    for rule in sorted(rules.collect(), key=lambda row: row.rule_id):
        if reason := _get_skip_reason(rule, schema):
            logger.warning(
                "Skipping rule %s (%s): %s", rule.rule_id, rule.check_name, reason
            )
            catalogue.skipped[rule.rule_id] = reason
        else:
            catalogue.checks[rule.rule_id] = _rule_to_check(rule)
    return catalogue


def run_catalogue(df: DataFrame, catalogue: RuleCatalogue) -> DataFrame:
    """Return one result per runnable rule, graded against that rule's thresholds."""
    batches = [
        dict(batch) for batch in batched(catalogue.checks.items(), RULES_PER_PLAN)
    ]
    if len(batches) < 2:
        return _run_rule_batch(df, catalogue.checks)
    return reduce(
        DataFrame.union, (checkpoint(_run_rule_batch(df, batch)) for batch in batches)
    )


def _run_rule_batch(df: DataFrame, checks_by_id: Mapping[int, Check]) -> DataFrame:
    checks = list(checks_by_id.values())
    rule_id = lookup_by_check(checks_by_id).cast("long").alias("rule_id")
    return graded(
        sum_partial_counts(compute_partial_counts(df, checks)), checks
    ).select(rule_id, *RESULT_COLUMNS)


def _get_skip_reason(rule: Row, schema: StructType) -> str | None:
    if rule.rule_kind not in _COLUMN_TYPES:
        return f"unknown kind {rule.rule_kind}"
    required_cols = [(rule.column_name, _COLUMN_TYPES[rule.rule_kind])]
    if rule.scope_column is not None:
        required_cols.append((rule.scope_column, StringType))
    for column, column_type in required_cols:
        if column not in schema.names:
            return f"no column {column}"
        if not isinstance(schema[column].dataType, column_type):
            return (
                f"column {column} is of type {schema[column].dataType.simpleString()}"
            )
    return None


def _rule_to_check(rule: Row) -> Check:
    options = {
        "warn_rate": _value_or_default(rule.warn_rate, WARN_RATE),
        "fail_rate": _value_or_default(rule.fail_rate, FAIL_RATE),
    }
    if rule.scope_column is not None:
        scope = f"{quoted(rule.scope_column)} = {literal(rule.scope_value)}"
        options |= {"scope": scope, "also_reads": (rule.scope_column,)}
    bounds = _value_or_default(rule.min_value), _value_or_default(rule.max_value)
    match rule.rule_kind:
        case "NOT_NULL":
            return not_null(rule.check_name, rule.column_name, **options)
        case "UNIQUE":
            return unique(rule.check_name, rule.column_name, **options)
        case "RANGE":
            return in_range(rule.check_name, rule.column_name, *bounds, **options)
        case "LENGTH":
            return has_length(rule.check_name, rule.column_name, *bounds, **options)
        case _:
            return in_set(
                rule.check_name, rule.column_name, rule.allowed_values or [], **options
            )


def _value_or_default(
    value: float | None, default: float | None = None
) -> float | None:
    return default if value is None or math.isnan(value) else value
