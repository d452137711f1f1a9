"""The data quality ``Check`` class and builders for common check types.

A check is a SQL predicate plus metadata, so it works on any batch or streaming table, and any number of
checks can share one scan. To register a new rule, add its ``Check`` to the list passed to a job.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass

from loanlens.functions.dates import parse_date_sql
from loanlens.functions.sql import literal, format_literals, quoted
from loanlens.quality.grading import FAIL_RATE, WARN_RATE

logger = logging.getLogger(__name__)


class MissingColumnError(ValueError):
    """Raised when a required check references a column that is missing from the table."""


@dataclass(frozen=True)
class Check:
    """A data quality rule applied to one column.

    :param fails: SQL predicate that is true for a failing row. A null result passes, and NaN is treated as null.
        ``None`` makes this a uniqueness check, which fails every occurrence of a value after the first.
    :param scope: SQL predicate that selects the rows to check.
    :param also_reads: additional columns referenced by ``fails`` and ``scope``.
    :param skip_if_absent: skip the check instead of raising an error if one of its columns is missing.
    :param skip_if_unused: omit the result instead of reporting a pass if no rows are in scope.
    :param failed_text: details message when rows fail. ``{n}`` is replaced with the failure count and
        ``{values}`` with a list of the distinct failing values.
    :param passed_text: details message when no rows fail.
    """

    name: str
    column: str
    fails: str | None
    _: KW_ONLY
    scope: str = "true"
    also_reads: tuple[str, ...] = ()
    skip_if_absent: bool = False
    skip_if_unused: bool = False
    warn_rate: float = WARN_RATE
    fail_rate: float = FAIL_RATE
    failed_text: str = "{n} records failed"
    passed_text: str = "All records pass"

    @property
    def label(self) -> str:
        """The identifier used in a row's list of failed checks."""
        return f"{self.name}:{self.column}"

    @property
    def is_uniqueness(self) -> bool:
        """Whether this is a uniqueness check rather than a row-level check."""
        return self.fails is None

    @property
    def fails_in_scope(self) -> str:
        """The SQL predicate for rows that are in scope and fail. Only defined for row-level checks."""
        if self.is_uniqueness:
            raise ValueError(
                f"{self.label} compares rows with each other and has no row condition"
            )
        return f"(({self.scope}) AND ({self.fails}))"


def not_null(name: str, column: str, **options) -> Check:
    """Build a check that values are neither null nor NaN."""
    return Check(name, column, f"{quoted(column)} IS NULL", **options)


def unique(name: str, column: str, **options) -> Check:
    """Build a check that values are unique, treating nulls as equal."""
    return Check(name, column, None, **options)


def in_range(
    name: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    **options,
) -> Check:
    """Build a check that numeric values are within inclusive bounds. Either bound may be omitted."""
    return Check(name, column, _out_of_range_sql(quoted(column), low, high), **options)


def has_length(
    name: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    **options,
) -> Check:
    """Build a check that string length, in code points, is within inclusive bounds."""
    return Check(
        name,
        column,
        _out_of_range_sql(f"char_length({quoted(column)})", low, high),
        **options,
    )


def in_set(name: str, column: str, allowed: Iterable[str | None], **options) -> Check:
    """Build a check that each value exactly matches one of ``allowed``."""
    codes = format_literals(code for code in allowed if code is not None)
    return Check(
        name,
        column,
        f"{quoted(column)} {f'NOT IN ({codes})' if codes else 'IS NOT NULL'}",
        **options,
    )


def matches_regex(name: str, column: str, pattern: str, **options) -> Check:
    """Build a check that strings fully match a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    pattern_literal = (
        literal(anchored) if "'" in pattern or "$" in pattern else f"r'{anchored}'"
    )
    return Check(
        name, column, f"{quoted(column)} NOT RLIKE {pattern_literal}", **options
    )


def date_after(name: str, column: str, earlier: str, **options) -> Check:
    """Build a check that a date string is after the one in ``earlier``. Rows with an unparseable date pass."""
    # Valid dates sort lexicographically, so only the few out-of-order rows need parsing.
    out_of_order = f"{quoted(column)} <= {quoted(earlier)}"
    fails = f"{out_of_order} AND {parse_date_sql(column)} IS NOT NULL AND {parse_date_sql(earlier)} IS NOT NULL"
    return Check(name, column, fails, also_reads=(earlier,), **options)


def get_applicable_checks(
    checks: Iterable[Check], columns: Sequence[str]
) -> list[Check]:
    """Return the checks that can run on a table with the given columns.

    :raises MissingColumnError: if a required check references a missing column. Raised before any job starts.
    """
    applicable = []
    for check in checks:
        missing_cols = ", ".join(
            name for name in (check.column, *check.also_reads) if name not in columns
        )
        if not missing_cols:
            applicable.append(check)
        elif check.skip_if_absent:
            logger.warning(
                "Skipping %s: the table has no column %s", check.label, missing_cols
            )
        else:
            raise MissingColumnError(
                f"{check.label} cannot run: the table has no column {missing_cols}"
            )
    return applicable


def _out_of_range_sql(expr: str, low: float | None, high: float | None) -> str:
    conditions = [
        f"{expr} {op} {literal(bound)}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return " OR ".join(conditions) or "false"
