"""Infer candidate quality rules and their thresholds from historical snapshots.

Historical data also contains errors, so rules capture what holds for nearly all rows: frequent codes and format
masks, quartile-based ranges, and rarely violated orderings. Each candidate is a regular ``Check`` that can be
added to a suite. Data collected to the driver is bounded by the number of columns, codes and candidates.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, groupby, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import is_finite, log_bucket_sql, nan_to_null
from loanlens.functions.sql import literal, format_literals, quoted
from loanlens.functions.text import format_mask_sql
from loanlens.operators.groups import count_values
from loanlens.operators.ranks import histogram_quantiles
from loanlens.quality.checks import (
    Check,
    in_range,
    in_set,
    date_after,
    matches_regex,
    not_null,
    unique,
)
from loanlens.quality.counting import (
    sum_partial_counts,
    graded,
    lookup_by_check,
    compute_partial_counts,
)
from loanlens.quality.grading import compute_failure_rate

# Candidates with a higher historical failure rate do not hold consistently enough to be rules.
MAX_ARCHIVE_FAILURE_RATE = 0.08
# Minimum fraction of rows for a code or format mask to count as frequent.
MIN_VALUE_SHARE = 0.005
# Suggest a per-code range only if its log-scale IQR is below this fraction of the whole column's.
MAX_CONDITIONAL_SPREAD = 0.33
# Two numeric columns are treated as proportional if Q3 / Q1 of their ratio is at most this value.
MAX_RATIO_SPREAD = 1.5

_IQR_MULTIPLIER = 2
_GRID_STEP = 0.02
_DATE_SHAPE = "9999-99-99"
# Regex character class for each format mask symbol. Loose masks use X for both digits and uppercase letters.
_CHARACTER_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]", "X": "[0-9A-Z]"}

type _Lists = dict[str, list[str]]
# Quartiles keyed by (expression name, code column, code). Overall quartiles use None for the last two.
type _Quartiles = dict[tuple[str, str | None, str | None], tuple[float, float]]


@dataclass(frozen=True)
class RuleSuggestion:
    """An inferred check with calibrated thresholds, and its historical failure rate."""

    check: Check
    archive_rate: float


def suggest_rules(
    snapshots: DataFrame,
    columns: Sequence[str],
    min_value_share: float = MIN_VALUE_SHARE,
) -> list[RuleSuggestion]:
    """Suggest rules for the string and double ``columns`` of snapshots identified by ``as_of_date``.

    :param min_value_share: minimum fraction of rows for a code or format mask to be allowlisted. Rarer ones are
        treated as errors, so lower this for columns with rare but valid codes. Its inverse bounds the allowlist size.
    """
    if not 0 < min_value_share <= 1:
        raise ValueError("min_value_share must be above 0 and at most 1")
    archive = nan_to_null(snapshots)
    dtypes = dict(archive.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    numeric_cols = [name for name in columns if dtypes[name] == "double"]

    codes, masks = _infer_allowlists(archive, string_cols, min_value_share)
    date_cols = [name for name in masks if masks[name] == [_DATE_SHAPE]]
    candidates = [
        *(not_null("NOT_NULL", name) for name in columns),
        *(unique("UNIQUE", name) for name in string_cols if name.endswith("_id")),
        *(in_set("CODE_LIST", name, codes[name]) for name in codes),
        *(
            matches_regex("FORMAT", name, "|".join(map(_shape_to_regex, masks[name])))
            for name in masks
        ),
        *(
            date_after("DATE_ORDER", later, earlier)
            for later, earlier in permutations(date_cols, 2)
        ),
        *_infer_range_checks(archive, numeric_cols, codes),
        *_infer_ratio_checks(archive, numeric_cols),
    ]
    return _calibrate_thresholds(archive, candidates)


def evaluate_suggestions(
    df: DataFrame, suggestions: Sequence[RuleSuggestion]
) -> DataFrame:
    """Return one row per suggestion with its SQL, historical failure rate, thresholds and result on ``df``."""
    checks = [suggestion.check for suggestion in suggestions]
    return graded(
        sum_partial_counts(compute_partial_counts(df, checks)), checks
    ).select(
        (F.col("check_no") + 1).alias("rule_no"),
        F.col("check_name").alias("rule_kind"),
        "column_name",
        lookup_by_check(check.scope for check in checks)
        .cast("string")
        .alias("applies_where"),
        lookup_by_check(check.fails or "the value repeats" for check in checks)
        .cast("string")
        .alias("fails_where"),
        lookup_by_check(suggestion.archive_rate for suggestion in suggestions)
        .cast("double")
        .alias("archive_rate"),
        lookup_by_check(check.warn_rate for check in checks)
        .cast("double")
        .alias("warn_rate"),
        lookup_by_check(check.fail_rate for check in checks)
        .cast("double")
        .alias("fail_rate"),
        "records_checked",
        "records_failed",
        "failure_rate",
        "status",
    )


def _infer_allowlists(
    archive: DataFrame, columns: Sequence[str], min_share: float
) -> tuple[_Lists, _Lists]:
    """Infer allowlists that cover nearly all of a column's values, trying codes first and then format masks."""
    codes, masks = {}, {}
    pattern_counts = (
        _count_frequent_patterns(archive, columns, min_share) if columns else {}
    )
    for column in columns:
        min_covered_rows = (1 - MAX_ARCHIVE_FAILURE_RATE) * sum(
            pattern_counts[column, "anything"].values()
        )
        for level, allowlists in (
            ("code", codes),
            ("shape", masks),
            ("loose shape", masks),
        ):
            counts = pattern_counts[column, level]
            if counts and sum(counts.values()) >= min_covered_rows:
                allowlists[column] = sorted(counts)
                break
    return codes, masks


def _count_frequent_patterns(
    archive: DataFrame, columns: Sequence[str], min_share: float
) -> dict[tuple[str, str], dict[str, int]]:
    """Return row counts of patterns found in at least ``min_share`` of rows, by column and generalization level."""
    min_rows = max(math.ceil(min_share * archive.count()), 1)
    values = count_values(archive, dict.fromkeys(columns, "true")).withColumn(
        "shape", F.expr(format_mask_sql("value"))
    )
    stack_sql = f"""stack(4,
        'code', IF(row_count >= {min_rows}, value, NULL),
        'shape', shape,
        'loose shape', translate(shape, '9A', 'XX'),
        'anything', '') AS (view, text)"""
    grouped = (
        values.selectExpr("column_name", "row_count", stack_sql)
        .dropna()
        .groupBy("column_name", "view", "text")
    )
    pattern_counts = defaultdict(dict)
    for row in (
        grouped.agg(F.sum("row_count").alias("rows"))
        .filter(F.col("rows") >= min_rows)
        .collect()
    ):
        pattern_counts[row.column_name, row.view][row.text] = row.rows
    return pattern_counts


def _shape_to_regex(shape: str) -> str:
    """Convert a format mask to a regular expression, e.g. A-99 to [A-Z]-[0-9]{2}."""
    runs = (
        (
            _CHARACTER_CLASSES.get(char, char if char in " -" else re.escape(char)),
            len([*run]),
        )
        for char, run in groupby(shape)
    )
    return "".join(
        f"{pattern}{{{length}}}" if length > 1 else pattern for pattern, length in runs
    )


def _infer_range_checks(
    archive: DataFrame, numeric_cols: Sequence[str], codes: _Lists
) -> Iterator[Check]:
    """Yield range checks for each numeric column, plus per-code checks where the range is much narrower."""
    quartiles = _estimate_quartiles(
        archive, {name: quoted(name) for name in numeric_cols}, codes
    )
    for (numeric_col, code_col, code), (q1, q3) in quartiles.items():
        global_q1, global_q3 = quartiles[numeric_col, None, None]
        if code_col is None:
            yield in_range("RANGE", numeric_col, *_compute_tukey_fences(q1, q3))
            if q1 >= 0 and q3 <= 1:
                yield in_range("FRACTION", numeric_col, 0, 1)
        elif min(q1, global_q1) > 0 and math.log(
            q3 / q1
        ) < MAX_CONDITIONAL_SPREAD * math.log(global_q3 / global_q1):
            scope = f"{quoted(code_col)} = {literal(code)}"
            yield in_range(
                "RANGE_BY_CODE",
                numeric_col,
                *_compute_tukey_fences(q1, q3),
                scope=scope,
                also_reads=(code_col,),
            )


def _infer_ratio_checks(
    archive: DataFrame, numeric_cols: Iterable[str]
) -> Iterator[Check]:
    """Yield a range check on the ratio of each pair of roughly proportional numeric columns."""
    pairs = {
        f"try_divide({quoted(numer)}, {quoted(denom)})": (numer, denom)
        for denom, numer in combinations(numeric_cols, 2)
    }
    for (ratio, _, _), (q1, q3) in _estimate_quartiles(
        archive, {ratio: ratio for ratio in pairs}, {}
    ).items():
        if 0 < q3 <= q1 * MAX_RATIO_SPREAD:
            (numer, denom), (low, high) = pairs[ratio], _compute_tukey_fences(q1, q3)
            yield Check(
                "RATIO",
                numer,
                f"{ratio} NOT BETWEEN {literal(low)} AND {literal(high)}",
                also_reads=(denom,),
            )


def _estimate_quartiles(
    archive: DataFrame, expressions: Mapping[str, str], codes: _Lists
) -> _Quartiles:
    """Estimate the quartiles of each named SQL expression, overall and per allowlisted code, in a single scan.

    Each quartile is padded outward by half a bucket, so the estimates enclose the true interquartile range.
    """
    if not expressions:
        return {}
    scopes, scope_exprs = [(None, None)], ["0"]
    for column, allowlist in codes.items():
        map_args = (
            item
            for index, code in enumerate(allowlist, len(scopes))
            for item in (code, index)
        )
        scope_exprs.append(
            f"try_element_at(map({format_literals(map_args)}), {quoted(column)})"
        )
        scopes += [(column, code) for code in allowlist]
    buckets_sql = ", ".join(
        log_bucket_sql(expr, _GRID_STEP) for expr in expressions.values()
    )
    histogram = (
        archive.withColumn("_scopes", F.expr(f"array({', '.join(scope_exprs)})"))
        .selectExpr("_scopes", f"posexplode(array({buckets_sql})) AS (value_no, point)")
        .filter(is_finite(F.col("point")))
        .selectExpr("explode(_scopes) AS scope_no", "value_no", "point")
        .filter("scope_no IS NOT NULL")
        .groupBy("scope_no", "value_no", "point")
        .agg(F.count("*").alias("row_count"))
    )
    quartiles = histogram_quantiles(
        histogram, ["scope_no", "value_no"], "point", {"q1": 0.25, "q3": 0.75}
    )
    names = list(expressions)
    margin = math.expm1(_GRID_STEP / 2)
    return {
        (names[row.value_no], *scopes[row.scope_no]): (
            row.q1 - margin * abs(row.q1),
            row.q3 + margin * abs(row.q3),
        )
        for row in sorted(quartiles.collect())
    }


def _compute_tukey_fences(q1: float, q3: float) -> tuple[float, float]:
    """Compute Tukey's fences to three significant digits, using a log scale if the quartiles are positive."""
    if q1 > 0:
        low = q1 * (q1 / q3) ** _IQR_MULTIPLIER
        high = q3 * (q3 / q1) ** _IQR_MULTIPLIER
    else:
        low = q1 - _IQR_MULTIPLIER * (q3 - q1)
        high = q3 + _IQR_MULTIPLIER * (q3 - q1)
    return min(float(f"{low:.3g}"), q1), max(float(f"{high:.3g}"), q3)


def _calibrate_thresholds(
    archive: DataFrame, candidates: Sequence[Check]
) -> list[RuleSuggestion]:
    """Keep candidates with a low historical failure rate and set thresholds just above their worst snapshot's rate.

    The warning threshold allows for sampling noise: three binomial standard errors plus three rows, based on
    the average snapshot size.
    """
    per_load = sum_partial_counts(
        compute_partial_counts(archive, candidates, ["as_of_date"]), ["as_of_date"]
    ).filter("records_checked > 0")
    check_stats = per_load.groupBy("check_no").agg(
        (F.sum("records_failed") / F.sum("records_checked")).alias("rate"),
        F.max(compute_failure_rate()).alias("worst"),
        F.avg("records_checked").alias("rows"),
    )
    suggestions = []
    for stats in sorted(
        check_stats.filter(F.col("rate") <= MAX_ARCHIVE_FAILURE_RATE).collect()
    ):
        warn_rate = float(
            f"{stats.worst + 3 * math.sqrt(stats.worst / stats.rows) + 3 / stats.rows:.6g}"
        )
        check = replace(
            candidates[stats.check_no], warn_rate=warn_rate, fail_rate=2 * warn_rate
        )
        suggestions.append(RuleSuggestion(check, stats.rate))
    return suggestions
