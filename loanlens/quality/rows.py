"""Row-level validation: flag each row with the checks it fails."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import nan_to_null
from loanlens.functions.sql import literal, format_literals, quoted
from loanlens.functions.text import concat_matching_names
from loanlens.operators.groups import FIRST_ROW, find_duplicate_keys
from loanlens.operators.lookup import join_first_row_keys
from loanlens.quality.checks import Check, get_applicable_checks
from loanlens.quality.standard import STANDARD_CHECKS


def flag_failures(
    df: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS, row_key: str = "row_id"
) -> DataFrame:
    """Convert NaN to null and add ``failed_checks`` and ``failure_count`` to every row.

    ``failed_checks`` holds sorted, comma-separated labels such as 'DATE_LOGIC:maturity_date'. Among duplicates
    in a uniqueness check, the row with the lowest ``row_key`` passes. Without uniqueness checks this is a
    plain projection, so it also works on streaming DataFrames.
    """
    checks = get_applicable_checks(checks, df.columns)
    labels = [check.label for check in checks]
    if len(set(labels)) < len(labels) or any("," in label for label in labels):
        raise ValueError(
            "to flag rows, each check needs a name and column of its own, without commas"
        )

    # Evaluate row-level conditions before any join, so columns that only they use are never shuffled.
    normalized = nan_to_null(df)
    conditions = {
        check.label: check.fails_in_scope for check in checks if not check.is_uniqueness
    }
    failure_count_sql = " + ".join(
        ["0", *(f"IF({condition}, 1, 0)" for condition in conditions.values())]
    )
    flagged = normalized.withColumns(
        {
            "failed_checks": concat_matching_names(conditions),
            "failure_count": F.expr(failure_count_sql),
        }
    )
    for check in checks:
        if check.is_uniqueness:
            duplicate_keys = find_duplicate_keys(
                normalized.filter(check.scope), [check.column], row_key
            )
            joined = join_first_row_keys(
                flagged, duplicate_keys, [check.column], row_key
            )
            is_duplicate = f"({check.scope}) AND {quoted(row_key)} > {FIRST_ROW}"
            flagged = _add_failure(joined, check.label, is_duplicate).drop(FIRST_ROW)
    return flagged


def filter_valid_rows(
    df: DataFrame, checks: Iterable[Check] = STANDARD_CHECKS, row_key: str = "row_id"
) -> DataFrame:
    """Return the rows that pass every check."""
    return (
        flag_failures(df, checks, row_key)
        .filter("failure_count = 0")
        .drop("failed_checks", "failure_count")
    )


def explode_failures(flagged: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Explode ``failed_checks`` into one row per failed check, adding its ``check_no``."""
    labels = format_literals(check.label for check in checks)
    return (
        flagged.withColumn("_label", F.explode(F.split("failed_checks", ",")))
        .filter("_label != ''")
        .withColumn(
            "check_no", F.expr(f"INT(array_position(array({labels}), _label)) - 1")
        )
        .drop("_label")
    )


def _add_failure(flagged: DataFrame, label: str, condition: str) -> DataFrame:
    existing_labels = "split(failed_checks, ',')"
    updated_labels = f"""
        CASE WHEN ({condition}) IS NOT TRUE THEN failed_checks
             WHEN failed_checks = '' THEN {literal(label)}
             ELSE array_join(sort_array(concat({existing_labels}, array({literal(label)}))), ',')
        END"""
    return flagged.withColumns(
        {
            "failed_checks": F.expr(updated_labels),
            "failure_count": F.expr(f"failure_count + IF({condition}, 1, 0)"),
        }
    )
