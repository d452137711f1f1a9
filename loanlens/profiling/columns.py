"""Exact column profiling and format validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanlens.functions.dates import parse_date_sql, is_timestamp_sql
from loanlens.functions.numbers import nan_to_null
from loanlens.functions.sql import literal, quoted
from loanlens.functions.text import format_mask_sql
from loanlens.operators.groups import count_values

# Maps each fixed-format column to a SQL predicate that is true for well-formed values.
LOAN_FORMATS = {
    "loan_id": r"loan_id RLIKE r'\A[0-9A-F]{8}-[0-9A-F]{3}\z'",
    "customer_id": r"customer_id RLIKE r'\ACUST[0-9]+\z'",
    "origination_date": f"{parse_date_sql('origination_date')} IS NOT NULL",
    "maturity_date": f"{parse_date_sql('maturity_date')} IS NOT NULL",
    "loaded_at": is_timestamp_sql("loaded_at"),
}

_NUMERIC_STATS = {
    "min_value": "min",
    "max_value": "max",
    "mean_value": "avg",
    "stddev_value": "stddev_samp",
}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, distinct count and type-specific statistics.

    String columns report the empty count, length range and mode. Numeric columns report the range, mean and sample
    standard deviation. Basic aggregates take one scan; the rest come from a single frequency table.
    """
    df = nan_to_null(df.select(*map(quoted, columns)))
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    stats = _compute_basic_stats(df, numeric_cols).join(
        _compute_frequency_stats(df, numeric_cols), "column_no", "left"
    )
    string_stats = {
        "empty_count": F.zeroifnull("empty_count"),
        "min_length": F.col("min_length"),
        "max_length": F.col("max_length"),
        "top_value": F.col("top.text"),
        "top_count": F.col("top.rows"),
    }
    return stats.select(
        "column_name",
        "row_count",
        "null_count",
        F.zeroifnull("distinct_count").alias("distinct_count"),
        *(
            F.when(~F.col("column_name").isin(*numeric_cols), stat).alias(name)
            for name, stat in string_stats.items()
        ),
        *_NUMERIC_STATS,
    )


def count_malformed_values(
    df: DataFrame, formats: Mapping[str, str] = LOAN_FORMATS
) -> DataFrame:
    """Count malformed values by column and format mask (``shape``), with the minimum value as an ``example``."""
    malformed = count_values(
        df, {column: f"NOT ({predicate})" for column, predicate in formats.items()}
    )
    return malformed.groupBy(
        "column_name", F.expr(format_mask_sql("value")).alias("shape")
    ).agg(F.sum("row_count").alias("row_count"), F.min("value").alias("example"))


def _compute_basic_stats(df: DataFrame, numeric_cols: set[str]) -> DataFrame:
    """Compute the statistics that do not require value frequencies for each ``column_no``."""
    summaries = []
    for index, name in enumerate(df.columns):
        stat_exprs = (
            f"DOUBLE({f'{function}({quoted(name)})' if name in numeric_cols else 'NULL'}) AS {stat_name}"
            for stat_name, function in _NUMERIC_STATS.items()
        )
        summaries.append(
            f"struct({index} AS column_no, {literal(name)} AS column_name, count(*) AS row_count,"
            f" count(*) - count({quoted(name)}) AS null_count, {', '.join(stat_exprs)})"
        )
    return df.selectExpr(f"array({', '.join(summaries)}) AS summaries").select(
        F.inline("summaries")
    )


def _compute_frequency_stats(df: DataFrame, numeric_cols: set[str]) -> DataFrame:
    """Compute statistics from value frequencies for each ``column_no`` that has non-null values."""
    # Fill the unused text or number field with a constant, since a null grouping key bypasses Spark's fast hash map.
    stack_args = (
        (
            f"{index}, '', DOUBLE({quoted(name)})"
            if name in numeric_cols
            else f"{index}, STRING({quoted(name)}), 0D"
        )
        for index, name in enumerate(df.columns)
    )
    return (
        df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (column_no, text, number)"
        )
        .dropna()
        .groupBy("column_no", "text", "number")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            F.count("*").alias("distinct_count"),
            F.expr("sum(rows) FILTER (WHERE text = '') AS empty_count"),
            F.expr("min(char_length(text)) AS min_length"),
            F.expr("max(char_length(text)) AS max_length"),
            F.expr("min(struct(-rows AS rank, text, rows)) AS top"),
        )
    )
