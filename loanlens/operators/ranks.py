"""Rank statistics per group, without sorting a whole group in one task.

For ``n`` values in ascending order, the quantile for a probability ``share`` is the value at rank ``ceil(share * n)``.
"""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.operators.lookup import lookup
from loanlens.operators.sequences import BLOCK, with_blocks
from loanlens.sources.scratch import checkpoint


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, with its non-null ``value_count`` and a column for each of the named ``quantiles``.

    Values are range-partitioned into blocks. The block sizes determine which blocks contain the target ranks,
    and only the values in those blocks are shuffled and sorted.

    :param weight: an optional frequency weight column. By default each row counts once.
    """
    values = df.select(*keys, column, F.expr(weight or "1").alias("row_count")).dropna(
        subset=column
    )
    bucketed = with_blocks(values, keys, [column])
    row_count = F.sum("row_count").alias("row_count")
    blocks = _with_rank_offsets(
        bucketed.groupBy(*keys, BLOCK).agg(row_count), keys, BLOCK
    )
    target_blocks = blocks.filter(
        reduce(operator.or_, map(_contains_quantile, quantiles.values()))
    ).drop("row_count")

    block_window = Window.partitionBy(*keys, BLOCK).orderBy(column)
    candidates = (
        lookup(bucketed, target_blocks, [*keys, BLOCK], "inner")
        .groupBy(*target_blocks.columns, column)
        .agg(row_count)
        .withColumn(
            "_before",
            F.col("_before") + _exclusive_running_sum("row_count", block_window),
        )
    )
    return _aggregate_quantiles(candidates, keys, column, quantiles)


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Like :func:`exact_quantiles`, for a histogram: a bounded number of values per group with their ``row_count``."""
    return _aggregate_quantiles(
        _with_rank_offsets(histogram, keys, column), keys, column, quantiles
    )


def compute_classification_metrics(
    df: DataFrame, keys: Sequence[str], score_column: str, label_column: str
) -> DataFrame:
    """Compute per-group metrics for predicted probabilities against labels of 0 or 1; neither may be null.

    The columns are ``cases``, ``positives``, ``mean_score``, ``observed_rate``, ``brier_score`` and ``auc``. AUC is
    the probability that a positive outscores a negative, with ties counting half, or null if either class is absent.
    Pairs are counted from running totals over the distinct scores, within and then across blocks, never materialized.
    """
    label_counts = df.groupBy(*keys, F.col(score_column).alias("_score")).agg(
        F.count_if(F.col(label_column) == 1).alias("positives"),
        F.count_if(F.col(label_column) == 0).alias("negatives"),
    )
    score_stats = with_blocks(checkpoint(label_counts), keys, ["_score"]).selectExpr(
        "*",
        "positives / 2 * negatives AS wins",
        "_score * (positives + negatives) AS score_sum",
        "positives * pow(1 - _score, 2) + negatives * pow(_score, 2) AS squared_error",
    )
    group_stats = _merge_partial_auc_stats(
        _merge_partial_auc_stats(score_stats, [*keys, BLOCK], "_score"), keys, BLOCK
    )
    return group_stats.withColumn("cases", F.expr("positives + negatives")).selectExpr(
        *keys,
        "cases",
        "positives",
        "score_sum / cases AS mean_score",
        "positives / cases AS observed_rate",
        "squared_error / cases AS brier_score",
        "try_divide(wins, DOUBLE(positives) * negatives) AS auc",
    )


def _with_rank_offsets(bins: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add the group's total ``value_count`` and ``_before``, the number of values in all preceding bins."""
    group_window = Window.partitionBy(*keys)
    return bins.withColumns(
        {
            "value_count": F.sum("row_count").over(group_window),
            "_before": _exclusive_running_sum("row_count", group_window.orderBy(order)),
        }
    )


def _contains_quantile(share: float) -> Column:
    target_rank = F.greatest(
        F.ceil(F.col("value_count") * Decimal(str(share))), F.lit(1)
    )
    return (target_rank - F.col("_before")).between(1, F.col("row_count"))


def _aggregate_quantiles(
    values: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    agg_exprs = (
        F.max(F.when(_contains_quantile(share), F.col(column))).alias(name)
        for name, share in quantiles.items()
    )
    return values.groupBy(*keys, "value_count").agg(*agg_exprs)


def _merge_partial_auc_stats(
    partial_stats: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Sum partial stats per key, adding the concordant pairs of each row's positives and earlier negatives to ``wins``."""
    lower_negatives = _exclusive_running_sum(
        "negatives", Window.partitionBy(*keys).orderBy(order)
    ).cast("double")
    grouped = partial_stats.withColumn(
        "wins", F.col("wins") + F.col("positives") * lower_negatives
    ).groupBy(*keys)
    sum_columns = ("positives", "negatives", "wins", "score_sum", "squared_error")
    return grouped.agg(*(F.sum(name).alias(name) for name in sum_columns))


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
