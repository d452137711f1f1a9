"""Per-key deduplication, top-k and counts. Each task partially aggregates its rows before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.sql import literal, quoted
from loanlens.session import get_shuffle_partitions

FIRST_ROW = "_first_row"
KEY_ROW_COUNT = "_key_rows"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key according to the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, F.max)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows for each key, numbered from 1 in the column ``rank``.

    Spark pushes the row number filter below the shuffle, so a task emits at most ``k`` rows per key, but only
    for ``k`` up to ``windowGroupLimitThreshold``. Above that, each key is first salted across all partitions and
    limited per salt, so that no task receives a whole group in that case either.
    """

    def take_top_k(rows: DataFrame, *partition_columns: Column | str) -> DataFrame:
        ranked = rows.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(*partition_columns).orderBy(*order)),
        )
        return ranked.filter(F.col(rank) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns)),
            F.lit(get_shuffle_partitions(spark)),
        )
        df = take_top_k(df.withColumn("_share", salt), *keys, "_share").drop(
            "_share", rank
        )
    return take_top_k(df, *keys)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], row_key: str = "row_id"
) -> DataFrame:
    """Return duplicate keys with their minimum ``row_key`` (``FIRST_ROW``) and row count (``KEY_ROW_COUNT``).

    Nulls compare equal. When most keys are unique, this is a much smaller lookup table than one containing
    every key.
    """
    key_counts = df.groupBy(*map(quoted, keys)).agg(
        F.min(quoted(row_key)).alias(FIRST_ROW), F.count("*").alias(KEY_ROW_COUNT)
    )
    return key_counts.filter(F.col(KEY_ROW_COUNT) > 1)


def count_values(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Count the values of several string columns in one scan, returning ``column_name``, ``value`` and ``row_count``.

    :param predicates: for each column, a SQL predicate selecting the values to count. Nulls are never counted.
    """
    masked = df.selectExpr(
        *(
            f"IF({predicate}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name, predicate in predicates.items()
        )
    )
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in predicates)
    unpivoted = masked.selectExpr(
        f"stack({len(predicates)}, {stack_args}) AS (column_name, value)"
    ).filter("value IS NOT NULL")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    columns = df.columns
    other_columns = [name for name in columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )
