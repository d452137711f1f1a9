"""Fast profiling of very large tables using sketches whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loanlens.functions.sql import literal, quoted
from loanlens.operators.groups import count_values
from loanlens.schemas import DATE, STRING, LONG, build_schema
from loanlens.session import get_shuffle_partitions
from loanlens.snapshots.panel import count_snapshot_rows
from loanlens.sources.parts import NumberedParts

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_SKETCH_SCHEMA = build_schema(
    as_of_date=DATE, column_name=STRING, value_count=LONG, sketch=BinaryType()
)


class DistinctSketches:
    """Persisted HyperLogLog sketches per snapshot and key column, for distinct counts over any snapshot range."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = ("loan_id", "customer_id"),
    ):
        self.columns = columns
        self._table = NumberedParts(spark, f"{folder}/sketches", _SKETCH_SCHEMA)

    def add_loads(self, snapshots: DataFrame) -> None:
        """Append sketches for each new ``as_of_date``. The filter avoids scanning snapshots already processed."""
        new_snapshots = snapshots.filter(
            ~F.col("as_of_date").isin(*count_snapshot_rows(self._table.read()))
        )
        # Hash values first so that empty strings are counted; hll_sketch_agg would otherwise ignore them.
        summaries = ", ".join(
            f"struct({literal(name)} AS column_name, count({quoted(name)}) AS value_count,"
            f" hll_sketch_agg(IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)})), {_HLL_BITS}) AS sketch)"
            for name in self.columns
        )
        per_load = new_snapshots.groupBy("as_of_date").agg(
            F.expr(f"array({summaries}) AS summaries")
        )
        self._table.append(per_load.select("as_of_date", F.inline("summaries")))

    def estimates(self) -> DataFrame:
        """Estimate per-snapshot and cumulative distinct counts using only the persisted sketches."""
        cumulative_window = Window.partitionBy("column_name").orderBy("as_of_date")
        return self._table.read().select(
            "as_of_date",
            "column_name",
            "value_count",
            F.hll_sketch_estimate("sketch").alias("distinct_in_load"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("distinct_to_date"),
        )


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one ``estimate`` per group, numeric column and percentile, within ``rank_error`` of the true rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.unpivot(list(group_cols), list(columns), "column_name", "value")
        .dropna(subset="value")
        .groupBy(*group_cols, "column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, round(1 / rank_error)).alias(
                "estimate"
            ),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .select(
            *group_cols,
            "column_name",
            "value_count",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select(*group_cols, "column_name", "percentile", "value_count", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values of string columns that occur in at least ``min_share`` of rows, with their ``row_count``.

    A fixed-size Misra-Gries summary finds candidates with no false negatives. A second scan counts only
    those candidates, which removes false positives and gives exact counts.
    """
    total_rows = df.count()
    hashes = df.select(
        *(
            F.xxhash64(quoted(name)).alias(f"hash_{index}")
            for index, name in enumerate(columns)
        )
    )
    # A single task merges the summaries, so coalesce to the cluster's parallelism instead of building one per file.
    spark = df.sparkSession
    hashes = hashes.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )
    candidates = hashes.freqItems(hashes.columns, support=min_share * 0.8).first()
    candidate_filters = {
        name: f"xxhash64({quoted(name)}) IN ({', '.join(f'{value}L' for value in values) or 'NULL'})"
        for name, values in zip(columns, candidates, strict=True)
    }
    value_counts = count_values(df, candidate_filters).withColumn(
        "total_rows", F.lit(total_rows).cast("long")
    )
    return value_counts.filter(F.try_divide("row_count", "total_rows") >= min_share)
