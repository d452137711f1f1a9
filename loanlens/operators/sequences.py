"""Skew-resistant window operations that never put all rows of a hot key into one task.

A window partitioned only by key sorts that key's rows in a single task. Here, long sequences are first split
into blocks of consecutive rows and processed in two passes, each a window over sub-partitions (``_lane``) of a key:

1. Each block is its own sub-partition. This resolves all rows except those at block boundaries.
2. The boundary rows of all blocks move to a shared sub-partition and are recomputed. Other rows stay in their block.

The results are identical to those of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.session import get_shuffle_partitions
from loanlens.sources.scratch import checkpoint

type Measures = Mapping[str, Callable[[str], Column]]

BLOCK = "_block"
MIN_BLOCK_ROWS = 500
# Blocks must be much longer than the lookback, or most rows of a hot key would land in the boundary sub-partition.
BLOCK_ROWS_PER_REACH = 20
MAX_SPLIT_POINTS = 2**17 - 1
# Random split points produce very uneven blocks, so many blocks are needed to balance the partitions.
_BLOCKS_PER_PARTITION = 16
_BOUNDARY_PARTITION = -1


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add the ``BLOCK`` column, a non-decreasing index that splits each key's ordered rows into small blocks.

    Blocks start at split points sampled from the data, so a key whose rows all share one timestamp is still
    split by the remaining ``order`` columns. Split points affect only load balancing, never the results.

    :param sample_from: a DataFrame with the same key and order columns that is cheaper to scan than ``df``, such
        as the table before an aggregation.
    :param min_rows: target minimum for the average number of rows per block of a hot key.
    """
    max_splits = min(
        2 * _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1,
        MAX_SPLIT_POINTS,
    )
    position_cols = F.xxhash64(*keys).alias("_key_hash"), F.struct(*order).alias(
        "_position"
    )
    source = df if sample_from is None else sample_from
    split_points = _sample_split_points(
        source.select(*position_cols), max_splits, max(min_rows, MIN_BLOCK_ROWS)
    )

    # Safe to broadcast: there are at most MAX_SPLIT_POINTS positions.
    joined = df.select("*", *position_cols, F.lit(0).alias(BLOCK)).join(
        F.broadcast(split_points), "_key_hash", "left"
    )
    # Binary search for the number of split points at or before the row, using one projection per bit.
    for bit in reversed(range(max_splits.bit_length())):
        candidate = f"{BLOCK} + {2**bit}"
        joined = joined.withColumn(
            BLOCK,
            F.expr(
                f"IF(get(_cuts, {candidate} - 1) <= _position, {candidate}, {BLOCK})"
            ),
        )
    return joined.select(*df.columns, BLOCK)


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows. ``order`` must be unique within a key.

    :param columns: builds the new columns from an ordered window, e.g. ``{"previous": F.lag("x").over(w)}``.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    # Head rows depend on earlier blocks; tail rows provide the lookback for the next block's head rows.
    is_head = F.row_number().over(block_window) <= reach
    is_tail = F.lead(BLOCK, reach).over(block_window).isNull()
    subpartition = F.when(is_head | is_tail, _BOUNDARY_PARTITION).otherwise(
        F.col(BLOCK)
    )
    block_results = with_blocks(
        df, keys, order, sample_from, min_rows=BLOCK_ROWS_PER_REACH * reach
    ).withColumns({**columns(block_window), "_is_head": is_head, "_lane": subpartition})
    boundary_cols = columns(Window.partitionBy(*keys, "_lane").orderBy(*order))
    corrected_cols = {
        name: F.when(F.col("_is_head"), value).otherwise(F.col(name))
        for name, value in boundary_cols.items()
    }
    return block_results.withColumns(corrected_cols).drop(BLOCK, "_is_head", "_lane")


def collapse_consecutive_states(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_cols: Sequence[str],
    measures: Measures | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into one interval (gaps and islands).

    Each interval has its keys and state, the ``order`` columns of its first row, and ``ended_at``: the first order
    column of the next interval, or null for a key's last interval. ``order`` must be non-null and unique within a key.

    :param measures: maps each column to aggregate over an interval to a function that can be reapplied to its own
        partial results, such as ``F.sum`` or ``F.max``.
    """
    measures = measures or {}
    row_segments = with_blocks(df, keys, order, sample_from).select(
        *keys,
        *measures,
        F.col(BLOCK).alias("_lane"),
        F.struct(*order).alias("_start"),
        F.struct(*state_cols).alias("_state"),
        F.lit(True).alias("_may_continue"),
        F.lit(None).alias("ended_at"),
    )
    segments = _merge_adjacent_segments(row_segments, keys, order[0], measures)
    is_boundary = F.col("_may_continue") | F.col("ended_at").isNull()
    segments = segments.withColumn(
        "_lane", F.when(is_boundary, _BOUNDARY_PARTITION).otherwise(F.col("_lane"))
    )
    return _merge_adjacent_segments(segments, keys, order[0], measures).select(
        *keys, "_state.*", "_start.*", "ended_at", *measures
    )


def _sample_split_points(
    places: DataFrame, max_splits: int, min_rows: int
) -> DataFrame:
    """Return sorted split points (``_cuts``) per key hash, hash-sampling about half of ``max_splits`` in total."""
    rows_per_split = places.selectExpr(
        f"greatest(count(*) DIV {max_splits // 2}, {min_rows})"
    ).scalar()
    sample_hash = F.xxhash64("_key_hash", "_position")
    sampled = (
        places.filter(sample_hash % rows_per_split == 0)
        .distinct()
        .orderBy(sample_hash)
        .limit(max_splits)
    )
    return checkpoint(
        sampled.groupBy("_key_hash").agg(
            F.sort_array(F.collect_list("_position")).alias("_cuts")
        )
    )


def _merge_adjacent_segments(
    segments: DataFrame, keys: Sequence[str], time_col: str, measures: Measures
) -> DataFrame:
    """Merge adjacent segments that have the same state within each sub-partition.

    ``_may_continue`` is true while a segment has no known predecessor, and ``ended_at`` is null while it has
    no known successor.
    """
    window = Window.partitionBy(*keys, "_lane").orderBy("_start")
    is_continuation = F.col("_may_continue") & F.col("_state").eqNullSafe(
        F.lag("_state").over(window)
    )
    flagged = segments.withColumns(
        {
            "_number": F.row_number().over(window),
            "_opening": F.when(~is_continuation, F.col("_start")),
            "ended_at": F.coalesce(
                "ended_at", F.lead(F.col("_start")[time_col]).over(window)
            ),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn(
            "_start", F.last("_opening", ignorenulls=True).over(running_window)
        )
        .groupBy(*keys, "_lane", "_start", "_state")
        .agg(
            (F.min("_number") == 1).alias("_may_continue"),
            F.max_by("ended_at", "_number").alias("ended_at"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
    )
