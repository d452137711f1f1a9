"""Skew-aware joins from a large fact table to a lookup table with one or a few rows per key."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.sql import quoted
from loanlens.operators.groups import KEY_ROW_COUNT
from loanlens.session import get_broadcast_threshold, get_shuffle_partitions
from loanlens.sources.scratch import checkpoint

# A key is hot if it would fill half a shuffle partition by itself and has at least this many rows.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 4_096
_SAMPLE_FRACTION = 0.01
_BYTES_PER_FIELD = 16
# Minimum Bloom filter size budget when broadcasting is enabled: enough for about ten million keys.
_FILTER_BYTES = 32 << 20
# Bit offsets in a key's hash from which its three bit positions in a Bloom filter word are read.
_BLOOM_SHIFTS = (58, 52, 46)


def measure_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size in bytes by scanning its rows."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quoted(name)})), 0)"
            )
    return table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    table_bytes: int | None = None,
    spread_by: Sequence[str] | None = None,
    few_match: bool = False,
    hot_hashes: Callable[[], list[int]] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table`` on ``keys`` with null-safe equality and skew handling.

    A table within the session's broadcast threshold is broadcast, so the facts are not shuffled. A larger
    one uses a sort-merge join, with hot keys salted across all partitions.

    :param how: the join type, with the facts on the left: left, inner, left_semi or left_anti.
    :param where: an additional join condition on the non-key columns.
    :param table_bytes: a known upper bound on the table's size. If omitted, the table is checkpointed and measured.
    :param spread_by: fact columns to derive the salt from, which should vary within a key. Defaults to all.
    :param few_match: set when most facts have no match, to remove them with a Bloom filter before the shuffle.
        Joins that keep unmatched rows then scan the facts a second time.
    :param hot_hashes: returns the hashes of the keys to salt. By default they are found by sampling the facts.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join is not a lookup")
    if any(facts.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise ValueError(
            "the keys must have the same types on both sides, since they are hashed"
        )
    if table_bytes is None:
        table = checkpoint(table)
        table_bytes = measure_bytes(table)
    if table_bytes <= get_broadcast_threshold(facts.sparkSession):
        return _join(facts, F.broadcast(table), keys, how, where)

    unmatched = None
    if few_match and get_broadcast_threshold(facts.sparkSession) > 0:
        facts, unmatched = split_by_bloom_filter(facts, table, keys)
    # Without this hint, Spark would broadcast a table of any size whose compressed files are small.
    table = table.hint("merge")
    hot_key_hashes = hot_hashes() if hot_hashes else sample_hot_key_hashes(facts, keys)
    if hot_key_hashes:
        joined = _join(
            *_salt_hot_keys(facts, table, keys, hot_key_hashes, spread_by),
            [*keys, "_salt"],
            how,
            where,
        ).drop("_salt")
    else:
        joined = _join(facts, table, keys, how, where)
    if unmatched is None or how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_first_row_keys(
    facts: DataFrame,
    duplicate_keys: DataFrame,
    keys: Sequence[str],
    row_key: str = "row_id",
    how: str = "left",
) -> DataFrame:
    """Look up ``FIRST_ROW`` in the output of :func:`loanlens.operators.groups.find_duplicate_keys`.

    Most rows with a unique key skip the shuffle, and hot keys are identified from the table's own row counts.
    """
    duplicate_keys = checkpoint(duplicate_keys)

    def find_hot_key_hashes() -> list[int]:
        top_keys = (
            duplicate_keys.filter(F.col(KEY_ROW_COUNT) >= HOT_KEY_ROWS)
            .orderBy(F.desc(KEY_ROW_COUNT))
            .limit(MAX_HOT_KEYS)
        )
        rows_per_partition = duplicate_keys.agg(
            F.sum(KEY_ROW_COUNT) / get_shuffle_partitions(facts.sparkSession)
        ).scalar()
        hot_keys = top_keys.filter(F.col(KEY_ROW_COUNT) >= rows_per_partition / 2)
        return [
            key_hash for (key_hash,) in hot_keys.selectExpr(_key_hash(keys)).collect()
        ]

    table = duplicate_keys.drop(KEY_ROW_COUNT)
    options = {
        "table_bytes": measure_bytes(table),
        "spread_by": [row_key],
        "few_match": True,
        "hot_hashes": find_hot_key_hashes,
    }
    return lookup(facts, table, keys, how, **options)


def split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into possible matches and definite non-matches, using a Bloom filter of the table's keys.

    The filter is stored as rows of 64-bit words and broadcast. Its size is capped at 32 MB or the session's broadcast
    threshold, whichever is larger. Additional keys only raise the false positive rate.
    """
    key_hash = _key_hash(keys)
    num_words = max(get_broadcast_threshold(facts.sparkSession), _FILTER_BYTES) // (
        2 * _BYTES_PER_FIELD
    )
    word_index = f"pmod({key_hash}, {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    bloom_filter = F.broadcast(
        table.groupBy(F.expr(word_index).alias("_word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    may_match = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return facts.join(bloom_filter, may_match, "left_semi"), facts.join(
        bloom_filter, may_match, "left_anti"
    )


def bloom_filter_capacity(spark: SparkSession) -> int:
    """Return the useful key limit of :func:`split_by_bloom_filter`: one per byte, giving 50% false positives."""
    return max(get_broadcast_threshold(spark), _FILTER_BYTES)


def sample_hot_key_hashes(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys found by sampling. The sample only affects partitioning, never the join result."""
    sample = facts.selectExpr(f"{_key_hash(keys)} AS key_hash").sample(
        _SAMPLE_FRACTION, seed=0
    )
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    # The rollup adds the total sample size under a null hash. Scale the task count down by the sample fraction.
    counts = (
        sample.rollup("key_hash")
        .count()
        .coalesce(math.ceil(num_partitions * _SAMPLE_FRACTION))
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count >= max(rows_per_partition / 2, HOT_KEY_ROWS * _SAMPLE_FRACTION)
    ]


def _salt_hot_keys(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    spread_by: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides. For hot keys, each fact gets one salt and table rows are replicated for every salt."""
    num_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = (
        f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in hot_key_hashes)})"
    )
    # The input partition id also spreads identical rows and, unlike a random number, is stable across task retries.
    salt_hash = f"xxhash64(spark_partition_id(), {', '.join(map(quoted, spread_by or facts.columns))})"
    salted = facts.withColumn(
        "_salt", F.expr(f"IF({is_hot}, INT(pmod({salt_hash}, {num_salts})), 0)")
    )
    return salted, table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_table_key_{position}" for position, key in enumerate(keys)}
    conditions = [
        F.expr(f"{quoted(key)} <=> {table_key}")
        for key, table_key in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = facts.join(
        table.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())
