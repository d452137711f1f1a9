"""A merge-on-read Parquet table that supports small upserts without a full scan or rewrite."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions.sql import format_literals
from loanlens.session import get_shuffle_partitions
from loanlens.sources import files
from loanlens.sources.parts import NumberedParts

# Number of pending batches that triggers compaction into the base. This bounds the parts a reader has to open.
MAX_PENDING = 50
# Minimum bucket count. A table gets one bucket per shuffle partition of the session that first writes its base.
MIN_BUCKETS = 32
# Maximum number of keys pushed down to the scan, which then skips Parquet pages that contain none of them.
MAX_PUSHED_KEYS = 1_000

_KEY_HASH_COLUMN = "key_slot"
_KEY_HASH_BITS = 31


@dataclass(frozen=True)
class MergeOnReadTable:
    """A single-writer table made up of a compacted base and the pending batches added since.

    Rows are sorted by a hash of ``key``, and the base is bucketed by hash range. Compaction writes a new generation
    containing only the buckets with pending rows, plus a manifest that maps each bucket to its current
    generation.

    :param combine: merge function that reduces stored rows to the current ones, handling each ``key`` independently.
        It must be insensitive to row order and duplicates, which makes it safe to replay a batch after a restart.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def has_base(self) -> bool:
        """Return whether a base has been committed."""
        return self._bases().last_number() is not None

    def write_base(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``, which must already be merged."""
        self._write_buckets(rows, [None] * len(self._homes()))

    def add(
        self, batch_df: DataFrame, extra_partition_cols: Sequence[str] = ()
    ) -> None:
        """Append a batch, optionally partitioned by ``extra_partition_cols``, and compact at ``MAX_PENDING`` parts."""
        parts = self._parts()
        parts.append(
            self._with_slot(batch_df).sortWithinPartitions(
                *extra_partition_cols, _KEY_HASH_COLUMN
            ),
            extra_partition_cols,
        )
        if parts.next_number() >= MAX_PENDING:
            self._fold()

    def base(self) -> DataFrame:
        """Read the table as of the last compaction."""
        return self._bases().read_folders(self.base_folders()).drop(_KEY_HASH_COLUMN)

    def pending(self) -> DataFrame:
        """Read the unmerged rows added since the last compaction."""
        return self._parts().read().drop(_KEY_HASH_COLUMN)

    def stored_rows(self) -> DataFrame:
        """Return the union of the base and pending rows, without merging them."""
        return self.base().unionByName(self.pending())

    def stored_rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the :meth:`stored_rows` whose key is in ``keys_df``, plus any others that the scan cannot prune."""
        manifest = self._homes()
        bucket_by_hash = dict(
            self._with_slot(keys_df)
            .select(_KEY_HASH_COLUMN, _bucket_index(manifest))
            .distinct()
            .take(MAX_PUSHED_KEYS + 1)
        )
        can_push_down = len(bucket_by_hash) <= MAX_PUSHED_KEYS
        buckets = (
            set(bucket_by_hash.values())
            if can_push_down
            else self._buckets_of(keys_df, manifest)
        )
        df = self._read_buckets(manifest, buckets).unionByName(self._parts().read())
        return (
            df.filter(
                f"{_KEY_HASH_COLUMN} IN ({format_literals(bucket_by_hash) or 'NULL'})"
            )
            if can_push_down
            else df
        ).drop(_KEY_HASH_COLUMN)

    def read(self) -> DataFrame:
        """Return the current snapshot by merging the base and pending rows."""
        return self.combine(self.stored_rows())

    def base_folders(self) -> list[str]:
        """Return the base's bucket directories. Other bucket directories can be deleted once no query reads them."""
        manifest = self._homes()
        return self._folders(manifest, range(len(manifest)))

    def _fold(self) -> None:
        manifest = self._homes()
        pending_df = self.pending()
        affected_buckets = self._buckets_of(pending_df, manifest)
        base_df = self._read_buckets(manifest, affected_buckets).drop(_KEY_HASH_COLUMN)
        updated_keys_df = pending_df.select(
            F.col(self.key).alias("_revised")
        ).distinct()
        join_condition = F.col(self.key).eqNullSafe(F.col("_revised"))
        merged_df = self.combine(
            base_df.join(updated_keys_df, join_condition, "left_semi").unionByName(
                pending_df
            )
        )
        retained_generations = [
            None if bucket in affected_buckets else gen
            for bucket, gen in enumerate(manifest)
        ]
        self._write_buckets(
            base_df.join(updated_keys_df, join_condition, "left_anti").unionByName(
                merged_df
            ),
            retained_generations,
        )

    def _write_buckets(
        self, rows: DataFrame, retained_generations: Sequence[int | None]
    ) -> None:
        """Write the next generation, replacing each bucket whose entry in ``retained_generations`` is None."""
        bases = self._bases()
        generation = bases.next_number()
        manifest = [
            generation if retained is None else retained
            for retained in retained_generations
        ]
        files.write_lines(
            self.spark, self._homes_path(generation), [json.dumps(manifest)]
        )
        # Unlike a repartition, a rebalance splits a bucket skewed by a hot key.
        clustered_df = (
            self._with_slot(rows)
            .withColumn("bucket", _bucket_index(manifest))
            .hint("rebalance", "bucket")
        )
        bases.write(
            clustered_df.sortWithinPartitions("bucket", _KEY_HASH_COLUMN),
            generation,
            ["bucket"],
        )

    def _homes(self) -> list[int | None]:
        """Return the manifest: for each bucket, the generation that last rewrote it."""
        generation = self._bases().last_number()
        if generation is None:
            return [None] * max(MIN_BUCKETS, get_shuffle_partitions(self.spark))
        return json.loads(
            files.read_first_line(self.spark, self._homes_path(generation))
        )

    def _homes_path(self, generation: int) -> str:
        return f"{self._bases().folder(generation)}.buckets.json"

    def _with_slot(self, rows: DataFrame) -> DataFrame:
        key = F.col(self.key).cast(self.schema[self.key].dataType)
        return rows.withColumn(
            _KEY_HASH_COLUMN,
            F.shiftrightunsigned(F.xxhash64(key), 64 - _KEY_HASH_BITS).cast("int"),
        )

    def _buckets_of(self, rows: DataFrame, manifest: Sequence[int | None]) -> set[int]:
        return {
            bucket
            for (bucket,) in self._with_slot(rows)
            .select(_bucket_index(manifest))
            .distinct()
            .collect()
        }

    def _read_buckets(
        self, manifest: Sequence[int | None], buckets: Iterable[int]
    ) -> DataFrame:
        return self._bases().read_folders(self._folders(manifest, buckets))

    def _folders(
        self, manifest: Sequence[int | None], buckets: Iterable[int]
    ) -> list[str]:
        """Return the directories of the given buckets. Empty buckets have none and are skipped."""
        bases = self._bases()
        paths = (
            f"{bases.folder(manifest[bucket])}/bucket={bucket}"
            for bucket in buckets
            if manifest[bucket] is not None
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _bases(self) -> NumberedParts:
        return NumberedParts(
            self.spark, f"{self.root}/base", self._stored_schema(), "generation"
        )

    def _parts(self) -> NumberedParts:
        """Return the pending parts. They are stored per generation, so a new base supersedes them atomically."""
        return NumberedParts(
            self.spark,
            f"{self.root}/pending_{self._bases().next_number()}",
            self._stored_schema(),
        )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema]).add(_KEY_HASH_COLUMN, "integer")


def _bucket_index(manifest: Sequence[int | None]) -> Column:
    return F.shiftright(
        F.col(_KEY_HASH_COLUMN).cast("long") * len(manifest), _KEY_HASH_BITS
    )
