"""Parquet tables written incrementally as numbered parts."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.sources import files
from loanlens.sources.tables import empty_table, is_write_complete, overwrite_writer

# Number of parts compacted into one part of the next tier. Must not change while a table is in use.
PARTS_PER_MERGE = 32

_COMMIT_MARKER = ".complete"


@dataclass(frozen=True)
class NumberedParts:
    """A table stored in ``<path>/<label>=<number>`` directories, e.g. one per micro-batch or table rewrite.

    A part is committed once its write succeeds and is immutable afterwards, so an interrupted job exposes no partial
    data and replays are idempotent. The commit marker is stored next to the directory, because output committers and
    copy tools may delete Spark's own ``_SUCCESS`` marker.

    :param partition_by: schema columns to partition each part by.
    """

    spark: SparkSession
    path: str
    schema: StructType
    label: str = "batch"
    partition_by: tuple[str, ...] = ()

    def folder(self, part_number: int) -> str:
        """Return the directory path of a part."""
        return f"{self.path}/{self.label}={part_number}"

    def write(
        self,
        rows: DataFrame,
        part_number: int,
        extra_partition_cols: Sequence[str] = (),
    ) -> None:
        """Write a part, overwriting any uncommitted attempt. A committed part is left unchanged.

        :param extra_partition_cols: additional partition columns that are not in the schema.
        """
        if self.has(part_number):
            # A replayed micro-batch must still be evaluated, or the streaming query would not commit its state.
            rows.write.format("noop").mode("append").save()
            return
        writer = overwrite_writer(
            rows.select(*self.schema.names, *extra_partition_cols)
        ).partitionBy(*self.partition_by, *extra_partition_cols)
        writer.parquet(self.folder(part_number))
        files.write_lines(self.spark, self.folder(part_number) + _COMMIT_MARKER, [])

    def append(self, rows: DataFrame, extra_partition_cols: Sequence[str] = ()) -> None:
        """Write a part under an unused number, so existing directories are never overwritten."""
        self.write(rows, max(self._listed(), default=-1) + 1, extra_partition_cols)

    def has(self, part_number: int) -> bool:
        """Return whether a part is committed."""
        return files.exists(
            self.spark, self.folder(part_number) + _COMMIT_MARKER
        ) or is_write_complete(self.spark, self.folder(part_number))

    def numbers(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return sorted(self._newest_first())

    def last_number(self) -> int | None:
        """Return the latest committed part number, or None if there is none."""
        return next(self._newest_first(), None)

    def next_number(self) -> int:
        """Return the latest committed part number plus one, or 0 for a new table."""
        return next(self._newest_first(), -1) + 1

    def read(self, part_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        return self.read_folders(
            [
                self.folder(number)
                for number in (self.numbers() if part_numbers is None else part_numbers)
            ]
        )

    def read_last(self) -> DataFrame:
        """Read only the latest committed part, for tables where each part is a full snapshot."""
        return self.read(islice(self._newest_first(), 1))

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not paths:
            return empty_table(self.spark, self.schema)
        options = (
            {"basePath": self.path}
            if self.partition_by
            else {"recursiveFileLookup": "true"}
        )
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _listed(self) -> dict[int, bool]:
        """Map the number of each part directory to whether it has a commit marker."""
        names = set(files.list_names(self.spark, self.path))
        matches = filter(
            None, (re.fullmatch(rf"{self.label}=(\d+)", name) for name in names)
        )
        return {int(match[1]): match[0] + _COMMIT_MARKER in names for match in matches}

    def _newest_first(self) -> Iterator[int]:
        parts = sorted(self._listed().items(), reverse=True)
        return (
            number for number, has_marker in parts if has_marker or self.has(number)
        )


@dataclass(frozen=True)
class TieredParts:
    """An append-only table with one part per micro-batch and tiered compaction of older parts.

    Part ``n`` of tier ``t`` holds ``PARTS_PER_MERGE ** t`` batches, starting at batch ``n * PARTS_PER_MERGE ** t``.
    A read opens fewer than ``PARTS_PER_MERGE`` parts per tier, and four tiers cover a million batches. The contents of
    a tier directory are never listed.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and run any compactions now due. Batch IDs start at 0, and the latest may be replayed."""
        tier, part_number = 0, batch_id
        self._tier(tier).write(rows, part_number)
        while (part_number + 1) % PARTS_PER_MERGE == 0:
            merged_df = self._tier(tier).read(
                range(part_number + 1 - PARTS_PER_MERGE, part_number + 1)
            )
            tier = tier + 1
            part_number = part_number // PARTS_PER_MERGE
            self._tier(tier).write(merged_df, part_number)

    def read(self) -> DataFrame:
        """Read every batch exactly once across all tiers."""
        df = empty_table(self.spark, self.schema)
        part_number = 0
        for tier in reversed(range(len(files.list_names(self.spark, self.root)))):
            start = part_number = part_number * PARTS_PER_MERGE
            while self._tier(tier).has(part_number):
                part_number += 1
            df = df.unionByName(self._tier(tier).read(range(start, part_number)))
        return df

    def _tier(self, tier: int) -> NumberedParts:
        return NumberedParts(
            self.spark,
            f"{self.root}/tier_{tier}",
            self.schema,
            "part",
            self.partition_by,
        )
