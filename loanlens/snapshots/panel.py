"""The snapshot archive as panel data: at most one row per loan and snapshot.

Rows are deduplicated with an aggregate, which benefits from map-side partial aggregation. Afterwards even a hot
loan id has at most one row per snapshot, so windows partitioned by loan are safe from skew.
"""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import nan_to_null
from loanlens.functions.sql import format_literals
from loanlens.operators.groups import FIRST_ROW, KEY_ROW_COUNT, find_duplicate_keys
from loanlens.operators.lookup import MAX_HOT_KEYS

# At this rate, about 100 rows of a hot loan id per snapshot precede its first sampled row and are still shuffled.
_SAMPLE_FRACTION = 0.01


def count_snapshot_rows(snapshots: DataFrame) -> dict[date, int]:
    """Return the row count per ``as_of_date``, oldest first. The collected result is bounded by the number of dates."""
    return dict(sorted(snapshots.groupBy("as_of_date").count().collect()))


@dataclass(frozen=True)
class SnapshotArchive:
    """Snapshot rows and their row counts per date. Snapshots are indexed consecutively from 0."""

    rows: DataFrame
    sizes: dict[date, int]

    @classmethod
    def of(cls, snapshots: DataFrame) -> Self:
        """Build an archive, scanning the date column once to collect the snapshot dates and row counts."""
        return cls(nan_to_null(snapshots), count_snapshot_rows(snapshots))

    @property
    def last(self) -> int:
        """The index of the latest snapshot."""
        return len(self.sizes) - 1

    def number(self) -> Column:
        """Return the snapshot index of each archive row."""
        return F.expr(f"INT(array_position({self._dates_sql}, as_of_date)) - 1")

    def date_of(self, index_sql: str) -> Column:
        """Return a snapshot's date, given a SQL expression for its index."""
        return F.expr(f"get({self._dates_sql}, {index_sql})")

    def size_of(self, index_sql: str) -> Column:
        """Return a snapshot's row count, given a SQL expression for its index."""
        return F.expr(
            f"get(CAST(array({format_literals(self.sizes.values())}) AS ARRAY<BIGINT>), {index_sql})"
        )

    def by_loan(self) -> Self:
        """Return an archive with the same :meth:`panel`, partitioned so the panel and loan windows share one shuffle.

        No partial aggregation precedes that shuffle, so hot loan ids are first detected by sampling three columns.
        Rows after a sampled row of the same loan and snapshot are duplicates and can be dropped before the shuffle.
        """
        rows = self.rows.filter("loan_id IS NOT NULL")
        keys = ["loan_id", "as_of_date"]
        duplicate_keys = find_duplicate_keys(
            rows.sample(_SAMPLE_FRACTION, seed=0), keys
        )
        hot_keys = F.broadcast(
            duplicate_keys.orderBy(F.desc(KEY_ROW_COUNT)).limit(MAX_HOT_KEYS)
        )
        candidate_rows = rows.join(hot_keys, keys, "left").filter(
            f"(row_id > {FIRST_ROW}) IS NOT TRUE"
        )
        return replace(
            self,
            rows=candidate_rows.drop(FIRST_ROW, KEY_ROW_COUNT).repartition("loan_id"),
        )

    def panel(self, **columns: Column) -> DataFrame:
        """Return ``loan_id``, ``snapshot`` and the given columns, keeping the lowest row_id per loan and snapshot.

        Prefer numeric, date and boolean columns: with only those types, Spark uses a hash aggregate and avoids a sort.
        """
        grouped = self.rows.filter("loan_id IS NOT NULL").groupBy(
            "loan_id", self.number().alias("snapshot")
        )
        return grouped.agg(
            *(F.min_by(value, "row_id").alias(name) for name, value in columns.items())
        )

    @property
    def _dates_sql(self) -> str:
        return f"CAST(array({format_literals(self.sizes)}) AS ARRAY<DATE>)"
