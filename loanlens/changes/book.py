"""A merge-on-read loan table maintained from a CDC feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loanlens.functions.numbers import nan_to_null
from loanlens.operators.groups import first_per_key, last_per_key
from loanlens.operators.lookup import lookup
from loanlens.schemas import (
    ATTRIBUTE_TYPES,
    LOAN_ATTRIBUTES,
    LOAN_CHANGES,
    STRING,
    TIME,
    LONG,
    build_schema,
)
from loanlens.session import run_concurrently
from loanlens.sources.parts import NumberedParts
from loanlens.sources.revisions import MergeOnReadTable
from loanlens.sources.tables import replace_table

# Sort key that determines a loan's latest version. Both columns are null in the initial snapshot.
VERSION_ORDER = ("changed_at", "last_change_id")


class LoanBook:
    """Loans stored as a base table plus incremental changes. Concurrent writers are not supported.

    A merge writes only the loans in the batch, regardless of table size. The latest version of a loan takes
    precedence, and deletes are stored as tombstones. Merges are therefore idempotent and order-independent, and
    a late-arriving update never restores a deleted loan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        attributes: Sequence[str] = LOAN_ATTRIBUTES,
    ):
        self.attributes = attributes
        types = {name: ATTRIBUTE_TYPES[name] for name in attributes}
        schema = build_schema(
            loan_id=STRING,
            **types,
            changed_at=TIME,
            last_change_id=LONG,
            is_deleted=BooleanType(),
        )
        self._table = MergeOnReadTable(
            spark, root, schema, "loan_id", _get_latest_versions
        )

    def is_started(self) -> bool:
        """Return whether the initial snapshot has been fully written."""
        return self._table.has_base()

    def start(self, loans: DataFrame) -> None:
        """Initialize the book with the first row per loan id. No-op if it is already initialized."""
        if self.is_started():
            return
        loans_with_id = nan_to_null(
            loans.filter("loan_id IS NOT NULL").select(
                "loan_id", "row_id", *self.attributes
            )
        )
        initial_metadata = {
            "changed_at": F.lit(None).cast(TIME),
            "last_change_id": F.lit(None).cast(LONG),
            "is_deleted": F.lit(False),
        }
        self._table.write_base(
            first_per_key(loans_with_id, ["loan_id"], ["row_id"]).withColumns(
                initial_metadata
            )
        )

    def merge(self, changes: DataFrame, batch_by: Column | None = None) -> None:
        """Merge inserts, updates and deletes. Changes without a loan id are ignored.

        :param batch_by: splits the changes into batches, which are stored separately by a single job.
        """
        if not self.is_started():
            raise RuntimeError(
                f"the loan book under {self._table.root} has not been started"
            )
        if batch_by is None:
            self._table.add(_get_latest_versions(self.as_versions(changes)))
        else:
            versions = self.as_versions(
                changes.withColumn("delivery", batch_by), "delivery"
            )
            self._table.add(
                last_per_key(versions, ["loan_id", "delivery"], VERSION_ORDER),
                ["delivery"],
            )

    def loans(self) -> DataFrame:
        """Return the current snapshot, including the ``last_change_id`` applied to each loan.

        The base table is joined only with the ids and sort keys of the pending versions. This avoids sorting it
        and, as long as there are few pending versions, shuffling it.
        """
        base = self._table.base()
        pending = self._table.pending()
        unchanged = _drop_superseded_versions(base, pending, ties_lose=True)
        updates = _drop_superseded_versions(
            _get_latest_versions(pending),
            base.filter("changed_at IS NOT NULL"),
            ties_lose=False,
        )
        return (
            unchanged.unionByName(updates)
            .filter("NOT is_deleted")
            .select("loan_id", *self.attributes, "last_change_id")
        )

    def versions_of(self, loans: DataFrame) -> DataFrame:
        """Return all stored versions of the given loan ids, skipping pages that cannot contain them.

        A loan has at most one version in the base and in each pending batch, so no id needs salting.
        """
        loan_ids = loans.select("loan_id").distinct()
        candidates = self._table.stored_rows_near(loans)
        return lookup(
            candidates,
            loan_ids,
            ["loan_id"],
            "left_semi",
            few_match=True,
            hot_hashes=list,
        )

    def as_versions(self, changes: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert change records to the stored version schema."""
        return nan_to_null(changes.filter("loan_id IS NOT NULL")).selectExpr(
            "loan_id",
            *self.attributes,
            "changed_at",
            "change_id AS last_change_id",
            "change_type <=> 'DELETE' AS is_deleted",
            *extra_columns,
        )


class ChangeMerger:
    """Maintains a :class:`LoanBook` under ``folder`` and quarantines rows without a loan id in separate tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.book = LoanBook(spark, f"{folder}/book")
        self._set_aside = NumberedParts(
            spark, f"{folder}/changes_without_id", LOAN_CHANGES
        )

    def start(self, loans: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        if not self.book.is_started():
            replace_table(
                loans.filter("loan_id IS NULL"), self.folder, "loans_without_id"
            )
            self.book.start(loans)

    def merge_batch(self, changes: DataFrame) -> None:
        """Merge the given changes as a single batch."""
        self._merge(changes, None)

    def merge_by_arrival_day(self, changes: DataFrame) -> None:
        """Merge the given changes, storing a separate batch per arrival date."""
        self._merge(changes, F.col("arrived_at").cast("date"))

    def changes_without_id(self) -> DataFrame:
        """Return the quarantined changes, deduplicated across redeliveries and batch replays."""
        return self._set_aside.read().distinct()

    def _merge(self, changes: DataFrame, batch_by: Column | None) -> None:
        jobs = {
            "merge": partial(self.book.merge, changes, batch_by),
            "set aside": partial(
                self._set_aside.append, changes.filter("loan_id IS NULL")
            ),
        }
        run_concurrently(self.spark, jobs)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["loan_id"], VERSION_ORDER)


def _drop_superseded_versions(
    versions: DataFrame, other_versions: DataFrame, ties_lose: bool
) -> DataFrame:
    """Drop rows superseded by ``other_versions``. A loan has at most one row per stored batch, so there are no hot keys."""
    sort_key = f"struct({', '.join(VERSION_ORDER)})"
    other_keys = other_versions.selectExpr(
        "loan_id AS rival_id", f"{sort_key} AS rival"
    )
    return versions.join(
        other_keys,
        F.expr(f"loan_id = rival_id AND rival {'>=' if ties_lose else '>'} {sort_key}"),
        "anti",
    )
