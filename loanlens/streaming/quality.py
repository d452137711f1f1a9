"""Streaming data quality checks: per change event, per hour, and cumulatively over a load."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions.dates import truncate_to_hour
from loanlens.functions.numbers import nan_to_null
from loanlens.operators.groups import last_per_key
from loanlens.quality.checks import Check
from loanlens.quality.counting import (
    RESULT_COLUMNS,
    sum_partial_counts,
    graded,
    compute_row_level_counts,
)
from loanlens.quality.rows import flag_failures
from loanlens.quality.standard import SINGLE_ROW_CHECKS, STANDARD_CHECKS
from loanlens.schemas import DQ_RESULTS, LOAN_CHANGES, STRING, TIME, LONG, build_schema
from loanlens.sources.parts import NumberedParts, TieredParts
from loanlens.sources.revisions import MergeOnReadTable
from loanlens.streaming.feeds import deduplicate_stream
from loanlens.streaming.job import StreamJob, with_batch_id

_RESULT_TYPES = {name: DQ_RESULTS[name].dataType for name in RESULT_COLUMNS}

# Delete events contain only the loan id, so no other check applies to them.
_DELETION_CHECK = "NULL_COMPLETENESS:loan_id"


class ChangeValidator(StreamJob):
    """Writes each change event exactly once, either as accepted or as quarantined with its failed checks.

    Both outputs are partitions of one table, so each batch needs only one write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checks: Sequence[Check] = SINGLE_ROW_CHECKS,
    ):
        super().__init__(spark, folder)
        self.checks = [
            check if check.label == _DELETION_CHECK else _exclude_deletes(check)
            for check in checks
        ]
        schema = (
            StructType([*LOAN_CHANGES])
            .add("failed_checks", STRING)
            .add("verdict", STRING)
        )
        self._landed = TieredParts(spark, f"{folder}/changes", schema, ("verdict",))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        flagged_df = flag_failures(
            deduplicate_stream(stream_df, "change_id"), self.checks
        )
        return flagged_df.withColumn(
            "verdict", F.expr("IF(failure_count = 0, 'ACCEPTED', 'QUARANTINED')")
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._landed.add(batch_df, batch_id)

    def accepted(self) -> DataFrame:
        """Return the full change records that passed every check."""
        return (
            self._landed.read()
            .filter("verdict = 'ACCEPTED'")
            .drop("verdict", "failed_checks")
        )

    def quarantine(self) -> DataFrame:
        """Return the full change records that were quarantined, with their ``failed_checks``."""
        return self._landed.read().filter("verdict = 'QUARANTINED'").drop("verdict")

    def result(self) -> DataFrame:
        return self._landed.read().select(
            "change_id", "loan_id", "source_system", "verdict", "failed_checks"
        )


class HourlyChecks(StreamJob):
    """Computes check results for inserts and updates, by source system and event-time hour.

    Each batch writes only the hours it updated. Reads return the latest version of each hour.
    """

    output_mode = "update"
    _HOUR = ("source_system", "hour_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checks: Sequence[Check] = SINGLE_ROW_CHECKS,
    ):
        super().__init__(spark, folder)
        if any(check.is_uniqueness for check in checks):
            raise ValueError(
                "hourly checks look at one change at a time, so they cannot check uniqueness"
            )
        self.checks = checks
        schema = build_schema(
            source_system=STRING, hour_start=TIME, **_RESULT_TYPES, batch_id=LONG
        )
        keep_latest = partial(
            last_per_key,
            keys=[*self._HOUR, "check_name", "column_name"],
            order=["batch_id"],
        )
        self._hours = MergeOnReadTable(
            spark, f"{folder}/hourly_results", schema, "hour_start", keep_latest
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = deduplicate_stream(
            nan_to_null(stream_df.filter("change_type != 'DELETE'")), "change_id"
        )
        counts_df = compute_row_level_counts(
            changes_df.withColumn("hour_start", truncate_to_hour("changed_at")),
            self.checks,
            self._HOUR,
        )
        return graded(counts_df, self.checks)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.add(with_batch_id(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self._hours.read().drop("batch_id")


class RunningSuite(StreamJob):
    """Incrementally updates a load's scorecard as its files arrive, detecting duplicates across batches.

    A streaming query allows only one aggregation. To count distinct ids, the first occurrence of each id is
    unioned back into the input, tagged with ``first_of``, and later subtracted from its uniqueness check's failures.
    """

    input_table = "raw_loans"
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checks: Sequence[Check] = STANDARD_CHECKS,
    ):
        super().__init__(spark, folder)
        self.checks = checks
        self._scorecards = NumberedParts(
            spark, f"{folder}/scorecards", build_schema(**_RESULT_TYPES)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        loans_df = nan_to_null(stream_df)
        tagged_df = loans_df.withColumn("first_of", F.lit(None).cast("int"))
        for check_no, check in enumerate(self.checks):
            if check.is_uniqueness:
                keys_df = loans_df.filter(check.scope).select(
                    *{check.column, *check.also_reads}
                )
                distinct_keys_df = deduplicate_stream(keys_df, check.column).withColumn(
                    "first_of", F.lit(check_no)
                )
                tagged_df = tagged_df.unionByName(
                    distinct_keys_df, allowMissingColumns=True
                )
        return compute_row_level_counts(tagged_df, self.checks, ["first_of"])

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.filter(
            "first_of IS NULL OR first_of = check_no"
        ).selectExpr(
            "check_no",
            "IF(first_of IS NULL, records_checked, 0) AS records_checked",
            "IF(first_of IS NULL, records_failed, -records_failed) AS records_failed",
        )
        # Add zero counts so that every check has a result even before any rows arrive.
        zeros_df = batch_df.sparkSession.range(
            len(self.checks), numPartitions=1
        ).selectExpr("INT(id)", "0", "0")
        self._scorecards.write(
            graded(sum_partial_counts(counts_df.union(zeros_df)), self.checks).coalesce(
                1
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._scorecards.read_last()


def _exclude_deletes(check: Check) -> Check:
    return replace(check, scope=f"change_type != 'DELETE' AND ({check.scope})")
