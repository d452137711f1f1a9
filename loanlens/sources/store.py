"""The two tables persisted between data quality runs: the current loans and the result history."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions.numbers import nan_to_null
from loanlens.schemas import DATE, DQ_RESULTS, RAW_LOANS
from loanlens.session import run_concurrently
from loanlens.sources import files
from loanlens.sources.parts import NumberedParts
from loanlens.sources.tables import empty_table, is_write_complete, replace_table

logger = logging.getLogger(__name__)

HISTORY_BY_MONTH = StructType([*DQ_RESULTS]).add("check_month", DATE)


class QualityStore:
    """Single-writer Parquet tables under one ``root`` directory.

    ``raw_loans`` is overwritten by every load. ``dq_results`` is append-only and partitioned by month. It consists of a
    numbered generation and the parts appended since, so none of its directories is ever written twice. Compaction
    writes the next generation, and readers switch to it once it is committed. This class never deletes earlier
    generations; see :meth:`superseded_folders`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._loans_path = f"{root}/raw_loans"
        # Stored inside the table directory so that overwriting the table also removes the load name.
        self._load_name_path = f"{root}/raw_loans/_LOAD"
        self._generations = NumberedParts(
            spark,
            f"{root}/dq_results",
            HISTORY_BY_MONTH,
            "generation",
            ("check_month",),
        )

    def create_tables(self, opening_history: DataFrame | None = None) -> None:
        """Create any missing tables, leaving existing ones unchanged.

        :param opening_history: earlier results used to seed a new history table.
        """
        jobs = {}
        if not files.exists(self.spark, self._loans_path):
            jobs["loans"] = partial(
                replace_table,
                empty_table(self.spark, RAW_LOANS),
                self.root,
                "raw_loans",
            )
        if self._generations.last_number() is None:
            if files.exists(self.spark, self._generations.path):
                logger.warning(
                    "No history under %s is complete; a new one starts beside what is there",
                    self.root,
                )
            results_df = (
                empty_table(self.spark, DQ_RESULTS)
                if opening_history is None
                else opening_history
            )
            jobs["history"] = partial(
                self._write_generation, _with_check_month(results_df)
            )
        run_concurrently(self.spark, jobs)

    def loans(self) -> DataFrame:
        """Read the stored loans. Log a warning and return an empty DataFrame if the table does not exist."""
        if not files.exists(self.spark, self._loans_path):
            logger.warning("There is no loan table under %s", self.root)
            return empty_table(self.spark, RAW_LOANS)
        if not is_write_complete(self.spark, self._loans_path):
            raise RuntimeError(
                f"the last load into {self.root} did not finish; load the loans again"
            )
        return self.spark.read.schema(RAW_LOANS).parquet(self._loans_path)

    def replace_loans(self, loans_df: DataFrame, load_name: str | None = None) -> int:
        """Overwrite the loan table and return its row count. The only cleaning is converting NaN to null.

        If ``row_id`` is missing, it is generated in read order and may have gaps. Any other missing
        column is stored as null.

        :param load_name: single-line identifier for this load, checked by :meth:`holds_load`.
        """
        if "row_id" not in loans_df.columns:
            loans_df = loans_df.withColumn("row_id", F.monotonically_increasing_id())
        stored_df = replace_table(
            nan_to_null(loans_df.to(RAW_LOANS)), self.root, "raw_loans"
        )
        if load_name is not None:
            files.write_lines(self.spark, self._load_name_path, [load_name])
        return stored_df.count()

    def holds_load(self, load_name: str) -> bool:
        """Return whether the currently stored loans were loaded under ``load_name``."""
        path = self._load_name_path
        return (
            files.exists(self.spark, path)
            and files.read_first_line(self.spark, path) == load_name
        )

    def history(self, month: date | None = None) -> DataFrame:
        """Read all logged results, or only the partition for ``month``, which may be any date in that month."""
        history_df = self.history_by_month()
        if month is not None:
            history_df = history_df.filter(
                F.col("check_month") == date(month.year, month.month, 1)
            )
        return history_df.drop("check_month")

    def history_by_month(self) -> DataFrame:
        """Read the history with its ``check_month`` partition column. Warn and return no rows if it does not exist."""
        generation = self._generations.last_number()
        if generation is None:
            logger.warning("There is no history table under %s", self.root)
            return empty_table(self.spark, HISTORY_BY_MONTH)
        return self._generations.read([generation]).unionByName(
            self._appended_to(generation).read()
        )

    def append_runs(self, results_df: DataFrame) -> None:
        """Atomically append the results of completed runs. Each run is small, so its rows go into a single file."""
        self._append(_with_check_month(results_df).repartition("run_id"))

    def import_history(self, results_df: DataFrame) -> None:
        """Backfill results of any volume or age without modifying them."""
        self._append(_rebalance_by_month(_with_check_month(results_df)))

    def compact_history(self) -> None:
        """Compact the history into a few files per month and drop exact duplicates."""
        self._write_generation(nan_to_null(self.history_by_month()).distinct())

    def superseded_folders(self) -> list[str]:
        """Return the history directories superseded by compaction. They can be deleted once no query reads them."""
        old_generations = self._generations.numbers()[:-1]
        paths = [
            *map(self._generations.folder, old_generations),
            *(self._appended_to(gen).path for gen in old_generations),
        ]
        return [path for path in paths if files.exists(self.spark, path)]

    def _appended_to(self, generation: int) -> NumberedParts:
        return replace(
            self._generations,
            path=f"{self._generations.path}/appended_{generation}",
            label="part",
        )

    def _append(self, df: DataFrame) -> None:
        self.create_tables()
        self._appended_to(self._generations.last_number()).append(df)

    def _write_generation(self, df: DataFrame) -> None:
        self._generations.append(_rebalance_by_month(df))


def _with_check_month(results_df: DataFrame) -> DataFrame:
    typed_df = results_df.select(
        *(F.col(field.name).cast(field.dataType) for field in DQ_RESULTS)
    )
    return typed_df.withColumn(
        "check_month", F.trunc(F.col("checked_at").cast("date"), "month")
    )


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Cluster rows by month. Unlike a repartition, a rebalance splits a month too large for one task."""
    return df.hint("rebalance", "check_month")
