"""Streaming sources and stream deduplication."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.schemas import TABLES
from loanlens.sources.tables import (
    is_write_complete,
    overwrite_writer,
    read_table,
    table_path,
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, using the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, work_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of approximately ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is split once into smaller files under ``work_dir``.
    """
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < num_batches:
        path = f"{work_dir}/landing"
        if not is_write_complete(spark, path):
            overwrite_writer(df).option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(path)
        df = spark.read.schema(TABLES[name]).parquet(path)
    return read_parquet_stream(
        spark, path, TABLES[name], math.ceil(len(df.inputFiles()) / num_batches)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each value of ``key``, treating nulls as equal.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every key. Spark's
    streaming deduplication shuffles all rows before dropping any, which would send every duplicate of a hot
    key to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([key])
