"""Helpers for reading input tables and writing job outputs as Parquet."""

import logging
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.functions.sql import quoted
from loanlens.schemas import TABLES
from loanlens.sources import files

logger = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but log a warning and return an empty DataFrame if the table does not exist."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    logger.warning("There is no table %s under %s; it counts as empty", name, data_dir)
    return empty_table(spark, TABLES[name])


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for checks that must detect missing columns."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema. The filter lets Spark prune it from unions and joins."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).where("false")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows and a DDL schema, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites a whole directory and writes ``_SUCCESS``, regardless of session defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed :func:`overwrite_writer` write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``<folder>/<name>`` with ``df`` and return the written table."""
    path = f"{folder}/{name}"
    _check_not_overwriting_input(df, path)
    overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_tables(
    df: DataFrame,
    folder: str,
    name: str,
    destination: Column,
    columns_by_table: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Route each row to the table named by ``destination``, and return the tables projected to ``columns_by_table``.

    The tables are stored at ``<folder>/<name>/table=<destination>``. A single job overwrites them all, so the input
    is computed once and every row is written to exactly one table.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    _check_not_overwriting_input(df, path)
    overwrite_writer(df.withColumn("table", destination)).partitionBy("table").parquet(
        path
    )
    stored_df = spark.read.schema(
        StructType([*df.schema]).add("table", "string")
    ).parquet(path)
    return {
        table: stored_df.where(stored_df["table"] == table).select(*columns)
        for table, columns in columns_by_table.items()
    }


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``. Spark clears the target before overwriting, which would delete the input."""
    spark = df.sparkSession
    if files.exists(spark, path) and files.contains_any_file(
        spark, path, df.inputFiles()
    ):
        raise ValueError(f"cannot replace {path} with rows that are read from it")
