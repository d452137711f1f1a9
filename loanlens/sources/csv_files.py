"""CSV I/O in the format dashboard tools expect: a header, doubled quotes, untrimmed text and plain decimal numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.functions.numbers import to_plain_string_sql
from loanlens.functions.sql import quoted
from loanlens.sources import files
from loanlens.sources.tables import overwrite_writer

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite the CSV dataset ``<folder>/<name>`` and return its path.

    The first part file is ``<name>.csv``, followed for large datasets by ``<name>_00001.csv`` and so on, each with a
    header, so a dashboard must read every file in the folder. Null is an empty field and the empty string is ``""``.
    """
    path = f"{folder}/{name}"
    string_exprs = (
        f"{to_plain_string_sql(column, dtype)} AS {quoted(column)}"
        for column, dtype in df.dtypes
    )
    overwrite_writer(df.selectExpr(*string_exprs)).options(**_CSV_OPTIONS).csv(path)
    part_files = sorted(
        file
        for file in files.list_names(df.sparkSession, path)
        if file.endswith(".csv")
    )
    for index, file in enumerate(part_files):
        suffix = f"_{index:05}" if index else ""
        files.rename(df.sparkSession, f"{path}/{file}", f"{path}/{name}{suffix}.csv")
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv`, failing on a mismatched header or a malformed record."""
    # Use a null marker that never occurs in the data, so only unquoted empty fields are read as null.
    strict_options = {
        "multiLine": "true",
        "nullValue": "\0",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def read_header(spark: SparkSession, path: str) -> str:
    """Return the header line of a CSV dataset."""
    return spark.read.text(path).first()[0]
