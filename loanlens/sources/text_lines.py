"""Read text files into a DataFrame with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.lookup import lookup
from loanlens.sources.scratch import checkpoint


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path`` as ``file_name`` (the full path), ``line_no`` (1-based) and ``line_text``.

    Large files are read as parallel splits. A line's number is its position within its split plus the line counts
    of the preceding splits, so no file has to pass through a single task.
    """
    # Checkpoint because a second scan could split the files differently.
    lines_df = checkpoint(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "file_name",
            "split",
            (cumulative_lines - F.col("last_place")).alias("offset"),
        )
    )
    joined_df = lookup(
        lines_df, offsets_df, ["file_name", "split"], "inner", spread_by=["place"]
    )
    return joined_df.selectExpr("file_name", "place + offset AS line_no", "line_text")
