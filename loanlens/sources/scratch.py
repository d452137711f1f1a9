"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk, so losing an executor loses no finished step.
"""

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import session_settings

logger = logging.getLogger(__name__)

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loanlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    logger.info("Working in %s", path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_table(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write large results as compressed Parquet so later steps can prune columns.

    The upstream shuffle files are no longer needed afterwards, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
