"""Base class for streaming jobs: state store configuration, checkpointing and restarts."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.session import session_settings

logger = logging.getLogger(__name__)

# State grows with key cardinality, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under a shared ``folder``.

    Restarting a job with the same folder resumes from the checkpoint. Spark replays the uncommitted
    micro-batch with the same batch id, so ``store_batch`` must be idempotent.
    """

    # The table that defines the schema of the input stream.
    input_table = "loan_changes"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_log)
        )
        with session_settings(self.spark, _STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _store_and_log(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_batch(batch_df, batch_id)
        logger.info("Stored batch %d under %s", batch_id, self.folder)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column so that versions of a row can be ordered by the micro-batch that wrote them."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))
