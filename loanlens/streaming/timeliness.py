"""Sessionization of the change feed by source system, with late-arrival metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import seconds_between
from loanlens.schemas import STRING, TIME, LONG, build_schema
from loanlens.sources.parts import NumberedParts
from loanlens.streaming.feeds import deduplicate_stream
from loanlens.streaming.job import StreamJob

_SESSIONS_SCHEMA = build_schema(
    source_system=STRING,
    first_changed_at=TIME,
    last_changed_at=TIME,
    change_count=LONG,
    late_count=LONG,
    max_delay_seconds=LONG,
)


class FeedSessions(StreamJob):
    """Sessionizes changes by source system, starting a new session after inactivity longer than ``gap``.

    Each batch is pre-aggregated by source and tumbling window of length ``gap``, since changes in the same
    window always share a session. These partial sessions are merged with the stored ones, so a late change can
    bridge two existing sessions. The merge handles only a few rows per source and hour, regardless of volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        late_after: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.late_after = late_after
        self._sessions = NumberedParts(spark, f"{folder}/sessions", _SESSIONS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = seconds_between("changed_at", "arrived_at").alias("delay")
        return deduplicate_stream(
            stream_df.select("change_id", "source_system", "changed_at", delay),
            "change_id",
        ).select(
            "source_system",
            F.col("changed_at").alias("first_changed_at"),
            F.col("changed_at").alias("last_changed_at"),
            F.lit(1).alias("change_count"),
            (F.col("delay") > self.late_after.total_seconds())
            .cast("int")
            .alias("late_count"),
            F.col("delay").alias("max_delay_seconds"),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tumbling_window = F.window(
            "first_changed_at", f"{self.gap.total_seconds()} seconds"
        )
        stored_df = self._sessions.read([batch_id - 1] if batch_id else [])
        partials_df = stored_df.unionByName(_merge_sessions(batch_df, tumbling_window))

        source_window = Window.partitionBy("source_system").orderBy("first_changed_at")
        prev_max_end = F.max("last_changed_at").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partials_df.withColumn(
            "ends_silence", F.col("first_changed_at") - prev_max_end > F.lit(self.gap)
        )
        sessionized_df = flagged_df.withColumn(
            "session", F.count_if("ends_silence").over(source_window)
        )
        self._sessions.write(
            _merge_sessions(sessionized_df, F.col("session")), batch_id
        )

    def result(self) -> DataFrame:
        return self._sessions.read_last()


def _merge_sessions(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    merged_df = sessions_df.groupBy("source_system", group_key).agg(
        F.min("first_changed_at").alias("first_changed_at"),
        F.max("last_changed_at").alias("last_changed_at"),
        F.sum("change_count").alias("change_count"),
        F.sum("late_count").alias("late_count"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
    return merged_df.select(*_SESSIONS_SCHEMA.names)
