"""Credit alerts derived from the change feed and revised when late events arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from loanlens.functions.numbers import nan_to_null
from loanlens.functions.ratings import notch_sql, rating_sql
from loanlens.functions.sql import literal
from loanlens.operators.groups import first_per_key, last_per_key
from loanlens.operators.lookup import lookup
from loanlens.operators.sequences import with_lookback
from loanlens.quality.standard import DEFAULT_PD_CHECK, MIN_DEFAULTED_PD
from loanlens.schemas import DOUBLE, STRING, TIME, LONG, build_schema
from loanlens.sources.revisions import MergeOnReadTable
from loanlens.sources.scratch import checkpoint
from loanlens.streaming.job import StreamJob, with_batch_id

_EVENT_ORDER = ("changed_at", "change_id")
_LOAN_UPSERT_FILTER = "loan_id IS NOT NULL AND change_type != 'DELETE'"
_CHANGE_COLUMN_TYPES = {"loan_id": STRING, "changed_at": TIME, "change_id": LONG}

_RATINGS_SCHEMA = build_schema(
    **_CHANGE_COLUMN_TYPES, notch=IntegerType(), batch_id=LONG
)
_RATING_CHANGES_SCHEMA = build_schema(
    **_CHANGE_COLUMN_TYPES, notch=IntegerType(), notches=IntegerType(), batch_id=LONG
)
_STALE_ALERTS_SCHEMA = build_schema(
    **_CHANGE_COLUMN_TYPES, is_open=BooleanType(), pd_score=DOUBLE, feed_time=TIME
)


class DowngradeAlerts(StreamJob):
    """Alerts on every change that downgrades a loan by at least ``min_notches`` in one step.

    Events can arrive arbitrarily late and out of order, so the full rating history is retained. It is kept in a narrow
    table because a hot loan ID would become one unbounded value in the state store. Each batch reads only the Parquet
    pages for its loans and re-evaluates their transitions from the earliest new event on. The latest evaluation of a
    change takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str, min_notches: int = 2):
        super().__init__(spark, folder)
        self.min_notches = min_notches
        keep_first, keep_last = (
            partial(dedup_fn, keys=["change_id"], order=["batch_id"])
            for dedup_fn in (first_per_key, last_per_key)
        )
        self._ratings = MergeOnReadTable(
            spark, f"{folder}/ratings", _RATINGS_SCHEMA, "loan_id", keep_first
        )
        self._verdicts = MergeOnReadTable(
            spark, f"{folder}/alerts", _RATING_CHANGES_SCHEMA, "change_id", keep_last
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        ratings_df = stream_df.filter(_LOAN_UPSERT_FILTER).selectExpr(
            "loan_id", *_EVENT_ORDER, f"{notch_sql('risk_rating')} AS notch"
        )
        return ratings_df.filter("notch IS NOT NULL")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new alerts and re-evaluated rating transitions, which may retract earlier alerts."""
        self._ratings.add(with_batch_id(batch_df, batch_id))
        transitions_df = with_lookback(
            self._disturbed_steps(batch_df, batch_id),
            ["loan_id"],
            _EVENT_ORDER,
            reach=1,
            columns=lambda window: {
                "notches": F.col("notch") - F.lag("notch").over(window)
            },
        )
        updates_df = transitions_df.filter(
            f"to_judge IS NOT NULL AND (seen_before OR notches >= {self.min_notches})"
        )
        self._verdicts.add(with_batch_id(updates_df, batch_id))

    def result(self) -> DataFrame:
        alerts_df = self._verdicts.read().filter(F.col("notches") >= self.min_notches)
        return alerts_df.selectExpr(
            "change_id",
            "loan_id",
            "changed_at",
            f"{rating_sql('notch - notches')} AS from_rating",
            f"{rating_sql('notch')} AS to_rating",
            "notches",
        )

    def _disturbed_steps(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each affected loan's deduplicated ratings to evaluate (``to_judge``), plus the preceding rating."""
        sort_key = F.struct(*_EVENT_ORDER)
        affected_loans_df = batch_df.groupBy("loan_id").agg(
            F.min(sort_key).alias("earliest")
        )
        candidates_df = self._ratings.stored_rows_near(batch_df)
        history_df = lookup(
            candidates_df, affected_loans_df, ["loan_id"], "inner", few_match=True
        ).select(
            *_CHANGE_COLUMN_TYPES,
            "notch",
            (F.col("batch_id") < batch_id).alias("seen_before"),
            F.when(sort_key >= F.col("earliest"), F.col("change_id")).alias("to_judge"),
        )
        return checkpoint(
            last_per_key(
                history_df, ["loan_id", "to_judge"], [*_EVENT_ORDER, "seen_before"]
            )
        )


class StaleDefaultAlerts(StreamJob):
    """Alerts on a loan's first default with a low PD score, and tracks whether it is rescored within 24 hours.

    The 24-hour window after a trigger spans the rest of that day and the start of the next, so the state per loan
    and day only needs the first trigger, the last correction, and the first correction of the following day.
    These are min/max aggregates, so duplicate and out-of-order events do not affect them.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._alerts = MergeOnReadTable(
            spark,
            f"{folder}/alerts",
            _STALE_ALERTS_SCHEMA,
            "loan_id",
            _deduplicate_alerts,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = nan_to_null(stream_df).selectExpr(
            "*",
            "struct(changed_at, change_id, pd_score) AS change",
            f"{_LOAN_UPSERT_FILTER} AND {DEFAULT_PD_CHECK.fails_in_scope} AS triggers",
            f"{_LOAN_UPSERT_FILTER} AND pd_score BETWEEN {literal(MIN_DEFAULTED_PD)} AND 1 AS corrects",
        )
        # All other changes only advance the feed's event time, and are grouped under a null loan ID.
        daily_df = (
            changes_df.withColumn(
                "days_back", F.expr("explode(IF(corrects, array(0, 1), array(0)))")
            )
            .groupBy(
                F.expr("IF(triggers OR corrects, loan_id, NULL) AS loan_id"),
                F.expr("date_sub(DATE(changed_at), days_back) AS day"),
            )
            .agg(
                F.expr("min(IF(triggers, change, NULL)) AS trigger"),
                F.expr("max(IF(corrects AND days_back = 0, change, NULL)) AS last_fix"),
                F.expr("min(IF(days_back = 1, changed_at, NULL)) AS next_day_fix"),
                F.max("changed_at").alias("feed_time"),
            )
        )
        is_corrected = "last_fix > trigger OR next_day_fix - trigger.changed_at <= INTERVAL 24 HOURS"
        return daily_df.selectExpr(
            "IF(trigger IS NULL, NULL, loan_id) AS loan_id",
            "trigger.*",
            f"({is_corrected}) IS NOT TRUE AS is_open",
            "feed_time",
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.add(_deduplicate_alerts(batch_df))

    def result(self) -> DataFrame:
        """Return the alerts. OVERDUE is derived on read from the latest event time, so open alerts need no rewrite."""
        max_event_time = self._alerts.stored_rows().agg(F.max("feed_time")).scalar()
        state_sql = """
            CASE WHEN NOT is_open THEN 'CORRECTED'
                 WHEN now - changed_at > INTERVAL 24 HOURS THEN 'OVERDUE'
                 ELSE 'PENDING'
            END AS alert_state"""
        alerts_df = (
            self._alerts.read()
            .filter("loan_id IS NOT NULL")
            .withColumn("now", max_event_time)
        )
        return alerts_df.selectExpr(
            "loan_id", "change_id", "changed_at", "pd_score", state_sql
        )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert for each loan, preferring its corrected version.

    Taking the minimum works because an alert is only superseded by an earlier one and only goes from open to corrected.
    The row with a null loan ID carries the latest event time of the changes that affected no alert.
    """
    earliest_alert = F.min(F.struct(*_EVENT_ORDER, "is_open", "pd_score")).alias(
        "alert"
    )
    deduplicated_df = alerts.groupBy("loan_id").agg(
        earliest_alert, F.max("feed_time").alias("feed_time")
    )
    return deduplicated_df.select("loan_id", "alert.*", "feed_time")
