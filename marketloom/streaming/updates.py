"""Streaming order update jobs: hourly counts, latest order state and stalled order alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.orders import CANCELED_STATUSES, is_delayed
from marketloom.functions.times import hour_start, hours_interval
from marketloom.incremental.changes import VERSION_COLUMNS, stage_updates
from marketloom.operators.joins import join_skewed
from marketloom.sources.changing_tables import BatchLog
from marketloom.sources.schemas import get_table_schema
from marketloom.streaming.jobs import StreamMergeJob, deduplicate_stream

LATE_AFTER_HOURS = 24
STALLED_AFTER_HOURS = 72
POST_APPROVAL_STATUSES = ("shipped", "delivered", *CANCELED_STATUSES)


class StatusWindows(StreamMergeJob):
    """Count updates per hourly window and status, routing those over a day late to ``late``.

    There is no watermark: each update is counted or logged as late exactly once, no matter how far
    out of order its file arrives, such as during a backfill.
    """

    _SCHEMA = (
        "window_start timestamp_ntz, window_end timestamp_ntz, "
        "order_status string, update_count bigint"
    )

    def __init__(self, updates: DataFrame, folder: str) -> None:
        super().__init__(updates.sparkSession, folder)
        key_columns = ["window_start", "window_end", "order_status"]
        self.late = BatchLog(
            self.spark, f"{self.folder}/late", get_table_schema("order_updates")
        )
        self._windows = self._table(
            "windows", key_columns, self._SCHEMA, "window_start"
        )
        self._updates = updates

    def read(self) -> DataFrame:
        """Return one row per hourly window and status, including windows that are still open."""
        return self._windows.read()

    def _changes(self) -> DataFrame:
        return deduplicate_stream(self._updates)

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > F.col("changed_at") + hours_interval(
            LATE_AFTER_HOURS
        )
        self.late.append(changes.filter(is_late), batch_id)
        on_time = changes.filter(~is_late).select(
            hour_start("changed_at").alias("window_start"),
            (hour_start("changed_at") + hours_interval(1)).alias("window_end"),
            "order_status",
            F.lit(1).alias("update_count"),
        )
        self._windows.accumulate(
            on_time, [F.sum("update_count").alias("update_count")], batch_id
        )


class LatestOrderState(StreamMergeJob):
    """Track each order's latest update and update count, regardless of arrival order."""

    _SCHEMA = (
        "order_id string, update_id bigint, changed_at timestamp_ntz, "
        "order_status string, is_delayed boolean, update_count bigint"
    )
    _STATE = ("update_id", "changed_at", "order_status", "is_delayed")

    def __init__(self, updates: DataFrame, folder: str) -> None:
        super().__init__(updates.sparkSession, folder)
        self._states = self._table("states", ["order_id"], self._SCHEMA, "changed_at")
        self._updates = updates

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._states.read()

    def _changes(self) -> DataFrame:
        states = stage_updates(self._updates).withColumn("is_delayed", is_delayed())
        return deduplicate_stream(states.select("order_id", *self._STATE))

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        latest_values = [
            F.max_by(name, F.struct(*VERSION_COLUMNS)).alias(name)
            for name in self._STATE
        ]
        update_count = F.sum("update_count").alias("update_count")
        deltas = changes.withColumn("update_count", F.lit(1))
        self._states.accumulate(deltas, [*latest_values, update_count], batch_id)


class StalledOrders(StreamMergeJob):
    """Raise an alert for each approved order whose status does not advance by its deadline.

    The current event time is the maximum ``changed_at`` across the stream, so orders with no further
    updates also time out. A late update can change an approval time or retract an alert, so each
    order's status history is stored and the orders in a batch are re-evaluated against it. Other
    orders are checked only if their deadline has passed since the previous batch.
    """

    _STEPS = "order_id string, changed_at timestamp_ntz, order_status string"
    _SCHEMA = "order_id string, approved_at timestamp_ntz, deadline timestamp_ntz, moved_at timestamp_ntz"

    def __init__(
        self, updates: DataFrame, folder: str, timeout_hours: int = STALLED_AFTER_HOURS
    ) -> None:
        super().__init__(updates.sparkSession, folder)
        self._steps = self._table("steps", ["order_id"], self._STEPS, "changed_at")
        self._waiting = self._table("waiting", ["order_id"], self._SCHEMA, "deadline")
        self._alerts = self._table("alerts", ["order_id"], self._SCHEMA, "deadline")
        self._updates = updates
        self._patience_hours = timeout_hours

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def _changes(self) -> DataFrame:
        return self._updates.select("order_id", "changed_at", "order_status")

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        is_tracked_status = F.col("order_status").isin(
            "approved", *POST_APPROVAL_STATUSES
        )
        new_events = changes.filter(is_tracked_status).dropna(subset="order_id")
        self._waiting.merge(
            self._not_moved_in_time(self._steps.extend(new_events)), new_events
        )

        # The stream's event time is stored as a string in the alerts table's metadata.
        previous_time = F.lit(self._alerts.notes().get("now")).cast("timestamp_ntz")
        (current_time,) = changes.agg(
            F.greatest(F.max("changed_at"), previous_time).cast("string")
        ).first()
        is_overdue = F.col("deadline") < F.lit(current_time).cast("timestamp_ntz")
        newly_overdue = self._waiting.read().filter(
            is_overdue & (F.col("deadline") >= previous_time)
        )
        affected = new_events.select("order_id").union(newly_overdue.select("order_id"))
        self._alerts.merge(
            self._waiting.lookup(affected).filter(is_overdue),
            affected,
            {"now": current_time},
        )

    def _not_moved_in_time(self, status_history: DataFrame) -> DataFrame:
        is_approval = F.col("order_status") == "approved"
        approvals = status_history.filter(is_approval).groupBy("order_id")
        approvals = approvals.agg(F.min("changed_at").alias("approved_at"))
        is_post_approval = ~is_approval & (F.col("changed_at") >= F.col("approved_at"))
        deadline = F.col("approved_at") + hours_interval(self._patience_hours)
        return (
            join_skewed(status_history, approvals, "order_id")
            .groupBy("order_id", "approved_at", deadline.alias("deadline"))
            .agg(F.min(F.when(is_post_approval, F.col("changed_at"))).alias("moved_at"))
            .filter(
                F.col("moved_at").isNull() | (F.col("moved_at") > F.col("deadline"))
            )
        )
