"""Order status history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.layout import SKEWED_LAYOUT, KeyLayout, infer_key_layout
from marketloom.operators.ordered import OrderedScan
from marketloom.sources.changing_tables import KeyedTable

_CHANGES_SCHEMA = (
    "order_id string, changed_at timestamp_ntz, update_id bigint, order_status string"
)
_VERSIONS_SCHEMA = (
    "order_id string, version_no int, order_status string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def build_status_versions(
    updates: DataFrame, layout: KeyLayout = SKEWED_LAYOUT
) -> DataFrame:
    """Collapse consecutive equal statuses per order, breaking timestamp ties by highest update id."""

    def with_lag_and_lead(df: DataFrame, column: str) -> DataFrame:
        scan = OrderedScan(["order_id"], ["changed_at"], neighbours=[column])
        return (
            scan.over_whole_groups(df) if layout.is_even else scan.over_small_groups(df)
        )

    deduplicated = (
        layout.gather(updates, "order_id")
        .groupBy("order_id", "changed_at")
        .agg(F.max_by("order_status", "update_id").alias("order_status"))
    )
    is_unchanged = F.col("order_status").eqNullSafe(F.col("previous_order_status"))
    transitions = with_lag_and_lead(deduplicated, "order_status").filter(
        (F.col("position") == 1) | ~is_unchanged
    )
    return with_lag_and_lead(
        transitions.select(*deduplicated.columns), "changed_at"
    ).select(
        "order_id",
        F.col("position").cast("int").alias("version_no"),
        "order_status",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_changed_at").isNull().alias("is_current"),
    )


class StatusHistory:
    """Persisted order status history.

    A late-arriving update can split an already closed version, so the full change log is kept
    per order and used to recompute the versions of every order in a batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, f"{path}/versions", ["order_id"], _VERSIONS_SCHEMA, "valid_from"
        )
        self._changes = KeyedTable(
            spark, f"{path}/changes", ["order_id"], _CHANGES_SCHEMA, "changed_at"
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates into the history."""
        changes = updates.select("order_id", "changed_at", "update_id", "order_status")
        change_log = self._changes.extend(changes.dropna(subset="order_id"))
        layout = infer_key_layout([change_log.select("order_id")])
        self.table.merge(build_status_versions(change_log, layout))

    def read(self) -> DataFrame:
        """Return all status versions of all orders."""
        return self.table.read()
