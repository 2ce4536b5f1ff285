"""Incrementally update customer segments and emit segment transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.segments import DEFAULT_SEGMENT_RULE, SegmentRule
from marketloom.incremental.changes import (
    VERSION_COLUMNS,
    with_null_version,
    filter_newer_updates,
    stage_updates,
)
from marketloom.models.marts import (
    compute_customer_totals,
    get_latest_purchase_time,
    build_paid_orders,
    recency,
)
from marketloom.models.staging import Staging
from marketloom.operators.joins import join_skewed
from marketloom.operators.layout import SKEWED_LAYOUT, KeyLayout
from marketloom.session import checkpoint, run_concurrently
from marketloom.sources.changing_tables import KeyedTable
from marketloom.sources.tables import Warehouse

_CUSTOMER_KEY = "customer_unique_id"
_METRIC_COLUMNS = ("last_ordered_at", "frequency", "monetary", "segment")
_ORDER_CUSTOMERS_SCHEMA = (
    "order_id string, customer_id string, ordered_at timestamp_ntz"
)
_SOURCE_TABLES = ("orders", "customers", "order_payments")


class SegmentTable:
    """Segments of all identified buyers in ``staged``, partitioned by last purchase month.

    Each new purchase shifts recency for all customers, so the table stores the last purchase time
    instead. A refresh only re-aggregates customers affected by the batch. The rest are
    reclassified from their stored metrics and rewritten only if recency changes their segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        staged: Staging,
        rule: SegmentRule = DEFAULT_SEGMENT_RULE,
    ) -> None:
        self.table = KeyedTable(
            spark, f"{path}/segments", [_CUSTOMER_KEY], month_of="last_ordered_at"
        )
        self._winners = KeyedTable(
            spark, f"{path}/winners", ["order_id"], month_of="changed_at"
        )
        self._owners = KeyedTable(
            spark, f"{path}/owners", ["order_id"], _ORDER_CUSTOMERS_SCHEMA, "ordered_at"
        )
        self._steps = Warehouse(spark, path)
        self._staged = staged
        self._rule = rule

    def start(self) -> None:
        """Initialize the segments from the full export."""
        orders, customers, payments = map(self._staged.with_repeats, _SOURCE_TABLES)
        totals = _totals(
            orders, customers, payments, self._staged.layout(*_SOURCE_TABLES)
        )
        self.table.replace(
            self._judged(totals, get_latest_purchase_time(orders)).drop("recency")
        )
        self._winners.replace(with_null_version(orders).limit(0))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply a possibly out-of-order or replayed batch; write and return segment transitions.

        Each key set is materialized so that Spark plans the next join using its actual size.
        """
        base_orders, customers, payments = map(
            self._staged.with_repeats, _SOURCE_TABLES
        )
        order_customers = self._record(updates)
        latest_updates = self._winners.read()
        orders = join_skewed(
            base_orders, latest_updates, "order_id", "anti"
        ).unionByName(latest_updates.drop(*VERSION_COLUMNS))
        latest_purchase_time = get_latest_purchase_time(orders)

        # Metrics may change for any customer ever associated with an updated order.
        original_orders = join_skewed(base_orders, order_customers, "order_id", "semi")
        customer_ids = original_orders.select("customer_id").union(
            order_customers.select("customer_id")
        )
        customer_ids = self._steps.write(
            "touched_customer_ids", customer_ids.distinct()
        )
        affected_keys = self._matching(
            "touched_buyers", customers, customer_ids, "customer_id"
        ).select(_CUSTOMER_KEY)
        affected_customers = self._matching(
            "their_customer_ids", customers, affected_keys, _CUSTOMER_KEY
        )
        affected_orders = self._matching(
            "their_orders", orders, affected_customers, "customer_id"
        )
        affected_payments = join_skewed(payments, affected_orders, "order_id", "semi")
        recomputed = self._judged(
            _totals(
                affected_orders, affected_customers, affected_payments, SKEWED_LAYOUT
            ),
            latest_purchase_time,
        )

        old_metrics = F.struct(*_METRIC_COLUMNS).alias("old")
        comparison = recomputed.join(
            self.table.lookup(affected_keys).select(_CUSTOMER_KEY, old_metrics),
            _CUSTOMER_KEY,
            "full",
        )
        has_changed = ~F.col("old").eqNullSafe(F.struct(*_METRIC_COLUMNS))
        reclassified = self._judged(
            self.table.read().select("*", old_metrics), latest_purchase_time
        ).filter(has_changed)
        recency_only_changes = join_skewed(
            reclassified, affected_keys, _CUSTOMER_KEY, "anti"
        )
        changes = checkpoint(
            comparison.filter(has_changed).unionByName(recency_only_changes)
        )

        # Write transitions first: if the run fails before the merge, a retry reproduces them.
        transitions = self._steps.write("changes", _get_segment_transitions(changes))
        upserts = changes.filter(F.col("segment").isNotNull())
        self.table.merge(
            upserts.select(_CUSTOMER_KEY, *_METRIC_COLUMNS), replaced=changes
        )
        return transitions

    def _record(self, updates: DataFrame) -> DataFrame:
        """Persist a batch's latest updates and return the customer history of its orders."""
        order_customers = stage_updates(updates).select(
            "order_id", "customer_id", "ordered_at"
        )
        jobs = (
            lambda: self._owners.extend(order_customers),
            lambda: self._winners.merge(
                filter_newer_updates(self._winners.lookup(updates), updates)
            ),
        )
        return run_concurrently(updates.sparkSession, jobs)[0]

    def _matching(
        self, step_name: str, df: DataFrame, lookup_keys: DataFrame, join_key: str
    ) -> DataFrame:
        return self._steps.write(
            step_name, join_skewed(df, lookup_keys, join_key, "semi").distinct()
        )

    def _judged(self, totals: DataFrame, latest_purchase_time: Column) -> DataFrame:
        rfm = totals.withColumn("recency", recency(latest_purchase_time))
        return rfm.withColumn("segment", self._rule.segment())


def _totals(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, layout: KeyLayout
) -> DataFrame:
    paid_orders = build_paid_orders(orders, customers, payments, layout)
    return compute_customer_totals(paid_orders.filter(F.col(_CUSTOMER_KEY).isNotNull()))


def _get_segment_transitions(changes: DataFrame) -> DataFrame:
    old_segment = F.col("old.segment")
    new_segment = F.col("segment")
    change_kind = (
        F.when(old_segment.isNull(), "added")
        .when(new_segment.isNull(), "removed")
        .otherwise("moved")
    )
    return changes.filter(~old_segment.eqNullSafe(new_segment)).select(
        _CUSTOMER_KEY,
        change_kind.alias("change_kind"),
        old_segment.alias("old_segment"),
        new_segment.alias("new_segment"),
        "recency",
        "monetary",
    )
