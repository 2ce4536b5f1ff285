"""Incrementally updated tables for the staged orders and the order mart.

Both store each row's update version, so a late-arriving older update never overwrites a newer
one, and replaying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.incremental.changes import (
    VERSION_COLUMNS,
    with_null_version,
    filter_newer_updates,
)
from marketloom.models.marts import (
    ORDER_MART_SOURCES,
    build_order_mart,
    order_totals,
    build_order_mart_from_staging,
)
from marketloom.models.staging import Staging
from marketloom.operators.layout import SKEWED_LAYOUT, KeyLayout
from marketloom.session import checkpoint, run_concurrently
from marketloom.sources.changing_tables import KeyedTable


class OrderTable:
    """Orders from ``staged``, with the ``update_id`` and ``changed_at`` of their latest update.

    Partitioned by purchase month and registered as the temp view ``SQL_NAME`` after each change.
    """

    SQL_NAME = "current_orders"

    def __init__(self, spark: SparkSession, path: str, staged: Staging) -> None:
        self.table = KeyedTable(
            spark, f"{path}/rows", ["order_id"], month_of="ordered_at"
        )
        self._path = path
        self._staged = staged

    def is_started(self) -> bool:
        """Return whether the table exists."""
        return self.table.exists()

    def start(self) -> None:
        """Initialize the table from the full export."""
        self.table.replace(with_null_version(self._exported_rows()))
        self.register()

    def apply(self, updates: DataFrame) -> None:
        """Upsert the new and changed orders in a batch, leaving other orders untouched."""
        stored = checkpoint(
            self.table.lookup(updates).select(
                "order_id", "ordered_at", *VERSION_COLUMNS
            )
        )
        changed_orders = checkpoint(filter_newer_updates(stored, updates))
        if not changed_orders.isEmpty():
            self.table.merge(
                self._changed_rows(changed_orders),
                replaced=changed_orders,
                looked_up=stored,
            )
        self.register()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()

    def register(self) -> None:
        """Register the current rows as a temp view."""
        self.read().createOrReplaceTempView(self.SQL_NAME)

    def _exported_rows(self) -> DataFrame:
        return self._staged.orders

    def _changed_rows(self, changed_orders: DataFrame) -> DataFrame:
        return changed_orders


class OrderMartTable(OrderTable):
    """Order mart built from the current orders and the other ``staged`` tables.

    Items and payments are aggregated once into a bucketed table with one row per order, which the
    initial load and all batches reuse. Batches look up customers in a bucketed copy.
    """

    SQL_NAME = "current_mart_orders"

    def read(self) -> DataFrame:
        """Return the current mart without its version columns."""
        return self.table.read().drop(*VERSION_COLUMNS)

    def _exported_rows(self) -> DataFrame:
        layout = self._staged.layout("order_items", "order_payments")
        return build_order_mart_from_staging(
            self._staged, self._totals(layout, afresh=True).read()
        )

    def _changed_rows(self, changed_orders: DataFrame) -> DataFrame:
        customers, items, payments = map(
            self._staged.with_repeats, ORDER_MART_SOURCES[1:]
        )
        path = f"{self._path}/customers"
        lookups = (
            lambda: KeyedTable.copy_of(customers, path, "customer_id").lookup(
                changed_orders
            ),
            lambda: self._totals(SKEWED_LAYOUT).lookup(changed_orders),
        )
        matched_customers, totals = run_concurrently(
            changed_orders.sparkSession, lookups
        )
        return build_order_mart(
            changed_orders, matched_customers, items, payments, SKEWED_LAYOUT, totals
        )

    def _totals(self, layout: KeyLayout, afresh: bool = False) -> KeyedTable:
        """Return the totals table for all order ids, including orders that have yet to arrive."""
        items, payments = map(
            self._staged.with_repeats, ("order_items", "order_payments")
        )
        totals = order_totals(items, payments, layout)
        return KeyedTable.copy_of(
            totals, f"{self._path}/order_totals", "order_id", afresh
        )
