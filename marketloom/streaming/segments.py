"""Incrementally update customer RFM values and segments from a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_sum
from marketloom.functions.orders import is_completed
from marketloom.functions.segments import DEFAULT_SEGMENT_RULE, SegmentRule
from marketloom.models import marts
from marketloom.models.staging import Staging, get_staged_columns
from marketloom.operators.layout import SKEWED_LAYOUT
from marketloom.streaming.jobs import StreamMergeJob, deduplicate_stream


class CustomerSegments(StreamMergeJob):
    """Maintain the segment mart from a stream of raw orders and the static tables in ``staged``.

    Only running totals per customer are stored. Recency and segment depend on the latest purchase
    across all customers, so they are computed on read rather than rewritten with every batch.
    """

    _SCHEMA = (
        "customer_unique_id string, last_ordered_at timestamp_ntz, "
        "frequency bigint, monetary decimal(18,2)"
    )

    def __init__(
        self,
        raw_orders: DataFrame,
        staged: Staging,
        folder: str,
        rule: SegmentRule = DEFAULT_SEGMENT_RULE,
    ) -> None:
        super().__init__(raw_orders.sparkSession, folder)
        key_columns = ["customer_unique_id"]
        self._totals = self._table(
            "totals", key_columns, self._SCHEMA, "last_ordered_at"
        )
        self._orders = raw_orders
        self._staged = staged
        self._rule = rule

    def read(self) -> DataFrame:
        """Return the segment mart for the orders processed so far."""
        totals, latest_ordered_at = self._totals.read_with_latest()
        return marts.build_segment_mart(
            marts.build_rfm_mart(totals, latest_ordered_at), self._rule
        )

    def _changes(self) -> DataFrame:
        return deduplicate_stream(
            self._orders.select(*get_staged_columns("orders")).filter(is_completed())
        )

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        customers, payments = (
            self._look_up(source, self._staged.with_repeats(source), changes, join_key)
            for source, join_key in (
                ("customers", "customer_id"),
                ("order_payments", "order_id"),
            )
        )
        deltas = marts.compute_customer_totals(
            marts.build_paid_orders(changes, customers, payments, SKEWED_LAYOUT)
        )
        aggregations = [
            F.max("last_ordered_at").alias("last_ordered_at"),
            F.sum("frequency").alias("frequency"),
            money_sum("monetary").alias("monetary"),
        ]
        self._totals.accumulate(deltas, aggregations, batch_id)
