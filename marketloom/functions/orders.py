"""Delivery predicates and durations for staged orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.times import calendar_days_between

CANCELED_STATUSES = ("canceled", "unavailable")


def is_delivered() -> Column:
    """Check whether the status is delivered, even if no delivery timestamp was recorded."""
    return F.col("order_status") == "delivered"


def is_completed() -> Column:
    """Check whether the order is delivered and has a delivery timestamp (the RFM mart filter)."""
    return is_delivered() & F.col("delivered_at").isNotNull()


def has_delivery_outcome() -> Column:
    """Check whether the order is completed and has an estimate (the delivery mart filter)."""
    return is_completed() & F.col("estimated_delivery_at").isNotNull()


def is_delayed() -> Column:
    """Check whether delivery was later than estimated; false if either timestamp is null."""
    return F.coalesce(
        F.col("delivered_at") > F.col("estimated_delivery_at"), F.lit(False)
    )


def delay_days() -> Column:
    """Return calendar days from estimated to actual delivery; negative when early."""
    return calendar_days_between("estimated_delivery_at", "delivered_at")


def delivery_days() -> Column:
    """Return calendar days from purchase to delivery."""
    return calendar_days_between("ordered_at", "delivered_at")


def promised_days() -> Column:
    """Return calendar days from purchase to estimated delivery."""
    return calendar_days_between("ordered_at", "estimated_delivery_at")
