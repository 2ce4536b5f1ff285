"""Rule-based classification of customers into four segments."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published segment names.
VIP = "VIP Customers"
ACTIVE = "Active Customers"
AT_RISK = "At-Risk Customers"
LOST = "Lost Customers"
SEGMENTS = (VIP, ACTIVE, AT_RISK, LOST)


@dataclass(frozen=True)
class SegmentRule:
    """Thresholds that classify VIPs by spend and other customers by days since last purchase."""

    vip_monetary: Decimal = Decimal(500)
    active_days: int = 180
    at_risk_days: int = 365

    def __post_init__(self) -> None:
        if self.active_days >= self.at_risk_days:
            raise ValueError("active_days must be below at_risk_days")

    def segment(self) -> Column:
        """Derive the segment from ``recency`` and ``monetary``; null recency maps to ``LOST``."""
        recency = F.col("recency")
        return (
            F.when(recency.isNull(), LOST)
            .when(F.col("monetary") >= self.vip_monetary, VIP)
            .when(recency <= self.active_days, ACTIVE)
            .when(recency <= self.at_risk_days, AT_RISK)
            .otherwise(LOST)
        )


DEFAULT_SEGMENT_RULE = SegmentRule()
