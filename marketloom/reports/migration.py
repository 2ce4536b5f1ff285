"""Monthly transitions between customer segments.

A customer's segment can only change at the snapshot after a purchase, or at the snapshots where
recency crosses one of the two thresholds. Only these change points are computed per customer.
Retained counts are derived from running totals, which avoids a row per customer per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.orders import is_completed
from marketloom.functions.segments import DEFAULT_SEGMENT_RULE, SegmentRule
from marketloom.functions.times import (
    calendar_days_between,
    calendar_months_between,
    next_month_start,
)
from marketloom.session import checkpoint


def compute_segment_migration(
    orders: DataFrame, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Count customers by monthly snapshot, previous segment (null if new) and current segment."""
    transitions = checkpoint(
        _compute_change_points(orders, rule)
        .groupBy("snapshot_date", "previous_segment", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.max("bought_before").alias("bought_before"),
        )
    )
    transitions = (
        transitions.withColumn(
            "last_snapshot", transitions.agg(F.max("bought_before")).scalar()
        )
        .filter(F.col("snapshot_date") <= F.col("last_snapshot"))
        .filter(~F.col("previous_segment").eqNullSafe(F.col("segment")))
    )
    retained = _count_retained_customers(transitions)
    return transitions.select(*retained.columns).union(retained)


def _compute_change_points(orders: DataFrame, rule: SegmentRule) -> DataFrame:
    """Compute each customer's segment at the snapshots where it can change."""
    monthly_purchases = (
        orders.filter(is_completed())
        .dropna(subset=["customer_unique_id", "ordered_at"])
        .groupBy(
            "customer_unique_id", next_month_start("ordered_at").alias("bought_before")
        )
        .agg(
            F.max("ordered_at").cast("date").alias("last_purchase"),
            F.sum("total_payment").alias("spent"),
        )
    )

    # Both windows process at most three rows per customer and purchase month.
    month_window = Window.partitionBy("customer_unique_id").orderBy("bought_before")
    snapshot_window = Window.partitionBy("customer_unique_id").orderBy("snapshot_date")
    offsets = (0, rule.active_days, rule.at_risk_days)
    snapshots = F.array(
        *(next_month_start(F.date_add("last_purchase", days)) for days in offsets)
    )
    snapshot_date = F.col("snapshot_date")
    superseded_date = F.col("superseded")
    return (
        monthly_purchases.withColumn("monetary", F.sum("spent").over(month_window))
        .withColumn("superseded", F.lead("bought_before").over(month_window))
        .withColumn("snapshot_date", F.explode(F.array_distinct(snapshots)))
        .filter(snapshot_date >= F.col("bought_before"))
        .filter(superseded_date.isNull() | (snapshot_date < superseded_date))
        .withColumn("recency", calendar_days_between("last_purchase", "snapshot_date"))
        .withColumn("segment", rule.segment())
        .withColumn("previous_segment", F.lag("segment").over(snapshot_window))
    )


def _count_retained_customers(transitions: DataFrame) -> DataFrame:
    """Count customers whose segment is unchanged: segment size minus that month's inflow."""
    customer_count = F.col("customers")
    inflows = transitions.withColumns(
        {"arrived": customer_count, "change": customer_count}
    )
    outflows = transitions.filter(F.col("previous_segment").isNotNull()).withColumns(
        {
            "segment": F.col("previous_segment"),
            "arrived": F.lit(0),
            "change": -customer_count,
        }
    )
    flows = (
        inflows.unionByName(outflows)
        .groupBy("segment", "snapshot_date", "last_snapshot")
        .agg(F.sum("arrived").alias("arrived"), F.sum("change").alias("change"))
    )

    window = Window.partitionBy("segment").orderBy("snapshot_date")
    interval_end = F.coalesce(
        F.lead("snapshot_date").over(window), F.add_months("last_snapshot", 1)
    )
    inflow_count = F.when(F.col("months_on") == 0, F.col("arrived")).otherwise(0)
    return (
        flows.withColumn("members", F.sum("change").over(window))
        .withColumn("months", calendar_months_between("snapshot_date", interval_end))
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .select(
            F.add_months("snapshot_date", "months_on").alias("snapshot_date"),
            F.col("segment").alias("previous_segment"),
            "segment",
            (F.col("members") - inflow_count).alias("customers"),
        )
        .filter(F.col("customers") > 0)
    )
