"""Order fulfilment duration and backlog reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import safe_divide
from marketloom.functions.orders import CANCELED_STATUSES, is_delivered
from marketloom.functions.times import (
    calendar_days_between,
    fractional_hours_between,
    month_start,
)
from marketloom.models import entities
from marketloom.models.staging import Staging
from marketloom.operators.distributions import quantile, rank_distinct_values
from marketloom.operators.joins import join_skewed

# Maps each stage to its start and end timestamp columns.
STAGES = {
    "approval": ("ordered_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}

DELIVERY_PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def compute_stage_durations(staged: Staging) -> DataFrame:
    """Compute the mean, median and 90th percentile of hours in each stage, by purchase month.

    An order is counted as skipped for a stage with a missing timestamp or a negative duration.
    """

    def build_duration(stage: str, start: str, end: str) -> Column:
        hours = F.when(F.col(start) <= F.col(end), fractional_hours_between(start, end))
        return F.struct(F.lit(stage).alias("stage"), hours.alias("value"))

    orders = entities.get_delivered_orders(staged).filter(
        F.col("ordered_at").isNotNull()
    )
    durations = orders.select(
        month_start("ordered_at").alias("purchase_month"),
        F.inline(
            F.array(
                *(build_duration(stage, *columns) for stage, columns in STAGES.items())
            )
        ),
    )
    keys = ["purchase_month", "stage"]
    valid_count = F.sum("ranks")
    return (
        rank_distinct_values(durations, keys)
        .groupBy(*keys)
        .agg(
            valid_count.alias("measured_orders"),
            (F.sum("copies") - valid_count).alias("skipped_orders"),
            safe_divide(F.sum(F.col("value") * F.col("copies")), valid_count).alias(
                "avg_hours"
            ),
            quantile(0.5).alias("median_hours"),
            quantile(0.9).alias("p90_hours"),
        )
    )


def estimate_delivery_percentiles(
    staged: Staging, percentiles: Sequence[int] = DELIVERY_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the hours from purchase to delivery, per customer state."""
    orders = entities.get_delivered_orders(staged).dropna(
        subset=["ordered_at", "delivered_at"]
    )
    hours = fractional_hours_between("ordered_at", "delivered_at")
    probabilities = [percent / 100 for percent in percentiles]
    state_metrics = (
        join_skewed(orders, entities.customers(staged), "customer_id", "left")
        .groupBy(entities.coalesce_unknown("customer_state").alias("customer_state"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(hours, probabilities, RANK_ACCURACY).alias("estimates"),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    estimates = state_metrics.select(
        "*", F.explode(percentile_map).alias("pct", "delivery_hours")
    )
    return estimates.select("customer_state", "pct", "order_count", "delivery_hours")


def compute_open_order_backlog(staged: Staging) -> DataFrame:
    """Count new, open and overdue orders for each day of the purchase period.

    Each order emits a +1 delta on the day it enters a status and a -1 delta on the day it leaves,
    so the cost per order does not depend on how long it stays open.
    """
    order_date = F.col("bought")
    delivery_date = F.col("arrived")
    overdue_from = F.when(
        F.col("due").isNotNull(), F.greatest(order_date, F.date_add("due", 1))
    )

    def build_delta(day: Column, metric: str, change: int) -> Column:
        fields = [F.lit(metric).alias("count"), F.lit(change).alias("change")]
        return F.struct(day.alias("day"), *fields)

    def build_interval_deltas(start: Column, metric: str) -> list[Column]:
        is_open = start.isNotNull() & (delivery_date.isNull() | (start < delivery_date))
        return [
            build_delta(F.when(is_open, start), metric, 1),
            build_delta(F.when(is_open, delivery_date), metric, -1),
        ]

    def sum_deltas(metric: str) -> Column:
        return F.sum(
            F.when(F.col("count") == metric, F.col("change")).otherwise(0)
        ).alias(metric)

    deltas = [build_delta(order_date, "new", 1)]
    deltas += build_interval_deltas(order_date, "open") + build_interval_deltas(
        overdue_from, "overdue"
    )
    daily_deltas = (
        _get_order_dates(staged)
        .select(F.inline(F.array(*deltas)))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(sum_deltas("new"), sum_deltas("open"), sum_deltas("overdue"))
    )

    # These unpartitioned windows process at most one row per calendar day.
    date_window = Window.orderBy("day")
    last_day = F.max(F.when(F.col("new") > 0, F.col("day"))).over(Window.partitionBy())
    interval_end = F.least(F.lead("day").over(date_window), F.date_add(last_day, 1))
    backlog = daily_deltas.withColumns(
        {
            "open_orders": F.sum("open").over(date_window),
            "overdue_orders": F.sum("overdue").over(date_window),
            "days": calendar_days_between("day", interval_end),
        }
    ).filter(F.col("days") > 0)
    return backlog.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        F.date_add("day", "days_on").alias("backlog_date"),
        F.when(F.col("days_on") == 0, F.col("new")).otherwise(0).alias("new_orders"),
        "open_orders",
        "overdue_orders",
    )


def _get_order_dates(staged: Staging) -> DataFrame:
    """Return each order's purchase (``bought``), ``due`` and delivery (``arrived``) dates.

    Excludes canceled orders, orders with no purchase date and those delivered at an unknown time.
    """
    is_canceled = F.col("order_status").isin(*CANCELED_STATUSES)
    orders = staged.with_repeats("orders").filter(F.col("order_id").isNotNull())
    dates = orders.groupBy("order_id").agg(
        F.min("ordered_at").cast("date").alias("bought"),
        F.min("estimated_delivery_at").cast("date").alias("due"),
        F.min("delivered_at").cast("date").alias("arrived"),
        (F.count_if(is_canceled) > 0).alias("called_off"),
        (F.count_if(is_delivered()) > 0).alias("delivered"),
    )
    has_missing_date = F.col("bought").isNull() | (
        F.col("delivered") & F.col("arrived").isNull()
    )
    return dates.filter(~F.col("called_off") & ~has_missing_date)
