"""Delivery delay reports by customer state, seller and delivery lane.

Each metric counts an order once, so rows are aggregated per order before joining to order items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import mean, safe_divide
from marketloom.functions.orders import (
    delay_days,
    delivery_days,
    has_delivery_outcome,
    is_delayed,
)
from marketloom.models.entities import get_delivered_orders, aggregate_reviews
from marketloom.models.marts import join_customers
from marketloom.models.staging import Staging
from marketloom.operators.joins import join_skewed
from marketloom.operators.layout import SKEWED_LAYOUT, KeyLayout
from marketloom.operators.ordered import rank_by_count

ROLLING_WINDOW_DAYS = 30


def _build_delay_aggregates() -> list[Column]:
    """Build the delay aggregate expressions. Each group must have one row per order."""
    order_count = F.count("*")
    delayed_count = F.count_if("is_delayed")
    return [
        order_count.alias("order_count"),
        delayed_count.alias("delayed_orders"),
        safe_divide(delayed_count, order_count).alias("delay_rate"),
    ]


def _get_seller_states(staged: Staging) -> DataFrame:
    return staged.sellers.select(
        "seller_id", F.col("state").alias("seller_state")
    ).distinct()


def _get_order_sellers(staged: Staging, layout: KeyLayout) -> DataFrame:
    items = staged.with_repeats("order_items")
    return layout.distinct(items.select("order_id", "seller_id"), "order_id")


def _join_sellers(orders: DataFrame, staged: Staging) -> DataFrame:
    """Join ``orders`` (one row per order) to their sellers, giving one row per order and seller."""
    layout = staged.layout("order_items")
    return layout.join(_get_order_sellers(staged, layout).dropna(), orders, "order_id")


def get_deliveries_by_state(staged: Staging) -> DataFrame:
    """Return delivered order rows with ``is_delayed``, delivery ``days`` and customer state."""
    orders, customers = map(staged.with_repeats, ("orders", "customers"))
    outcomes = orders.filter(
        has_delivery_outcome() & F.col("order_id").isNotNull()
    ).select(
        "order_id",
        "customer_id",
        is_delayed().alias("is_delayed"),
        delivery_days().alias("days"),
    )
    states = customers.select("customer_id", F.col("state").alias("customer_state"))
    return join_customers(outcomes, states, staged.layout("orders", "customers"))


def compute_delay_by_customer_state(deliveries: DataFrame) -> DataFrame:
    """Rank customer states by number of delayed orders.

    ``deliveries`` comes from :func:`get_deliveries_by_state` or the delivery mart.
    """
    orders = deliveries.groupBy("customer_state", "order_id").agg(
        F.max("is_delayed").alias("is_delayed")
    )
    state_counts = orders.groupBy("customer_state").agg(
        F.count("order_id").alias("order_count"),
        F.count(F.when(F.col("is_delayed"), F.col("order_id"))).alias("delayed_orders"),
    )
    return state_counts.withColumns(
        {
            "delay_rate": safe_divide("delayed_orders", "order_count"),
            "place": rank_by_count("delayed_orders", "customer_state"),
        }
    )


def compute_delay_by_seller(staged: Staging) -> DataFrame:
    """Compute each known seller's delay rate and the average delay of its delayed orders."""
    orders = (
        staged.orders.filter(has_delivery_outcome())
        .groupBy("order_id")
        .agg(
            F.max(is_delayed()).alias("is_delayed"),
            F.max(delay_days()).alias("delay_days"),
        )
    )
    avg_delay = mean(F.when(F.col("is_delayed"), F.col("delay_days")))
    seller_metrics = (
        _join_sellers(orders, staged)
        .groupBy("seller_id")
        .agg(*_build_delay_aggregates(), avg_delay.alias("avg_delay_days"))
    )
    return _get_seller_states(staged).join(seller_metrics, "seller_id")


def summarize_delivery_lanes(staged: Staging) -> DataFrame:
    """Summarize delay rate and delivery days for each (seller state, customer state) pair."""
    destinations = (
        get_deliveries_by_state(staged)
        .groupBy("order_id", "customer_state")
        .agg(F.max("is_delayed").alias("is_delayed"), F.max("days").alias("days"))
    )
    origins = join_skewed(
        _get_order_sellers(staged, SKEWED_LAYOUT),
        _get_seller_states(staged),
        "seller_id",
        "left",
    )
    origins = origins.select("order_id", "seller_state").distinct()

    # Exact ``percentile`` keeps one counter per distinct value; whole days have low cardinality.
    return (
        join_skewed(destinations, origins, "order_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            *_build_delay_aggregates(),
            mean("days").alias("avg_days"),
            F.percentile("days", 0.5).alias("median_days"),
            F.percentile("days", 0.9).alias("p90_days"),
        )
    )


def compute_seller_rolling_delay(staged: Staging) -> DataFrame:
    """Compute each seller's trailing 30-day delay rate as of each of its delivery dates."""
    orders = get_delivered_orders(staged).dropna(
        subset=["delivered_at", "estimated_delivery_at"]
    )
    daily_counts = (
        _join_sellers(orders, staged)
        .groupBy("seller_id", F.col("delivered_at").cast("date").alias("delivery_date"))
        .agg(
            F.count("*").alias("day_orders"),
            F.count_if(is_delayed()).alias("day_delayed"),
        )
    )

    # Each window partition has one row per day, regardless of the seller's order volume.
    seller_window = Window.partitionBy("seller_id").orderBy(
        F.unix_date("delivery_date")
    )
    rolling_window = seller_window.rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    return daily_counts.select(
        "seller_id",
        "delivery_date",
        "day_orders",
        F.sum("day_orders").over(rolling_window).alias("orders_30d"),
        F.sum("day_delayed").over(rolling_window).alias("delayed_30d"),
    ).withColumn("delay_rate_30d", safe_divide("delayed_30d", "orders_30d"))


def compute_review_score_by_delay(staged: Staging) -> DataFrame:
    """Aggregate the review scores of delivered orders by delay band."""
    delay = delay_days()
    band = (
        F.when(delay.isNull(), "unknown")
        .when(delay < 0, "early")
        .when(delay == 0, "on_day")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    reviewed_orders = get_delivered_orders(staged).join(
        aggregate_reviews(staged, SKEWED_LAYOUT), "order_id"
    )
    return reviewed_orders.groupBy(band.alias("delay_band")).agg(
        F.sum("reviews").alias("review_count"),
        F.count("*").alias("order_count"),
        safe_divide(F.sum("score_sum"), F.sum("reviews")).alias("avg_score"),
        safe_divide(F.sum("low_reviews"), F.sum("reviews")).alias("low_share"),
    )
