"""Revenue by month, state, category, product and seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import (
    to_money,
    money_sum_or_zero,
    coalesce_zero,
    safe_divide,
)
from marketloom.functions.orders import is_delayed, is_delivered
from marketloom.functions.times import month_start
from marketloom.models import entities
from marketloom.models.staging import Staging
from marketloom.operators.ordered import OrderedScan, get_top_n_per_group
from marketloom.operators.sketches import distinct_estimate, distinct_sketch

TOP_PRODUCTS = 10

# The grains of a cube over month and state, indexed by Spark's grouping ID.
GRAINS = ("month_state", "month", "state", "total")


def _aggregate_all_grains(df: DataFrame, **aggregates: Column) -> DataFrame:
    grain = F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    cube = df.cube("purchase_month", "customer_state").agg(grain, *agg_exprs)
    return cube.select("grain", "purchase_month", "customer_state", *aggregates)


def get_delivered_items(staged: Staging) -> DataFrame:
    """Return the items of delivered orders, with each order's ``purchase_month``."""
    month = month_start("ordered_at").alias("purchase_month")
    orders = entities.get_delivered_orders(staged).select("order_id", month)
    layout = staged.layout("order_items")
    return layout.join(entities.items(staged, layout), orders, "order_id")


def compute_revenue_rollup(staged: Staging) -> DataFrame:
    """Aggregate orders, buyers and revenue by month and customer state.

    The result includes subtotals and the grand total.
    """
    layout = staged.layout("orders", "order_payments")
    orders = (
        entities.get_delivered_orders(staged)
        .filter(F.col("ordered_at").isNotNull())
        .join(entities.aggregate_payments(staged, layout), "order_id", "left")
        .select("customer_id", "ordered_at", "paid")
    )
    orders = layout.attach(orders, "customer_id", entities.customers(staged)).select(
        month_start("ordered_at").alias("purchase_month"),
        entities.coalesce_unknown("customer_state").alias("customer_state"),
        "customer_unique_id",
        "paid",
    )
    return _aggregate_all_grains(
        orders,
        order_count=F.count("*"),
        buyers=F.count_distinct("customer_unique_id"),
        revenue=money_sum_or_zero("paid"),
    ).withColumn("avg_order_value", safe_divide("revenue", "order_count"))


def build_buyer_sketches(staged: Staging) -> DataFrame:
    """Build an HLL sketch of distinct buyers per purchase month and customer state."""
    month = month_start("ordered_at").alias("purchase_month")
    state = entities.coalesce_unknown("state").alias("customer_state")
    orders = (
        staged.with_repeats("orders")
        .filter(is_delivered())
        .select("customer_id", month)
    )
    buyers = staged.with_repeats("customers").select(
        "customer_id", "customer_unique_id", state
    )
    layout = staged.layout("orders", "customers")
    orders, buyers = (
        layout.distinct(df.dropna(), "customer_id") for df in (orders, buyers)
    )
    return (
        layout.join(orders, buyers, "customer_id")
        .groupBy("purchase_month", "customer_state")
        .agg(distinct_sketch(F.col("customer_unique_id")).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at every grain using only :func:`build_buyer_sketches` output."""
    return _aggregate_all_grains(
        sketches, buyers=distinct_estimate(F.hll_union_agg("sketch"))
    )


def compute_category_revenue(staged: Staging) -> DataFrame:
    """Aggregate monthly sales per category, with the change from the previous calendar month."""
    items = get_delivered_items(staged).filter(F.col("purchase_month").isNotNull())
    monthly_sales = (
        entities.with_category(items, staged)
        .groupBy("category", "purchase_month")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum_or_zero("price").alias("revenue"),
            money_sum_or_zero("freight_value").alias("freight"),
        )
    )
    window = Window.partitionBy("category").orderBy("purchase_month")
    is_consecutive = F.lag("purchase_month").over(window) == F.add_months(
        "purchase_month", -1
    )
    change = F.when(is_consecutive, F.col("revenue") - F.lag("revenue").over(window))
    return monthly_sales.withColumn("revenue_change", to_money(change))


def get_top_products(staged: Staging, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``count`` products by revenue in each category."""
    products = (
        get_delivered_items(staged)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            money_sum_or_zero("price").alias("revenue"),
        )
    )
    order_by = [F.desc("revenue"), "product_id"]
    top_products = get_top_n_per_group(
        entities.with_category(products, staged), ["category"], order_by, count
    )
    return top_products.select(
        "category", "place", "product_id", "item_count", "revenue"
    )


def compute_seller_concentration(staged: Staging) -> DataFrame:
    """Rank all sellers by revenue, with the cumulative market share at each rank."""
    sellers = (
        get_delivered_items(staged)
        .filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(money_sum_or_zero("price").alias("revenue"))
        .withColumn("falling_revenue", -F.col("revenue"))
    )
    scan = OrderedScan([], ["falling_revenue", "seller_id"], sums=["revenue"])
    return scan.over_large_groups(sellers).select(
        "seller_id",
        "revenue",
        F.col("position").alias("place"),
        to_money(F.col("running_revenue")).alias("running_revenue"),
        safe_divide("running_revenue", "total_revenue").alias("running_share"),
    )


def build_seller_scorecard(staged: Staging) -> DataFrame:
    """Summarize sales, missed shipping deadlines, delays and mean review score per seller."""
    layout = staged.layout("order_items", "order_reviews")
    shipments = (
        entities.items(staged, layout)
        .filter(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("price"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    orders = entities.get_delivered_orders(staged)
    orders = orders.join(entities.aggregate_reviews(staged, layout), "order_id", "left")
    return (
        layout.join(shipments, orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            money_sum_or_zero("price").alias("revenue"),
            F.count("*").alias("order_count"),
            F.count_if(F.col("shipped_at") > F.col("deadline")).alias("late_handovers"),
            F.count_if(is_delayed()).alias("delayed_orders"),
            coalesce_zero(F.sum("reviews")).alias("review_count"),
            safe_divide(F.sum("score_sum"), F.sum("reviews")).alias("avg_score"),
        )
    )
