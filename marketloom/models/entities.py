"""Deduplicated orders, customers, sellers and products, for reports that must not double count.

Staging keeps conflicting rows with the same id. This module resolves them by taking each column's
minimum non-null value, which is independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_sum
from marketloom.functions.orders import is_delivered
from marketloom.functions.times import month_start
from marketloom.models.staging import LOW_SCORE_THRESHOLD, Staging
from marketloom.operators.joins import join_skewed
from marketloom.operators.layout import KeyLayout

UNKNOWN = "unknown"


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in ``column`` with ``unknown``."""
    return F.coalesce(column, F.lit(UNKNOWN))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key``, with the minimum non-null value of each other column."""
    min_exprs = [F.min(name).alias(name) for name in df.columns if name != key]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*min_exprs)


def get_delivered_orders(staged: Staging) -> DataFrame:
    """Filter to delivered order rows, then deduplicate by ``order_id``."""
    return deduplicate_by_key(staged.orders.filter(is_delivered()), "order_id")


def customers(staged: Staging) -> DataFrame:
    """Return ``customer_unique_id``, ``customer_zip`` and ``customer_state`` per customer id."""
    renames = {"zip_code": "customer_zip", "state": "customer_state"}
    return deduplicate_by_key(
        staged.customers.drop("city"), "customer_id"
    ).withColumnsRenamed(renames)


def sellers(staged: Staging) -> DataFrame:
    """Return ``seller_zip`` and ``seller_state`` per ``seller_id``."""
    renames = {"zip_code": "seller_zip", "state": "seller_state"}
    return deduplicate_by_key(
        staged.sellers.drop("city"), "seller_id"
    ).withColumnsRenamed(renames)


def items(staged: Staging, layout: KeyLayout) -> DataFrame:
    """Return distinct staged items with a non-null ``order_id``, partitioned by that key."""
    return layout.of("order_items").distinct(
        staged.with_repeats("order_items"), "order_id"
    )


def get_payments(staged: Staging, layout: KeyLayout) -> DataFrame:
    """Return distinct staged payments with a non-null ``order_id``, partitioned by that key."""
    return layout.of("order_payments").distinct(
        staged.with_repeats("order_payments"), "order_id"
    )


def aggregate_payments(staged: Staging, layout: KeyLayout) -> DataFrame:
    """Sum payments per order as ``paid``, including equal amounts; null if all amounts are null."""
    by_order = get_payments(staged, layout).groupBy("order_id")
    return by_order.agg(money_sum("payment_value").alias("paid"))


def aggregate_reviews(staged: Staging, layout: KeyLayout) -> DataFrame:
    """Compute the ``reviews`` count, ``score_sum`` and ``low_reviews`` count per order."""
    scores = staged.scored_reviews().select("review_id", "order_id", "review_score")
    reviews = layout.of("order_reviews").distinct(scores, "order_id")
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count_if(F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("low_reviews"),
    )


def with_category(df: DataFrame, staged: Staging) -> DataFrame:
    """Add each product's English ``category``, falling back to the original, then ``unknown``."""
    products = deduplicate_by_key(
        staged.products.select("product_id", "category_name"), "product_id"
    )
    translations = staged.category_translation.toDF("category_name", "english_name")
    translated = join_skewed(
        products,
        deduplicate_by_key(translations, "category_name"),
        "category_name",
        "left",
    )
    categories = translated.select(
        "product_id", F.coalesce("english_name", "category_name").alias("category")
    )
    return join_skewed(df, categories, "product_id", "left").withColumn(
        "category", coalesce_unknown("category")
    )


def build_item_facts(staged: Staging) -> DataFrame:
    """Build one denormalized row per staged item, with its order, customer, seller and category.

    A single shuffle of the items covers both deduplication and the join to orders. Seller and
    product keys are often skewed, so those joins are kept splittable.
    """
    layout = staged.layout("orders", "order_items")
    deduplicated_orders = deduplicate_by_key(staged.with_repeats("orders"), "order_id")
    orders = layout.of("orders").attach(
        deduplicated_orders, "customer_id", customers(staged)
    )
    facts = layout.of("order_items").join(
        items(staged, layout), orders, "order_id", "left"
    )
    null_key_items = staged.order_items.filter(F.col("order_id").isNull())
    facts = facts.unionByName(null_key_items, allowMissingColumns=True)
    return with_category(
        join_skewed(facts, sellers(staged), "seller_id", "left"), staged
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "order_status",
        "ordered_at",
        month_start("ordered_at").alias("purchase_month"),
        "customer_unique_id",
        "customer_state",
        "seller_state",
        "category",
    )
