"""Market basket analysis: products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import safe_divide
from marketloom.models.staging import Staging
from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_skewed
from marketloom.operators.pairs import find_cooccurring_pairs, build_memberships
from marketloom.session import checkpoint


def build_baskets(staged: Staging, orders: DataFrame | None = None) -> DataFrame:
    """Return distinct products (``member``) per order (``group``), limited to ``orders`` if set."""
    layout = staged.layout("order_items")
    items = staged.raw("order_items").select("order_id", "product_id")
    if orders is not None:
        items = layout.restrict(items, orders, "order_id")
    return build_memberships(items, layout)


def find_product_pairs(staged: Staging) -> DataFrame:
    """Find product pairs that occur in two or more baskets.

    A ``lift`` above 1 means the products co-occur more often than expected by chance.
    """
    baskets = build_baskets(staged)
    counts_by_size = baskets.groupBy("size").agg(
        F.expr("count(*) div size").alias("baskets")
    )
    total_baskets = counts_by_size.agg(F.sum("baskets")).scalar()
    return find_cooccurring_pairs(baskets).select(
        F.col("member_a").alias("product_a"),
        F.col("member_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("groups_a").alias("orders_a"),
        F.col("groups_b").alias("orders_b"),
        (
            safe_divide("shared", "groups_a") * safe_divide(total_baskets, "groups_b")
        ).alias("lift"),
    )


def find_copurchase_groups(staged: Staging) -> DataFrame:
    """Find the connected components in the graph of products repeatedly bought together."""
    edges = checkpoint(
        find_cooccurring_pairs(build_baskets(staged)).select("member_a", "member_b")
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(
        F.explode(F.array("member_a", "member_b")).alias("product_id")
    )
    degrees = endpoints.groupBy("product_id").agg(F.count("*").alias("link_count"))
    products = join_skewed(
        components.join(degrees, "product_id"), group_sizes, "group_id"
    )
    return products.select("product_id", "group_id", "group_size", "link_count")
