"""Build item-to-item product recommendations from historical baskets.

Candidates are ranked by co-purchase count, then by popularity. The ranking is exact without
generating every pair: candidates that share two or more baskets with a product come from
:func:`find_cooccurring_pairs`, and a candidate that shares only one can reach the top N only if it
is among the most popular products in that basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.learning.training import DEFAULT_CUTOFF, is_before
from marketloom.models.entities import deduplicate_by_key
from marketloom.models.staging import Staging
from marketloom.operators.joins import join_skewed, union_all
from marketloom.operators.ordered import get_top_n_per_group
from marketloom.operators.pairs import find_cooccurring_pairs
from marketloom.reports.baskets import build_baskets

MAX_RECOMMENDATIONS = 5


def recommend_products(
    staged: Staging, cutoff: str = DEFAULT_CUTOFF, top_n: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Return up to ``top_n`` recommendations per product, based on orders before ``cutoff``.

    The integer part of ``score`` is the co-purchase count; the fractional part increases with the
    recommended product's popularity.
    """
    orders = deduplicate_by_key(
        staged.orders.select("order_id", "ordered_at"), "order_id"
    )
    basket_items = build_baskets(staged, orders.filter(is_before("ordered_at", cutoff)))

    candidates = (
        union_all(
            [
                _get_copurchase_candidates(basket_items),
                _get_popular_candidates(basket_items, top_n),
            ]
        )
        .groupBy("product_id", "recommended_id", "popularity")
        .agg(F.max("shared").alias("shared"))
    )
    order_by = [F.desc("shared"), F.desc("popularity"), "recommended_id"]
    score = F.col("shared") + F.col("popularity") / (F.col("popularity") + 1)
    top_candidates = get_top_n_per_group(candidates, ["product_id"], order_by, top_n)
    return top_candidates.select(
        "product_id", "place", "recommended_id", score.alias("score")
    )


def _get_copurchase_candidates(basket_items: DataFrame) -> DataFrame:
    directed_pairs = (
        F.struct(
            F.col(f"member_{src}").alias("product_id"),
            F.col(f"member_{dst}").alias("recommended_id"),
            F.col(f"groups_{dst}").alias("popularity"),
        )
        for src, dst in ("ab", "ba")
    )
    return find_cooccurring_pairs(basket_items).select(
        F.inline(F.array(*directed_pairs)), "shared"
    )


def _get_popular_candidates(basket_items: DataFrame, top_n: int) -> DataFrame:
    """Pair each product with the most popular other products in the same basket."""
    popularity = basket_items.groupBy("member").agg(F.count("*").alias("popularity"))
    order_by = [F.desc("popularity"), "member"]
    multi_item_baskets = basket_items.filter(F.col("size") >= 2).drop("size")
    top_products = get_top_n_per_group(
        join_skewed(multi_item_baskets, popularity, "member"),
        ["group"],
        order_by,
        top_n + 1,
    )
    top_products = top_products.select(
        "group", F.col("member").alias("recommended_id"), "popularity"
    )
    return (
        join_skewed(
            multi_item_baskets.withColumnRenamed("member", "product_id"),
            top_products,
            "group",
        )
        .filter(F.col("product_id") != F.col("recommended_id"))
        .select("product_id", "recommended_id", "popularity", F.lit(1).alias("shared"))
    )
