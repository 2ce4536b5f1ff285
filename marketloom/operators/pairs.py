"""Find member pairs that co-occur in multiple groups, without self-joining large groups.

This uses the prefix filter for set-overlap joins (Chaudhuri, Ganti and Kaushik, 2006). If two
members share two groups, the smaller one cannot be either member's largest group. Each member's
largest group is therefore excluded from candidate generation and verified with a lookup
afterwards. The largest group overall generates no candidates, and the second largest generates
only true matches. No caps are applied, and the counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import join_skewed
from marketloom.operators.layout import KeyLayout
from marketloom.session import checkpoint

MEMBERS_PER_BLOCK = 256


def build_memberships(df: DataFrame, layout: KeyLayout) -> DataFrame:
    """Return distinct (``group``, ``member``) rows with the group's ``size``, checkpointed.

    ``df`` must have two columns, group and member. Nulls and duplicates are dropped.
    """
    memberships_df = layout.distinct(df.toDF("group", "member").dropna(), "group")
    sizes_df = memberships_df.groupBy("group").agg(F.count("*").alias("size"))
    return checkpoint(layout.join(memberships_df, sizes_df, "group"))


def find_cooccurring_pairs(
    memberships_df: DataFrame, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return member pairs that share at least two groups.

    ``memberships_df`` comes from :func:`build_memberships`. Rows have ``member_a < member_b``, the
    ``shared`` group count, and each member's total group count in ``groups_a`` and ``groups_b``.
    """
    candidates_df = _count_candidate_pairs(
        checkpoint(_exclude_largest_group(memberships_df)), block_size
    )

    # Of the two members' largest groups, only the smaller one can contain both members.
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    unverified_df = candidates_df.withColumns(
        {
            "group": F.least("largest_a", "largest_b")["group"],
            "member": F.when(a_is_smaller, F.col("member_b")).otherwise(
                F.col("member_a")
            ),
        }
    )
    lookup_df = _drop_singleton_groups(memberships_df).select(
        "group", "member", F.lit(1).alias("found")
    )
    verified_df = unverified_df.join(lookup_df, ["group", "member"], "left")
    shared_count = F.col("shared") + F.coalesce("found", F.lit(0))
    pairs_df = verified_df.select(
        "member_a", "member_b", shared_count.alias("shared"), "groups_a", "groups_b"
    )
    return pairs_df.filter(F.col("shared") >= 2)


def _drop_singleton_groups(memberships_df: DataFrame) -> DataFrame:
    return memberships_df.filter(F.col("size") >= 2)


def _exclude_largest_group(memberships_df: DataFrame) -> DataFrame:
    member_stats_df = memberships_df.groupBy("member").agg(
        F.count("*").alias("groups"), F.max(F.struct("size", "group")).alias("largest")
    )
    joined_df = join_skewed(
        _drop_singleton_groups(memberships_df),
        member_stats_df.filter(F.col("groups") >= 2),
        "member",
    )
    return joined_df.filter(F.col("group") != F.col("largest.group"))


def _count_candidate_pairs(prefix_df: DataFrame, block_size: int) -> DataFrame:
    """Count shared groups per pair with a blocked self-join of the prefix-filtered memberships."""
    is_large = F.col("size") > block_size
    small_groups_df = prefix_df.filter(~is_large)
    large_groups_df = prefix_df.filter(is_large)
    block_counts_df = large_groups_df.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocked_df = small_groups_df.withColumn("blocks", F.lit(1)).unionByName(
        join_skewed(large_groups_df, block_counts_df, "group")
    )
    member_cols = ("member", "groups", "largest")
    hashed_block = F.pmod(F.xxhash64("member"), F.col("blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left, right = (
        blocked_df.select(
            "group",
            block.alias("block"),
            *(F.col(name).alias(f"{name}_{side}") for name in member_cols),
        )
        for side, block in (("a", hashed_block), ("b", all_blocks))
    )
    return (
        left.join(right, ["group", "block"])
        .filter(F.col("member_a") < F.col("member_b"))
        .groupBy(*(f"{name}_{side}" for name in member_cols for side in "ab"))
        .agg(F.count("*").alias("shared"))
    )
