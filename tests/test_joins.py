"""Tests that join strategies match standard joins, minimize shuffles and split hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketloom.models import entities, marts
from marketloom.models.staging import Staging
from marketloom.operators.joins import join_skewed
from marketloom.operators.layout import (
    LAYOUT_SETTING,
    SKEWED_LAYOUT,
    KeyLayout,
    expand_distinct_values,
    infer_key_layout,
)
from marketloom.session import SettingError
from tests.comparing import get_final_plan, collect_sorted_rows
from tests.marketplace import item

parametrize_layouts = pytest.mark.parametrize(
    "layout", [KeyLayout(is_even=True), SKEWED_LAYOUT], ids=repr
)


@pytest.fixture(scope="module")
def left(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 3),
        ("", 4),
        (None, 5),
        (None, 5),
        (None, None),
    ]
    return spark.createDataFrame(rows, "key string, x int").checkpoint()


@pytest.fixture(scope="module")
def right(spark):
    rows = [("a", 10), ("a", 10), ("a", None), ("", 20), ("z", 30), (None, 40)]
    return spark.createDataFrame(rows, "key string, y int").checkpoint()


def make_skewed_df(spark, hot_key, count=90_000):
    """Build a DataFrame of distinct rows in which every third row has ``hot_key`` as its key."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id").cast("string"))
    return spark.range(count, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("x")
    )


@pytest.fixture
def low_skew_limits(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_standard_join(left, right, how):
    assert collect_sorted_rows(
        join_skewed(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


@parametrize_layouts
def test_left_join_and_lookup_match_standard_left_join(layout, left, right):
    expected = collect_sorted_rows(left.join(right, "key", "left"))
    assert collect_sorted_rows(layout.left_join(left, right, "key", left)) == expected
    assert collect_sorted_rows(layout.look_up(left, right, "key", left)) == expected


@parametrize_layouts
def test_left_join_distinct_deduplicates_both_sides(layout, left, right):
    expected_df = left.distinct().join(right.distinct(), "key", "left")
    assert collect_sorted_rows(
        layout.left_join_distinct(left, right, "key")
    ) == collect_sorted_rows(expected_df)


@parametrize_layouts
def test_restrict_and_exclude_match_semi_and_anti_joins(layout, left, right):
    for filter_fn, how in [(layout.restrict, "semi"), (layout.exclude, "anti")]:
        expected_df = left.join(right, "key", how).distinct()
        assert collect_sorted_rows(
            filter_fn(left, right, "key").distinct()
        ) == collect_sorted_rows(expected_df)


@parametrize_layouts
def test_attach_joins_multiple_aggregates(layout, left, right):
    sums_df = right.groupBy("key").sum("y")
    counts_df = right.groupBy("key").count()
    expected_df = left.join(sums_df, "key", "left").join(counts_df, "key", "left")
    assert collect_sorted_rows(
        layout.attach(left, "key", sums_df, counts_df)
    ) == collect_sorted_rows(expected_df)


def test_expand_distinct_values_matches_distinct_aggregates(left, right):
    joined_df = left.join(right, "key", "left")
    actual_df = (
        expand_distinct_values(joined_df, "key", ["x", "y"])
        .groupBy("key")
        .agg(F.sum("x"), F.count("y"))
    )
    expected_df = joined_df.groupBy("key").agg(
        F.sum_distinct("x"), F.count_distinct("y")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_sampling_detects_hot_keys_and_ignores_nulls(spark):
    assert not infer_key_layout([make_skewed_df(spark, "hot").select("key")]).is_even
    assert infer_key_layout([make_skewed_df(spark, None).select("key")]).is_even
    assert infer_key_layout(
        [make_skewed_df(spark, "hot", count=0).select("key")]
    ).is_even


def test_heavily_duplicated_rows_are_deduplicated_before_join(spark, staging_of):
    staging = staging_of(raw_order_items=[item("replayed")] * 5000 + [item("other")])
    keys_df = spark.sql("SELECT 'replayed' AS order_id")
    matched_df = staging.layout("order_items").restrict(
        staging.raw("order_items"), keys_df, "order_id"
    )
    assert collect_sorted_rows(matched_df) == [item("replayed")]


def test_layout_setting_overrides_sampling(spark, configure):
    skewed_df = make_skewed_df(spark, "hot").select("key")
    configure(LAYOUT_SETTING, "even")
    assert infer_key_layout([skewed_df]).is_even
    configure(LAYOUT_SETTING, "fast")
    with pytest.raises(SettingError):
        infer_key_layout([skewed_df])


def test_null_keys_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = make_skewed_df(spark, None)
    joined_df = KeyLayout(is_even=True).attach(
        skewed_df, "key", skewed_df.groupBy("key").count()
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("count"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 0.15 * 90_000


@pytest.mark.usefixtures("low_skew_limits")
def test_hot_key_is_split_when_joined_to_an_aggregate(spark):
    skewed_df = make_skewed_df(spark, "hot")
    assert "skew=true" in get_final_plan(
        SKEWED_LAYOUT.attach(skewed_df, "key", skewed_df.groupBy("key").count())
    )


@pytest.mark.usefixtures("low_skew_limits")
def test_hot_key_is_split_on_right_side_of_left_join(spark):
    unique_keys_df = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    assert "skew=true" in get_final_plan(
        SKEWED_LAYOUT.left_join(
            unique_keys_df, make_skewed_df(spark, "3"), "key", unique_keys_df
        )
    )


@pytest.mark.usefixtures("low_skew_limits")
def test_skewed_null_keys_are_split_in_anti_join(spark):
    excluded_keys_df = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    unmatched_df = KeyLayout(is_even=True).exclude(
        make_skewed_df(spark, None), excluded_keys_df, "key"
    )
    assert "skew=true" in get_final_plan(unmatched_df)


def test_order_mart_shuffles_each_table_once(spark, configure, small_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(
        marts.build_order_mart_from_staging(Staging.open(spark, small_dir))
    )
    # Four tables, the orders with a null customer ID, and the repartition from customer to order.
    assert plan.count("Exchange hashpartitioning") == 6


def test_order_totals_shuffle_each_table_once_without_coalescing(spark, small_dir):
    inputs = map(
        Staging.open(spark, small_dir).with_repeats, ("order_items", "order_payments")
    )
    plan = get_final_plan(marts.order_totals(*inputs, KeyLayout(is_even=True)))
    assert plan.count("Exchange hashpartitioning") == 2 and "coalesced" not in plan


@parametrize_layouts
def test_order_mart_is_identical_with_precomputed_totals(spark, odd_dir, layout):
    inputs = list(
        map(Staging.open(spark, odd_dir).with_repeats, marts.ORDER_MART_SOURCES)
    )
    actual_df = marts.build_order_mart(
        *inputs, layout, marts.order_totals(*inputs[2:], layout)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        marts.build_order_mart(*inputs, layout)
    )


def test_hot_key_changes_plan_only_for_skewed_table(spark, configure, small_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    uniform_df = spark.range(100_000).selectExpr("string(id)")
    skewed_df = spark.range(100_000).selectExpr("IF(id % 40 = 0, 'hot', string(id))")
    table_names = ["orders", "orders", "customers", "order_items", "order_payments"]
    layout = infer_key_layout(
        [uniform_df, uniform_df, uniform_df, uniform_df, skewed_df], table_names
    )
    assert layout.hot_tables == {"order_payments"}

    inputs = map(Staging.open(spark, small_dir).with_repeats, marts.ORDER_MART_SOURCES)
    assert (
        get_final_plan(marts.build_order_mart(*inputs, layout)).count(
            "Exchange hashpartitioning"
        )
        == 7
    )


def test_item_facts_shuffle_items_once_per_join_key(spark, configure, small_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(entities.build_item_facts(Staging.open(spark, small_dir)))
    # Items by order, seller and product, and those without an order: 4. Orders: 3. Customers: 1.
    # Sellers: 2. Products and their category names: 5.
    assert plan.count("Exchange hashpartitioning") == 15
