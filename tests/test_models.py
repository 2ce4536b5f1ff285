"""Tests for staging models and marts against hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pytest

from marketloom.models import marts, queries
from marketloom.sources.schemas import UnknownTableError
from tests.comparing import collect_sorted_rows
from tests.marketplace import at, make_customer, item, order, make_payment


def test_staging_drops_exact_duplicates_but_keeps_conflicting_rows(spark, folder_of):
    rows = (
        [make_customer("c", "u")] * 6
        + [make_customer("c", "u", city="Town")]
        + [make_customer(None, None)] * 2
    )
    queries.stg_customers(spark, folder_of(raw_customers=rows))
    staged_df = spark.sql("SELECT customer_id, city FROM stg_customers")
    assert collect_sorted_rows(staged_df) == [
        (None, "town"),
        ("c", "Town"),
        ("c", "town"),
    ]


def test_staging_drops_invalid_review_scores_and_nulls_invalid_timestamps(staging_of):
    scores = [
        "5",
        None,
        "",
        "0",
        "6",
        "5.0",
        " 5",
        "5\n",
        "\uff15",
        "2023-01-01 00:00:00",
    ]
    rows = [
        ("r", "o", score, None, None, "2023-01-01 00:00:00", "n/a") for score in scores
    ]
    rows.append(
        ("r", "o", "5", None, None, "2023-01-01 00:00:00", "2023-02-30 00:00:00")
    )
    reviews_df = staging_of(raw_order_reviews=rows).order_reviews
    assert collect_sorted_rows(reviews_df) == [("r", "o", 5, None, None, at(0), None)]


def test_unknown_or_missing_table_raises(spark, staging_of, tmp_path):
    with pytest.raises(UnknownTableError):
        staging_of().model("stg_returns")
    with pytest.raises(UnknownTableError):
        staging_of().raw("returns")
    with pytest.raises(UnknownTableError):
        queries.stg_orders(spark, str(tmp_path))


def test_order_totals_sum_distinct_amounts(staging_of):
    staging = staging_of(
        raw_orders=[order("paid"), order("blank"), order("bare"), order(None)],
        raw_order_payments=[
            make_payment("paid", 10, 1, "voucher"),
            make_payment("paid", 10, 2),
            make_payment("paid", 5, 3),
            make_payment("blank", None, None, None),
            make_payment(None, 99),
        ],
        raw_order_items=[item("paid", 1), item("paid", 2), item("paid", 3, price=2)],
    )
    agg_columns = [
        "total_payment",
        "payment_count",
        "payment_type",
        "item_count",
        "total_price",
    ]
    assert collect_sorted_rows(
        marts.build_order_mart_from_staging(staging).select("order_id", *agg_columns)
    ) == [
        (None, None, None, None, None, None),
        ("bare", None, None, None, None, None),
        ("blank", None, 0, None, None, None),
        ("paid", 15, 3, "voucher", 3, 12),
    ]


def test_rfm_uses_completed_orders_as_of_day_after_latest_purchase(staging_of):
    staging = staging_of(
        raw_orders=[
            order("a", "c1", bought=0.99),
            order("b", "c2", bought=10.01),
            order("c", "c3", bought=3),
            order("stranger", "c9", bought=None),
            order("open", "c1", "shipped", bought=50),
            order("untimed", "c1", bought=60, arrived=None),
        ],
        raw_customers=[
            make_customer("c1", "u1"),
            make_customer("c2", "u2"),
            make_customer("c3", "u2"),
        ],
        raw_order_payments=[
            make_payment("b", 20),
            make_payment("c", 20),
            make_payment("open", 99),
        ],
    )
    expected = [(None, None, 1, None), ("u1", 11, 1, None), ("u2", 1, 2, 40)]
    assert collect_sorted_rows(marts.build_rfm_mart_from_staging(staging)) == expected


def test_delivery_mart_has_one_row_per_item_and_seller_record(staging_of):
    staging = staging_of(
        raw_orders=[
            order("same day", arrived=10.5, due=10),
            order("no items", arrived=7),
        ],
        raw_order_items=[item("same day", 1)] * 2
        + [item("same day", 2, seller="gone")],
        raw_sellers=[("s", "1", "town", "AA"), ("s", "2", "town", "AA")],
    )
    columns = ["order_id", "seller_id", "is_delayed", "delay_days"]
    assert collect_sorted_rows(
        marts.build_delivery_mart_from_staging(staging).select(*columns)
    ) == [
        ("no items", None, False, -3),
        ("same day", None, True, 0),
        ("same day", "s", True, 0),
        ("same day", "s", True, 0),
    ]


def test_publishing_mart_overwrites_existing_table(spark, folder_of, tmp_path):
    for unique_id in ("first", "second"):
        data_dir = folder_of(
            raw_orders=[order("o", "c")], raw_customers=[make_customer("c", unique_id)]
        )
        queries.mart_rfm(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(spark.table("mart_rfm")) == [("second", 1, 1, None)]


def test_item_facts_are_partitioned_by_purchase_month(spark, folder_of, tmp_path):
    data_dir = folder_of(
        raw_orders=[order("a"), order("b", bought=40)],
        raw_order_items=[item("a"), item("b")],
    )
    facts_df = queries.order_item_facts(spark, data_dir, str(tmp_path))
    partition_dirs = {Path(file).parent.name for file in facts_df.inputFiles()}
    assert partition_dirs == {"purchase_month=2023-01-01", "purchase_month=2023-02-01"}
    assert spark.table("order_item_facts").count() == 2
