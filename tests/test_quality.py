"""Tests for data quality checks, validated publishing and repair of malformed reviews."""

from __future__ import annotations

import pytest

from marketloom.models.staging import Staging
from marketloom.plans.publish import (
    MART_INPUTS,
    publish_validated,
    quarantine_table_name,
)
from marketloom.quality import queries
from marketloom.sources.tables import Warehouse
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.marketplace import make_customer, item, order, make_payment

CREATED = "2023-01-05 00:00:00"
ANSWERED = "2023-01-06 10:30:00"


def test_invalid_rows_are_quarantined_with_all_failed_checks(
    spark, staging_of, tmp_path
):
    staging = staging_of(
        raw_orders=[order("good", "split")] * 2
        + [order("twice", "c"), order("twice")] * 2,
        raw_customers=[make_customer("split", "u1"), make_customer("split", "u2")],
        raw_order_items=[item("good", None, price=99), item("good")],
        raw_order_payments=[make_payment(None, 1), make_payment("good", 11)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    mart_df = publish_validated(staging, warehouse)
    assert collect_sorted_rows(mart_df.select("order_id", "state", "total_price")) == [
        ("good", None, 10)
    ]

    orders_df, *other_dfs = (
        warehouse.read(quarantine_table_name(model)) for model in MART_INPUTS
    )
    assert collect_sorted_rows(
        orders_df.select("customer_id", "model", "failed_tests")
    ) == [
        (None, "stg_orders", ["not_null(customer_id)", "unique(order_id)"]),
        ("c", "stg_orders", ["unique(order_id)"]),
    ]
    assert [df.count() for df in other_dfs] == [2, 1, 1]


def test_publish_quality_checks_share_table_scans(spark, odd_dir, scans_of, tmp_path):
    staging = Staging.open(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    tables = ("raw_orders", "raw_customers", "raw_order_items", "raw_order_payments")
    # Scans per table: sample + quarantine + revalidation + mart. The quarantine step self-joins
    # orders and customers, which counts as two scans here even though Spark reuses the shuffle.
    expected = [2 + 3 + 2 + 2, 1 + 3 + 2 + 1, 1 + 1 + 1 + 1, 1 + 1 + 1 + 1]
    assert scans_of(lambda: publish_validated(staging, warehouse), *tables) == expected


def test_spelling_variants_map_to_canonical_spelling(spark, folder_of):
    canonical = "s\N{LATIN SMALL LETTER A WITH TILDE}o lu"
    variants = [" SAO \t Lu ", "sa\N{COMBINING TILDE}o lu"]
    cities = [canonical, canonical, *variants, "saolu", None]
    data_dir = folder_of(
        raw_customers=[make_customer("c", "u", None, city) for city in cities],
        raw_orders=[
            order("o", status=status) for status in ("new", "New", "", " ", "", None)
        ],
    )
    expected = [
        ("raw_customers", "customer_city", city, canonical, 1) for city in variants
    ]
    expected += [
        ("raw_orders", "order_status", *pair, 1) for pair in [("new", "New"), (" ", "")]
    ]
    assert_rows_equal(queries.spelling_variants(spark, data_dir).collect(), expected)


def make_review(index, message, created=CREATED, answered=ANSWERED):
    """Build a raw review row with synthetic IDs and text."""
    return (
        f"{index:032x}",
        f"{index + 100:032x}",
        "4",
        None,
        message,
        created,
        answered,
    )


def pad_fields(fields):
    return (*fields, *[None] * 7)[:7]


def split(review):
    """Corrupt a review like a CSV reader that treats an embedded newline as a record delimiter."""
    first_line, remainder = review[4].split("\n", 1)
    return [
        pad_fields([*review[:4], first_line]),
        pad_fields([*f'{remainder}"'.split(","), *review[5:]]),
    ]


def shift_review_fields(review):
    """Corrupt a review like a CSV reader that treats every comma as a field delimiter."""
    return pad_fields([*review[:4], *review[4].split(","), *review[5:]])
