"""Tests that incrementally updated tables match a full rebuild."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from marketloom.incremental.history import StatusHistory
from marketloom.incremental.orders import OrderMartTable, OrderTable
from marketloom.incremental.segments import SegmentTable
from marketloom.models.staging import Staging
from marketloom.operators.ordered import GROUP_LIMIT_SETTING
from marketloom.sources.changing_tables import DEFAULT_BUCKETS
from marketloom.sources.inputs import InputTables
from marketloom.sources.tables import Warehouse
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.marketplace import (
    at,
    make_customer,
    item,
    generate_edge_case_tables,
    order,
    make_payment,
    update,
    group_updates_by_order,
    write_tables,
)

TABLES = generate_edge_case_tables()
UPDATES = TABLES["order_updates"]


@pytest.fixture
def batch_of(spark, folder_of):
    return lambda rows: InputTables(spark, folder_of(order_updates=rows)).read(
        "order_updates"
    )


@pytest.fixture
def batches(batch_of):
    """Split the edge case updates into three out-of-order batches, then replay the first."""
    shuffled = random.Random(1).sample(UPDATES, len(UPDATES))
    return [batch_of(shuffled[offset::3]) for offset in (0, 1, 2, 0)]


@pytest.fixture
def current_dir(folder_of):
    """Write a snapshot of the edge case tables with all order updates applied."""
    latest_orders = {
        order_id: changes[-1].order
        for order_id, changes in group_updates_by_order(UPDATES).items()
    }
    unchanged_orders = [
        row for row in TABLES["raw_orders"] if row[0] not in latest_orders
    ]
    return folder_of(
        **{**TABLES, "raw_orders": [*unchanged_orders, *latest_orders.values()]}
    )


def test_single_update_rewrites_only_affected_months_in_one_bucket(
    spark, staging_of, batch_of, tmp_path
):
    orders = [order(f"o{i}", bought=i) for i in range(90)]
    mart = OrderMartTable(spark, str(tmp_path), staging_of(raw_orders=orders))
    mart.start()
    files_before = set(mart.read().inputFiles())
    moved_to_february = batch_of([update(1, 99, order("o1", bought=40))])
    assert len(files_before) == 3 * DEFAULT_BUCKETS
    assert (
        len(files_before & set(mart.table.lookup(moved_to_february).inputFiles())) == 3
    )

    mart.apply(moved_to_february)
    files_after = set(mart.read().inputFiles())
    assert len(files_before - files_after) == len(files_after - files_before) == 2
    assert collect_sorted_rows(
        mart.read().filter("order_id = 'o1'").select("ordered_at")
    ) == [(at(40),)]


def test_items_and_payments_are_aggregated_only_once(
    spark, odd_dir, batches, scans_of, tmp_path
):
    mart = OrderMartTable(spark, str(tmp_path), Staging.open(spark, odd_dir))
    sources = ("raw_order_items", "raw_order_payments")
    # Each source is scanned once to sample for hot keys and once to compute the totals.
    assert scans_of(mart.start, *sources) == [2, 2]
    # The stored mart is scanned to look up the batch's orders and to rewrite their partitions.
    scan_counts = scans_of(
        lambda: mart.apply(batches[0]), *sources, "order_totals", "rows"
    )
    assert scan_counts == [0, 0, 1, 2]


def test_new_order_totals_handle_nulls_and_duplicates(
    spark, staging_of, batch_of, tmp_path
):
    staging = staging_of(
        raw_order_items=[item("sold"), item("blank", None, price=None), item(None)] * 2,
        raw_order_payments=[
            make_payment("paid", 7),
            make_payment("blank", None),
            make_payment(None, 1),
        ]
        * 2,
    )
    mart = OrderMartTable(spark, str(tmp_path), staging)
    mart.start()
    mart.apply(batch_of([]))
    order_ids = ["bare", "blank", "paid", "sold", None]
    mart.apply(
        batch_of(
            [update(i, 1, order(order_id)) for i, order_id in enumerate(order_ids)] * 2
        )
    )
    metric_columns = ("total_payment", "payment_count", "total_price", "item_count")
    assert collect_sorted_rows(mart.read().select("order_id", *metric_columns)) == [
        ("bare", None, None, None, None),
        ("blank", None, 1, None, 0),
        ("paid", 7, 1, None, None),
        ("sold", None, None, 10, 1),
    ]


def test_stored_totals_are_refreshed_after_new_export(
    spark, staging_of, batch_of, tmp_path_factory
):
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    export_dir = tmp_path_factory.mktemp("export")
    for amount in (1, 2):
        tables = {
            "raw_orders": [order("o")],
            "raw_order_payments": [make_payment("o", amount)],
        }
        mart = OrderMartTable(
            spark, mart_dir, Staging.open(spark, write_tables(export_dir, **tables))
        )
        mart.start()
        assert collect_sorted_rows(mart.read().select("total_payment")) == [(amount,)]

    mart = OrderMartTable(
        spark, mart_dir, staging_of(raw_order_payments=[make_payment("o", 3)])
    )
    mart.apply(batch_of([update(1, 1, order("o"))]))
    assert collect_sorted_rows(mart.read().select("total_payment")) == [(3,)]


def test_stale_update_does_not_rewrite_partition(spark, staging_of, batch_of, tmp_path):
    january_order = order("january", bought=1)
    march_order = order("march", bought=70)
    table = OrderTable(
        spark, str(tmp_path), staging_of(raw_orders=[january_order, march_order])
    )
    table.start()
    table.apply(batch_of([update(2, 99, january_order)]))
    files_before = set(table.read().inputFiles())
    table.apply(batch_of([update(1, 98, january_order), update(3, 99, march_order)]))
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_batch_skips_change_logs_of_unaffected_buckets(spark, batch_of, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    history.apply(batch_of([update(i, 1, order(f"o{i}")) for i in range(40)]))
    logs = list((tmp_path / "changes").rglob("*.parquet"))
    unaffected_logs = [
        log for log in logs if "o1" not in pq.read_table(log)["order_id"].to_pylist()
    ]
    assert len(unaffected_logs) == DEFAULT_BUCKETS - 1
    for log in unaffected_logs:
        log.write_bytes(b"made unreadable for the test")
    history.apply(batch_of([update(99, 2, order("o1", status="canceled"))]))
    assert history.read().count() == 41


def test_older_update_does_not_overwrite_newer_update(
    spark, staging_of, batch_of, tmp_path
):
    table = OrderTable(
        spark, str(tmp_path), staging_of(raw_orders=[order("o"), order("o", "c")])
    )
    table.start()
    for update_id, change_day, status in [
        (5, 9, "shipped"),
        (7, 8, "approved"),
        (6, 9, None),
    ]:
        table.apply(
            batch_of([update(update_id, change_day, order("o", status=status))])
        )
    assert collect_sorted_rows(table.read().select("order_status", "update_id")) == [
        (None, 6)
    ]


@pytest.mark.parametrize("group_limit", [3, 1000])
def test_history_has_one_version_per_status_change(
    spark, configure, batches, tmp_path, group_limit
):
    expected = []
    for order_id, changes in group_updates_by_order(UPDATES).items():
        status_by_time = {change.changed_at: change.status for change in changes}
        versions = [
            (status, next(times))
            for status, times in groupby(status_by_time, status_by_time.get)
        ]
        end_times = [valid_from for _, valid_from in versions[1:]] + [None]
        for version_no, (version, valid_to) in enumerate(
            zip(versions, end_times), start=1
        ):
            expected.append(
                (order_id, version_no, *version, valid_to, valid_to is None)
            )

    configure(GROUP_LIMIT_SETTING, group_limit)
    history = StatusHistory(spark, str(tmp_path))
    for batch in batches:
        history.apply(batch)
    assert_rows_equal(history.read().collect(), expected)


def test_late_arriving_update_splits_existing_version(spark, batch_of, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    history.apply(
        batch_of([update(day, day, order("o", status="shipped")) for day in (1, 3)])
    )
    history.apply(batch_of([update(9, 2, order("o", status="canceled"))]))
    assert collect_sorted_rows(
        history.read().select("version_no", "order_status", "valid_to")
    ) == [
        (1, "shipped", at(2)),
        (2, "canceled", at(3)),
        (3, "shipped", None),
    ]


def test_refresh_aggregates_only_customers_affected_by_batch(
    spark, staging_of, batch_of, tmp_path
):
    staging = staging_of(
        raw_orders=[order("moving", "a"), order("other", "d")],
        raw_customers=[
            make_customer(customer_id, customer_id.upper()) for customer_id in "abcd"
        ],
        raw_order_payments=[make_payment("moving", 10), make_payment("other", 10)],
    )
    segments = SegmentTable(spark, str(tmp_path), staging)
    segments.start()
    initial_updates = [
        update(1, 1, order("moving", "b")),
        update(2, 1, order("other", "d")),
    ]
    segments.refresh(batch_of(initial_updates))
    segment_changes_df = segments.refresh(
        batch_of([update(3, 2, order("moving", "c"))])
    )
    assert [row[:2] for row in collect_sorted_rows(segment_changes_df)] == [
        ("B", "removed"),
        ("C", "added"),
    ]
    affected_ids_df = Warehouse(spark, str(tmp_path)).read("touched_customer_ids")
    assert collect_sorted_rows(affected_ids_df) == [("a",), ("b",), ("c",)]
