"""Tests for streaming jobs against brute force, with restarts between batches and a mid-batch failure."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from marketloom.models.staging import Staging
from marketloom.streaming.deliveries import DeliveryReviews, StateDelayRates
from marketloom.streaming.items import CsvIngest, SellerSales
from marketloom.streaming.jobs import (
    ROCKSDB_PROVIDER,
    STATE_STORE_SETTING,
    StreamMergeJob,
    read_table_stream,
)
from marketloom.streaming.segments import CustomerSegments
from marketloom.streaming.updates import LatestOrderState, StalledOrders, StatusWindows
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.marketplace import (
    OrderUpdate,
    at,
    render_csv,
    make_customer,
    item,
    generate_edge_case_tables,
    order,
    make_payment,
    update,
    group_updates_by_order,
    write_files,
    write_table,
)

TABLES = generate_edge_case_tables()
UPDATES = TABLES["order_updates"]


def split_in_half(rows):
    return [rows[: len(rows) // 2], rows[len(rows) // 2 :]]


def run_with_failure_after_merge(job):
    """Run a job, injecting a failure after a batch is written but before the stream commits it."""
    original_merge = job._merge

    def merge_and_fail(changes, batch_id):
        original_merge(changes, batch_id)
        raise OSError("crashed")

    job._merge = merge_and_fail
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    """Write input batches by table name, run a new job after each batch, and return the last job."""
    batch_ids = iter(range(100))

    def run_batches(job_factory, **batches):
        def create_job():
            streams = (
                read_table_stream(spark, str(tmp_path / table), table)
                for table in batches
            )
            return job_factory(*streams, folder=str(tmp_path / "job"))

        for *table_rows, batch_id in zip(*batches.values(), batch_ids):
            for table, rows in zip(batches, table_rows):
                write_table(tmp_path / table / f"{batch_id}.parquet", table, rows)
            job = create_job()
            if batch_id == 1 and isinstance(job, StreamMergeJob):
                run_with_failure_after_merge(create_job())
            job.catch_up()
        return job

    return run_batches


def test_seller_sales_deduplicate_items(feed):
    items = TABLES["raw_order_items"]
    groups = defaultdict(list)
    for *_, seller, ship_by, price, freight in set(items):
        groups[seller, ship_by and ship_by.date().replace(day=1)].append(
            (1, price or 0, freight or 0)
        )
    expected = [(*key, *map(sum, zip(*sales))) for key, sales in groups.items()]
    assert_rows_equal(
        feed(SellerSales, raw_order_items=split_in_half(items)).read().collect(),
        expected,
    )


def test_status_windows_route_late_updates_to_side_output(feed):
    updates = {OrderUpdate.of(row) for row in UPDATES}
    late_updates = {
        u for u in updates if u.received_at - u.changed_at > timedelta(hours=24)
    }
    counts = Counter(
        (u.changed_at.replace(minute=0), u.status) for u in updates - late_updates
    )
    window_duration = timedelta(hours=1)
    expected = [
        (start, start + window_duration, status, n)
        for (start, status), n in counts.items()
    ]

    first_batch, second_batch = split_in_half(
        sorted(UPDATES, key=lambda row: OrderUpdate.of(row).received_at)
    )
    job = feed(
        StatusWindows, order_updates=[first_batch, second_batch + first_batch[-20:]]
    )
    assert_rows_equal(job.read().collect(), expected)
    assert_rows_equal(
        job.late.read().select("update_id").collect(),
        [(u.update_id,) for u in late_updates],
    )


def test_updates_thirty_days_out_of_order_are_counted_or_routed_to_side_output(feed):
    backfill_batch = [update(3, 10, order("o")), update(4, 8, order("o"), received=10)]
    recent_batches = [[update(update_id, 40, order("o"))] for update_id in (1, 2)]
    job = feed(StatusWindows, order_updates=[*recent_batches, backfill_batch])
    assert collect_sorted_rows(job.read().select("window_start", "update_count")) == [
        (at(10), 1),
        (at(40), 2),
    ]
    assert collect_sorted_rows(job.late.read().select("update_id")) == [(4,)]


def test_order_state_reflects_latest_update(feed):
    expected = [
        (
            key,
            latest.update_id,
            latest.changed_at,
            latest.status,
            bool(latest.is_delayed),
            len(earlier) + 1,
        )
        for key, (*earlier, latest) in group_updates_by_order(UPDATES).items()
    ]
    assert_rows_equal(
        feed(LatestOrderState, order_updates=split_in_half(UPDATES)).read().collect(),
        expected,
    )


def test_stalled_order_alerts_fire_on_timeout_and_are_retracted_by_late_updates(feed):
    def get_alerts_after(*events):
        rows = [
            update(0, day, order(order_id, status=status))
            for order_id, day, status in events
        ]
        alerts_df = feed(StalledOrders, order_updates=[rows]).read()
        return collect_sorted_rows(alerts_df.select("order_id", "moved_at"))

    approvals = [
        (order_id, 1, "approved") for order_id in ("silent", "slow", "just in time")
    ]
    assert (
        get_alerts_after(*approvals, ("silent", 0, "shipped"), ("slow", 4, "approved"))
        == []
    )
    assert get_alerts_after((None, 5, "created")) == [
        (order_id, None) for order_id, *_ in sorted(approvals)
    ]
    late_events = [("just in time", 4, "canceled"), ("slow", 4.5, "shipped")]
    assert get_alerts_after(*late_events) == [("silent", None), ("slow", at(4.5))]


@pytest.mark.parametrize("store", ["RocksDB", "HDFSBacked"])
def test_joins_reviews_within_a_week_of_delivery_in_any_arrival_order(
    feed, configure, store
):
    configure(STATE_STORE_SETTING, ROCKSDB_PROVIDER.replace("RocksDB", store))

    def make_review(review_id, order_id, day, score="3"):
        return (review_id, order_id, score, None, None, None, str(at(day)))

    early_reviews = [
        make_review("at once", "a", 5),
        make_review(None, "a", 12),
        make_review("too late", "a", 12.25),
    ]
    later_reviews = [
        make_review("b1", "b", 6),
        make_review("before", "b", 4.75),
        make_review("b2", "b", 6, "0"),
    ]
    job = feed(
        DeliveryReviews,
        raw_orders=[
            [order("b"), order(None)],
            [order("a"), order("b"), order("a", "other")],
        ],
        raw_order_reviews=[
            early_reviews,
            [*later_reviews, *early_reviews, make_review("nobody's", None, 6)],
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        ("a", at(5), None, 3, at(12)),
        ("a", at(5), "at once", 3, at(5)),
        ("b", at(5), "b1", 3, at(6)),
    ]


def test_delay_rates_use_first_delivery_per_order(spark, feed, odd_dir):
    states = defaultdict(list)
    for customer_id, *_, state in TABLES["raw_customers"]:
        if None not in (customer_id, state):
            states[customer_id].append(state)
    windows = defaultdict(list)
    for updates in group_updates_by_order(UPDATES).values():
        deliveries = [
            u for u in updates if u.status == "delivered" and u.is_delayed is not None
        ]
        for delivery in deliveries[:1]:
            _, customer_id, *_, delivered_at, _ = delivery.order
            for days in range(7):
                start = delivered_at.date() - timedelta(days)
                windows[start, min(states[customer_id], default="unknown")].append(
                    delivery.is_delayed
                )
    expected = [
        (*key, len(delay_flags), sum(delay_flags), fmean(delay_flags))
        for key, delay_flags in windows.items()
    ]

    newest_first = sorted(
        UPDATES, key=lambda row: OrderUpdate.of(row).changed_at, reverse=True
    )
    job_factory = partial(StateDelayRates, staged=Staging.open(spark, odd_dir))
    assert_rows_equal(
        feed(job_factory, order_updates=split_in_half(newest_first)).read().collect(),
        expected,
    )


def test_customer_segments_handle_nulls_duplicates_and_empty_batches(feed, staging_of):
    staging = staging_of(
        raw_customers=[
            make_customer("a", "A"),
            make_customer("b", ""),
            make_customer(None, "N"),
        ]
        * 2,
        raw_order_payments=[
            make_payment("first", 300),
            make_payment("next", 200),
            make_payment(None, 9),
        ]
        * 2,
    )
    first_order = order("first", "a")
    undated_order = order("timeless", "b", bought=None)
    batches = [
        [],
        [first_order, first_order, undated_order],
        [first_order, order("next", "a", bought=70), order(None)],
    ]
    job = feed(partial(CustomerSegments, staged=staging), raw_orders=batches)
    assert collect_sorted_rows(job.read()) == [
        (None, 71, 0, None, "Active Customers"),
        ("", None, 1, None, "Lost Customers"),
        ("A", 1, 2, 500, "VIP Customers"),
    ]


def test_csv_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    csv_text = render_csv(
        "order_items", [item("a"), item("a"), item("two\nlines", price=None), ["torn"]]
    )
    file_batches = [
        {"order_items.1.csv": csv_text, "orders.1.csv": csv_text},
        {},
        {
            "order_items.2.csv": csv_text,
            "order_items.3.csv": render_csv("order_items", []),
        },
    ]
    for files in file_batches:
        input_dir = write_files(tmp_path / "watched", files)
        job = CsvIngest(
            spark, input_dir, "order_items", str(tmp_path / "job"), files_per_batch=1
        )
        job.catch_up()
    expected = [(f"order_items.{index}.csv", 3, 1, 20) for index in (1, 2)]
    assert collect_sorted_rows(job.file_report(total_price="price")) == expected
