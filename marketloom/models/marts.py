"""Build the order, RFM, customer segment and delivery marts.

The last three derive from *order rows*: orders joined to customers and, for RFM, to payment
totals. These can come from the stored order mart or from a narrower DataFrame built on demand.
Inputs use the staging column names and may contain replayed duplicates, which are counted once.
Conflicting rows for an order or customer fan out, as in any SQL join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import to_money, money_sum
from marketloom.functions.orders import (
    delay_days,
    delivery_days,
    has_delivery_outcome,
    is_completed,
    is_delayed,
    promised_days,
)
from marketloom.functions.segments import DEFAULT_SEGMENT_RULE, SegmentRule
from marketloom.functions.times import calendar_days_between
from marketloom.models.staging import Staging
from marketloom.operators.layout import KeyLayout, expand_distinct_values

# Source tables of the order mart, in the argument order of build_order_mart.
ORDER_MART_SOURCES = ("orders", "customers", "order_items", "order_payments")

ORDER_TIMESTAMP_COLUMNS = (
    "ordered_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_delivery_at",
)

ORDER_MART_COLUMNS = (
    *("order_id", "customer_id", "customer_unique_id", "city", "state", "order_status"),
    *ORDER_TIMESTAMP_COLUMNS,
    *("total_payment", "payment_count", "payment_type"),
    *("item_count", "total_price", "total_freight", "is_delayed"),
)


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payment metrics per order.

    The published total sums *distinct* amounts, so payments of 10, 10 and 5 give 15.
    :func:`marketloom.quality.amounts.compute_distinct_sum_loss` reports the excluded amount.
    """
    columns = ("payment_value", "payment_sequential", "payment_type")
    by_order = expand_distinct_values(payments, "order_id", columns).groupBy("order_id")
    return by_order.agg(
        money_sum("payment_value").alias("total_payment"),
        F.count("payment_sequential").alias("payment_count"),
        F.max("payment_type").alias("payment_type"),
    )


def aggregate_items(items: DataFrame) -> DataFrame:
    """Aggregate item metrics per order, summing distinct amounts as the payment total does."""
    columns = ("order_item_id", "price", "freight_value")
    by_order = expand_distinct_values(items, "order_id", columns).groupBy("order_id")
    return by_order.agg(
        F.count("order_item_id").alias("item_count"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
    )


def order_totals(items: DataFrame, payments: DataFrame, layout: KeyLayout) -> DataFrame:
    """Full outer join the payment and item aggregates into one row per order."""
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_order(df: DataFrame, source_layout: KeyLayout) -> DataFrame:
        df = source_layout.gather(df, "order_id")
        # Without an explicit count, Spark coalesces partitions by byte size, and aggregating
        # these narrow rows takes far more memory than their size suggests.
        return (
            df.repartition(num_partitions, "order_id") if source_layout.is_even else df
        )

    payment_totals = aggregate_payments(
        partition_by_order(payments, layout.of("order_payments"))
    )
    return payment_totals.join(
        aggregate_items(partition_by_order(items, layout.of("order_items"))),
        "order_id",
        "full",
    )


def join_customers(
    orders: DataFrame, customers: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Left join distinct order rows to distinct customer rows on ``customer_id``."""
    return layout.of("orders", "customers").left_join_distinct(
        orders, customers, "customer_id"
    )


def build_paid_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Return completed order rows with their customer and ``total_payment``."""
    total = to_money(F.sum_distinct("payment_value")).alias("total_payment")
    totals = (
        layout.of("order_payments")
        .gather(payments, "order_id")
        .groupBy("order_id")
        .agg(total)
    )
    order_rows = join_customers(orders.filter(is_completed()), customers, layout)
    return layout.of("orders", "customers").attach(order_rows, "order_id", totals)


def build_order_mart(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    layout: KeyLayout,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Enrich each order with its customer, payment and item aggregates, and delay flag.

    Extra columns in ``orders`` are appended after the mart columns. Pass the result of
    :func:`order_totals` for these orders as ``totals`` to avoid recomputing the aggregates.
    """
    extra_columns = [name for name in orders.columns if name not in ORDER_MART_COLUMNS]
    if totals is None:
        aggregates = [
            aggregate_payments(
                layout.of("order_payments").gather(payments, "order_id")
            ),
            aggregate_items(layout.of("order_items").gather(items, "order_id")),
        ]
    else:
        aggregates = [totals]
    order_rows = layout.of("orders", "customers").attach(
        join_customers(orders, customers, layout), "order_id", *aggregates
    )
    return order_rows.withColumn("is_delayed", is_delayed()).select(
        *ORDER_MART_COLUMNS, *extra_columns
    )


def build_order_mart_from_staging(
    staged: Staging, totals: DataFrame | None = None
) -> DataFrame:
    """Build the order mart from all staged rows; see :func:`build_order_mart` for ``totals``."""
    inputs = map(staged.with_repeats, ORDER_MART_SOURCES)
    shuffled_sources = ORDER_MART_SOURCES if totals is None else ("orders", "customers")
    return build_order_mart(*inputs, staged.layout(*shuffled_sources), totals)


def build_paid_orders_from_staging(staged: Staging) -> DataFrame:
    """Run :func:`build_paid_orders` on all staged rows."""
    sources = ("orders", "customers", "order_payments")
    return build_paid_orders(
        *map(staged.with_repeats, sources), staged.layout(*sources)
    )


def get_latest_purchase_time(orders: DataFrame) -> Column:
    """Return the purchase time of the latest completed order as a scalar subquery."""
    return orders.filter(is_completed()).agg(F.max("ordered_at")).scalar()


def recency(latest_purchase: Column) -> Column:
    """Return calendar days from ``last_ordered_at`` to the day after ``latest_purchase``.

    The most recent buyers have a recency of 1.
    """
    return calendar_days_between("last_ordered_at", latest_purchase) + 1


def compute_customer_totals(order_rows: DataFrame) -> DataFrame:
    """Compute last purchase time, order count and spend per unique customer.

    Unknown customers are grouped under a null key.
    """
    return (
        order_rows.filter(is_completed())
        .groupBy("customer_unique_id")
        .agg(
            F.max("ordered_at").alias("last_ordered_at"),
            F.count("order_id").alias("frequency"),
            money_sum("total_payment").alias("monetary"),
        )
    )


def build_rfm_mart(totals: DataFrame, latest_purchase: Column) -> DataFrame:
    """Derive recency, frequency and monetary value from :func:`compute_customer_totals`."""
    columns = [
        "customer_unique_id",
        recency(latest_purchase).alias("recency"),
        "frequency",
        "monetary",
    ]
    return totals.select(*columns)


def build_rfm_mart_from_staging(staged: Staging) -> DataFrame:
    """Build the RFM mart directly from staging, for jobs with no stored order mart."""
    latest_purchase = get_latest_purchase_time(staged.with_repeats("orders"))
    return build_rfm_mart(
        compute_customer_totals(build_paid_orders_from_staging(staged)), latest_purchase
    )


def build_segment_mart(
    rfm: DataFrame, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Add a ``segment`` column to the RFM rows."""
    return rfm.withColumn("segment", rule.segment())


def build_delivery_mart(
    order_rows: DataFrame, staged: Staging, layout: KeyLayout
) -> DataFrame:
    """Compare actual and estimated delivery for each item of every delivered order row.

    The seller columns come from the sellers table, so both are null for an unknown seller.
    """
    timestamp_columns = [
        name for name in ORDER_TIMESTAMP_COLUMNS if name != "approved_at"
    ]
    delivered = order_rows.filter(has_delivery_outcome()).select(
        "order_id",
        "customer_unique_id",
        F.col("state").alias("customer_state"),
        *timestamp_columns,
    )
    items = _join_item_sellers(staged, layout)
    return layout.left_join(delivered, items, "order_id", staged.raw("orders")).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "seller_id",
        "seller_state",
        *timestamp_columns,
        is_delayed().alias("is_delayed"),
        delivery_days().alias("actual_delivery_days"),
        promised_days().alias("estimated_delivery_days"),
        delay_days().alias("delay_days"),
    )


def build_delivery_mart_from_staging(staged: Staging) -> DataFrame:
    """Build the delivery mart directly from staging, for jobs with no stored order mart."""
    layout = staged.layout("orders", "customers", "order_items", "sellers")
    orders = staged.with_repeats("orders").filter(has_delivery_outcome())
    order_rows = join_customers(orders, staged.with_repeats("customers"), layout)
    return build_delivery_mart(order_rows, staged, layout)


def _join_item_sellers(staged: Staging, layout: KeyLayout) -> DataFrame:
    """Left join distinct items to sellers, returning ``order_id`` and the seller columns."""
    raw_items = staged.with_repeats("order_items")
    items = (
        layout.of("order_items")
        .distinct(raw_items, "order_id")
        .select("order_id", "seller_id")
    )
    sellers = staged.sellers.select(
        "seller_id", F.col("seller_id").alias("known_seller"), "state"
    )
    joined = layout.of("sellers").look_up(items, sellers, "seller_id", raw_items)
    return joined.selectExpr(
        "order_id", "known_seller AS seller_id", "state AS seller_state"
    )
