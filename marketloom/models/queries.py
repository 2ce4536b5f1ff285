"""Build a single staging view or mart from the raw tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.models import entities, marts
from marketloom.models.staging import Staging
from marketloom.session import new_work_dir
from marketloom.sources.tables import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders: drop exact duplicates and shorten the timestamp column names."""
    return Staging.open(spark, data_dir).create_view("stg_orders")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers: drop exact duplicates and shorten the address column names."""
    return Staging.open(spark, data_dir).create_view("stg_customers")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order items: drop exact duplicates, keeping one row per unit sold."""
    return Staging.open(spark, data_dir).create_view("stg_order_items")


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payments: drop exact duplicates, keeping separate payments of the same amount."""
    return Staging.open(spark, data_dir).create_view("stg_order_payments")


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews: keep valid scores, cast scores and timestamps, and drop exact duplicates."""
    return Staging.open(spark, data_dir).create_view("stg_order_reviews")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products: drop exact duplicates and correct the column names."""
    return Staging.open(spark, data_dir).create_view("stg_products")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sellers: drop exact duplicates and shorten the address column names."""
    return Staging.open(spark, data_dir).create_view("stg_sellers")


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the English category names: drop exact duplicates."""
    return Staging.open(spark, data_dir).create_view("stg_category_translation")


def mart_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each order with its customer, payment totals, item totals and delay flag."""
    return _publish(
        "mart_orders",
        marts.build_order_mart_from_staging(Staging.open(spark, data_dir)),
        out_dir,
    )


def mart_rfm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish recency, frequency and monetary value per customer, based on delivered orders."""
    return _publish(
        "mart_rfm",
        marts.build_rfm_mart_from_staging(Staging.open(spark, data_dir)),
        out_dir,
    )


def mart_customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each customer's segment: VIP, active, at risk or lost."""
    segments_df = marts.build_segment_mart(
        marts.build_rfm_mart_from_staging(Staging.open(spark, data_dir))
    )
    return _publish("mart_customer_segments", segments_df, out_dir)


def mart_delivery_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish actual versus estimated delivery for every item of a delivered order."""
    delivery_df = marts.build_delivery_mart_from_staging(Staging.open(spark, data_dir))
    return _publish("mart_delivery_analysis", delivery_df, out_dir)


def order_item_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized order item fact table, partitioned by purchase month."""
    facts_df = entities.build_item_facts(Staging.open(spark, data_dir))
    return _publish(
        "order_item_facts", facts_df, out_dir, partition_by=["purchase_month"]
    )


def _publish(
    name: str, df: DataFrame, out_dir: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    warehouse = Warehouse(spark, out_dir or new_work_dir(spark, "marts"))
    return warehouse.publish(name, df, partition_by)
