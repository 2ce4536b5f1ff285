"""Entry points that run each report on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.models import marts
from marketloom.models.staging import Staging
from marketloom.reports import (
    baskets,
    customers,
    delays,
    fulfilment,
    geography,
    migration,
    sales,
)
from marketloom.session import new_work_dir
from marketloom.sources.tables import Warehouse


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and average spend per segment, largest segment first."""
    rfm = marts.build_rfm_mart_from_staging(Staging.open(spark, data_dir))
    return customers.summarize_segments(marts.build_segment_mart(rfm))


def segment_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 customers per segment for a scatter plot of recency against spend."""
    rfm = marts.build_rfm_mart_from_staging(Staging.open(spark, data_dir))
    return customers.sample_by_segment(marts.build_segment_mart(rfm))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly segments and count the transitions between them."""
    return migration.compute_segment_migration(
        marts.build_paid_orders_from_staging(Staging.open(spark, data_dir))
    )


def one_time_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers with exactly one purchase."""
    return customers.count_one_time_buyers(
        customers.compute_order_frequencies(Staging.open(spark, data_dir))
    )


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_quintile_scores(
        marts.build_rfm_mart_from_staging(Staging.open(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who buy again in later months."""
    return customers.compute_cohort_retention(
        customers.get_purchases(Staging.open(spark, data_dir))
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every repeat purchase with the days since that customer's previous purchase."""
    return customers.compute_repeat_purchase_gaps(
        customers.get_purchases(Staging.open(spark, data_dir))
    )


def delay_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customer states by delayed orders, with their delay rates."""
    return delays.compute_delay_by_customer_state(
        delays.get_deliveries_by_state(Staging.open(spark, data_dir))
    )


def delay_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's delay rate and the average delay of its delayed orders."""
    return delays.compute_delay_by_seller(Staging.open(spark, data_dir))


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and delay rate for each (seller state, customer state) pair."""
    return delays.summarize_delivery_lanes(Staging.open(spark, data_dir))


def seller_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's delay rate over a trailing 30-day window."""
    return delays.compute_seller_rolling_delay(Staging.open(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay band."""
    return delays.compute_review_score_by_delay(Staging.open(spark, data_dir))


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time by month and stage: approval, seller handling and transit."""
    return fulfilment.compute_stage_durations(Staging.open(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery time per customer state."""
    return fulfilment.estimate_delivery_percentiles(Staging.open(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, open and overdue orders for each day."""
    return fulfilment.compute_open_order_backlog(Staging.open(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by month and state, with subtotals."""
    return sales.compute_revenue_rollup(Staging.open(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches of buyers per month and state, and estimate every subtotal from them."""
    warehouse = Warehouse(spark, out_dir or new_work_dir(spark, "sketches"))
    sketches = sales.build_buyer_sketches(Staging.open(spark, data_dir))
    return sales.estimate_distinct_buyers(warehouse.write("buyer_sketches", sketches))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per category, with the month-over-month revenue change."""
    return sales.compute_category_revenue(Staging.open(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten products with the highest revenue in each category."""
    return sales.get_top_products(Staging.open(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with the cumulative market share at each rank."""
    return sales.compute_seller_concentration(Staging.open(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales, missed deadlines, delayed orders and review score."""
    return sales.build_seller_scorecard(Staging.open(spark, data_dir))


def zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the noisy geolocation points to one robust centre per zip prefix."""
    return geography.compute_zip_centres(Staging.open(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight cost and delays by seller-to-customer distance band."""
    return geography.compute_freight_by_distance(Staging.open(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs and the strength of each association."""
    return baskets.find_product_pairs(Staging.open(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of products linked by repeated co-purchases."""
    return baskets.find_copurchase_groups(Staging.open(spark, data_dir))
