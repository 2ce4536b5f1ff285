"""Entry points that each run one customer study step on the raw tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.incremental.changes import current_orders, get_latest_updates
from marketloom.models.staging import Staging
from marketloom.session import checkpoint, new_work_dir
from marketloom.sources.inputs import InputTables
from marketloom.sources.tables import Warehouse
from marketloom.study import model, rfm, thresholds
from marketloom.study.clusters import ELBOW_COUNTS, CustomerClusters, summarize_clusters


def rfm_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchase period and how many delivered orders lack a customer or a payment."""
    return rfm.input_coverage(Staging.open(spark, data_dir))


def rfm_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM for the study: full payment sums, elapsed days, and paid orders only."""
    return rfm.compute_study_rfm(Staging.open(spark, data_dir))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recency, frequency and monetary value, with exact quartiles."""
    return rfm.rfm_statistics(_customers(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in equal-width bins of recency, frequency and monetary value."""
    return rfm.rfm_histograms(_customers(spark, data_dir))


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize recency and monetary value as features for clustering."""
    features = rfm.with_features(_customers(spark, data_dir))
    return features.select("customer_unique_id", *rfm.FEATURES)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 10 and report centroids and inertia for the elbow method."""
    clusters = CustomerClusters(_customers(spark, data_dir))
    return clusters.elbow(clusters.fit(ELBOW_COUNTS))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four named segments by recency and monetary value."""
    return CustomerClusters(_customers(spark, data_dir)).segments()


def kmeans_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM values of each of the four clusters."""
    return summarize_clusters(kmeans_segments(spark, data_dir))


def kmeans_refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize k-means from the rule-based segments and count customers per segment transition."""
    return CustomerClusters(_customers(spark, data_dir)).refine_rule()


def segment_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three segment rule thresholds that best reproduce the clusters."""
    segments = kmeans_segments(spark, data_dir)
    return thresholds.compare_with_rule(segments, thresholds.fit_rule(segments))


def segment_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest order updates and score customers with the saved model.

    If no model exists, one is first fitted on the original export.
    """
    warehouse = Warehouse(spark, out_dir or new_work_dir(spark, "model"))
    if warehouse.table(model.MODEL_TABLE).current() is None:
        model.save_model(_customers(spark, data_dir), warehouse)
    inputs = InputTables(spark, data_dir)
    staged = Staging(inputs.read)
    latest_updates = checkpoint(get_latest_updates(inputs.read("order_updates")))
    layout = staged.layout(*rfm.RFM_SOURCES, batch=latest_updates)
    orders = current_orders(staged.with_repeats("orders"), latest_updates, layout)
    return model.score_customers(
        rfm.compute_rfm_from_orders(orders, staged, layout), warehouse
    )


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(rfm_exploratory(spark, data_dir))
