"""Entry points that train and apply each model on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.learning import deliveries, recommendations, reviews
from marketloom.learning.training import DEFAULT_CUTOFF
from marketloom.models.staging import Staging


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict at purchase time which orders will miss their estimated delivery date."""
    return deliveries.predict_lateness(Staging.open(spark, data_dir), cutoff)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict at purchase time how many days a delivery will take."""
    return deliveries.predict_delivery_days(Staging.open(spark, data_dir), cutoff)


def review_text_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict customer dissatisfaction from review text."""
    return reviews.predict_dissatisfaction(
        Staging.open(spark, data_dir).scored_reviews(), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend up to five co-purchased products for each product."""
    return recommendations.recommend_products(Staging.open(spark, data_dir), cutoff)
